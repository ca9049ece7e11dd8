"""Report jobs over the stored opportunity and target tables.

Each job reads only the columns its operators use (Catalyst prunes the scan)
and returns a lazy DataFrame; rows never reach the driver. `win_driver_model` fits a model first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.operators import benchmarks, cadence, forecasts, margin_bridge, periods, quality, scorecards, shortfall, sketches, stages, summaries, timeliness, trends, win_drivers
from quotalens.operators.cleaning import clean_sales, clean_sales_with_arrival, register_clean_sales
from quotalens.plans import storage
from quotalens.plans.upsert import latest_versions
from quotalens.sources.tables import read_opportunities, read_stages, read_targets


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_opportunities(spark, data_dir))


def clean_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned opportunity table, also published as the temporary view `clean_sales`."""
    return register_clean_sales(read_opportunities(spark, data_dir))


def rep_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.rep_summary(_clean(spark, data_dir), cfg)


def category_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.category_summary(_clean(spark, data_dir), cfg)


def focus_category(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.focus_category(_clean(spark, data_dir), cfg)


def focus_customer(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.focus_customer(_clean(spark, data_dir), cfg)


def focus_deal_size(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.focus_deal_size(_clean(spark, data_dir), cfg)


def discount_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.discount_summary(_clean(spark, data_dir), cfg)


def dense_discount_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.dense_discount_summary(_clean(spark, data_dir), cfg)


def large_deal_loss_queue(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.large_deal_loss_queue(_clean(spark, data_dir), cfg)


def every_region_loss_queue(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return summaries.every_region_loss_queue(_clean(spark, data_dir), cfg)


def target_rollup(spark, data_dir):
    return scorecards.target_rollup(read_targets(spark, data_dir))


def regional_scorecard(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.regional_scorecard(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def region_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.region_summary(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def quarter_region(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.quarter_region(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def focus_quarter(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.focus_quarter(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def quarterly_trend(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.quarterly_trend(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def attainment_trend(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.attainment_trend(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def headline_stats(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.headline_stats(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def every_region_headline(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return scorecards.every_region_headline(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def benchmark_win_rate(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.benchmark_win_rate(_clean(spark, data_dir), cfg)


def peer_dimension_benchmark(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.peer_dimension_benchmark(_clean(spark, data_dir), cfg)


def mix_benchmark(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.mix_benchmark(_clean(spark, data_dir), cfg)


def every_region_mix_benchmark(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.every_region_mix_benchmark(_clean(spark, data_dir), cfg)


def top_opportunities(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.top_opportunities(_clean(spark, data_dir), cfg)


def rep_opportunity(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.rep_opportunity(_clean(spark, data_dir), cfg)


def every_region_rep_opportunity(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.every_region_rep_opportunity(_clean(spark, data_dir), cfg)


def discount_gate_lift(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.discount_gate_lift(_clean(spark, data_dir), cfg)


def rep_diagnostic(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.rep_diagnostic(_clean(spark, data_dir), cfg)


def category_diagnostic(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.category_diagnostic(_clean(spark, data_dir), cfg)


def every_region_category_diagnostic(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return benchmarks.every_region_category_diagnostic(_clean(spark, data_dir), cfg)


def period_list(spark, data_dir):
    return periods.period_list(_clean(spark, data_dir))


def period_kpis(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return periods.period_kpis(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def period_breakdown(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return periods.period_breakdown(_clean(spark, data_dir), cfg)


def dashboard_document(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return periods.dashboard_document(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def row_profile(spark, data_dir):
    return quality.row_profile(read_opportunities(spark, data_dir))


def raw_missing_by_column(spark, data_dir):
    return quality.raw_missing_by_column(read_opportunities(spark, data_dir))


def domain_checks(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.domain_checks(read_opportunities(spark, data_dir), cfg)


def arithmetic_checks(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.arithmetic_checks(read_opportunities(spark, data_dir), cfg)


def target_checks(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.target_checks(read_opportunities(spark, data_dir), read_targets(spark, data_dir), cfg)


def sql_quality_summary(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.sql_quality_summary(_clean(spark, data_dir), cfg)


def revenue_reconciliation(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.revenue_reconciliation(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def quality_record(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return quality.quality_report(read_opportunities(spark, data_dir), read_targets(spark, data_dir), cfg)


def late_arrival_report(spark, data_dir):
    return timeliness.late_arrival_report(clean_sales_with_arrival(read_opportunities(spark, data_dir)))


def restated_attainment(spark, data_dir):
    return timeliness.restated_attainment(clean_sales_with_arrival(read_opportunities(spark, data_dir)),
                                          read_targets(spark, data_dir))


def arrival_quality_by_day(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return timeliness.arrival_quality_by_day(read_opportunities(spark, data_dir), cfg)


def approx_distinct_orders_by_region(spark, data_dir):
    return sketches.approx_distinct_orders_by_region(_clean(spark, data_dir))


def deal_value_quantiles(spark, data_dir):
    return sketches.deal_value_quantiles(_clean(spark, data_dir))


def weekly_operating_scorecard(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return cadence.weekly_operating_scorecard(_clean(spark, data_dir), cfg)


def quarter_to_date_attainment(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.quarter_to_date_attainment(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def lost_pipeline_share(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.lost_pipeline_share(_clean(spark, data_dir), cfg)


def rep_quarterly_trend(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.rep_quarterly_trend(_clean(spark, data_dir), cfg)


def rep_ramp_curve(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.rep_ramp_curve(_clean(spark, data_dir), cfg)


def category_margin_mix(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.category_margin_mix(_clean(spark, data_dir), cfg)


def rep_discount_dispersion(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return sketches.rep_discount_dispersion(_clean(spark, data_dir), cfg)


def pacing_accuracy(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return trends.pacing_accuracy(_clean(spark, data_dir), read_targets(spark, data_dir), cfg)


def shortfall_drivers(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return shortfall.shortfall_drivers(_clean(spark, data_dir), cfg)


def weekly_stage_review(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return stages.weekly_stage_review(read_stages(spark, data_dir), latest_versions(read_opportunities(spark, data_dir)), cfg)


def competitive_loss_review(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return stages.competitive_loss_review(read_stages(spark, data_dir), latest_versions(read_opportunities(spark, data_dir)), cfg)


def open_deal_forecast(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return forecasts.open_deal_forecast(read_stages(spark, data_dir), latest_versions(read_opportunities(spark, data_dir)), cfg)


def large_deal_qualification(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return forecasts.large_deal_qualification(read_stages(spark, data_dir), latest_versions(read_opportunities(spark, data_dir)), cfg)


def gross_profit_bridge(spark, data_dir, cfg: DiagnosticConfig = DEFAULT_CONFIG):
    return margin_bridge.gross_profit_bridge(latest_versions(read_opportunities(spark, data_dir)), cfg)


def win_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How region, rep, category, customer, deal size and discount each move the odds of winning."""
    run = storage.new_run(storage.job_base(spark, "win_driver_model"))
    counts = win_drivers.combinations(clean_sales(read_opportunities(spark, data_dir)))
    counts.write.parquet(f"{run}/combinations")
    return win_drivers.win_drivers(spark.read.schema(counts.schema).parquet(f"{run}/combinations"))
