"""Jobs that write report files: exports, the quality record, the quarantine
split, and the two end-to-end batches.

Each run writes into a fresh run folder and commits it last (see `storage`);
the returned DataFrame is read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import is_focus, trim_spaces, typed_sales_columns
from quotalens.operators import benchmarks, periods, quality, scorecards, segments, summaries
from quotalens.operators.cleaning import add_discount_band, clean_sales
from quotalens.plans import clean_table, storage
from quotalens.schema import SALES_COLUMNS, TARGET_COLUMNS
from quotalens.sources.csv_files import read_csv, read_sales_csv
from quotalens.sources.tables import read_opportunities, read_targets

def _target_record_schema():
    from pyspark.sql.types import StructType
    from quotalens.schema import TARGET_SCHEMA
    return StructType([f for f in TARGET_SCHEMA.fields if f.name in TARGET_COLUMNS])


# Reference SQL (DuckDB) for the exports: what the written files must read back as.
def _clean_banded_sql() -> str:
    from quotalens.operators.cleaning import CLEAN_SALES_SQL
    from quotalens.operators.summaries import _BAND_SQL
    return f"SELECT *, {_BAND_SQL} AS discount_band FROM ({CLEAN_SALES_SQL})"


CLEAN_SALES_EXPORT_SQL = _clean_banded_sql()
TARGETS_EXPORT_SQL = "SELECT region, quarter, quarterly_target, actual_revenue, attainment FROM quarter_targets"


def clean_export_rows(raw: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned opportunities with their discount band, as exported."""
    return add_discount_band(clean_sales(raw), cfg)


def export_clean_sales(clean_banded: DataFrame, run: str) -> int:
    """Write the banded clean rows as CSV and as JSON records; returns the row count.

    Both are gzip files: records repeat their field names and most values, and are many times smaller so.
    """
    rows = storage.write_csv(clean_banded, f"{run}/clean_data.csv", "gzip")
    storage.write_json_records(clean_banded, f"{run}/clean_data.json", "gzip")
    return rows


def export_targets(targets: DataFrame, run: str) -> int:
    """Write the five-column target records as CSV and JSON records, values as given;
    returns the row count."""
    record = targets.select(*TARGET_COLUMNS)
    rows = storage.write_csv(record, f"{run}/regional_targets.csv")
    storage.write_json_records(record, f"{run}/regional_targets.json")
    return rows


def clean_sales_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export cleaned, banded opportunities; returns the rows read back from the CSV."""
    base = storage.job_base(spark, "clean_sales_export", out_dir)
    run = storage.new_run(base)
    export_clean_sales(clean_export_rows(read_opportunities(spark, data_dir), cfg), run)
    storage.commit(spark, run)
    return read_sales_csv(spark, f"{storage.latest_run(spark, base)}/clean_data.csv")


def targets_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the target records; returns the rows read back from the CSV."""
    base = storage.job_base(spark, "targets_export", out_dir)
    run = storage.new_run(base)
    export_targets(read_targets(spark, data_dir), run)
    storage.commit(spark, run)
    return read_csv(spark, f"{storage.latest_run(spark, base)}/regional_targets.csv", _target_record_schema())


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the twenty-two-field quality record as one JSON document; returns it read back."""
    base = storage.job_base(spark, "quality_report", out_dir)
    run = storage.new_run(base)
    record = quality.quality_report(read_opportunities(spark, data_dir), read_targets(spark, data_dir), cfg)
    storage.write_json_document(record, f"{run}/quality.json")
    storage.commit(spark, run)
    return spark.read.schema(record.schema).json(f"{storage.latest_run(spark, base)}/quality.json")


def invalid_row_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split raw rows into a clean table and a quarantine of rows breaking any rule.

    One write, partitioned by outcome, places every input row in exactly one of
    the two tables: passing rows in cleaned form (see `passing_rows`), the others
    as they came, in the column `rejected`. The repeated ids are stored first, so
    that the rows of a hot id are split over tasks.
    Returns the quarantined rows (id, date, region, status, arrival, rules).
    """
    base = storage.job_base(spark, "invalid_row_quarantine", out_dir)
    run = storage.new_run(base)
    raw = read_opportunities(spark, data_dir)
    quality.repeated_ids(raw).write.parquet(f"{run}/_repeated_ids")
    tagged = quality.tag_failed_rules(raw, cfg, spark.read.parquet(f"{run}/_repeated_ids"))
    passes = F.size("failed_rules") == 0
    split = tagged.select(*[F.when(passes, c).alias(name) for name, c in zip(SALES_COLUMNS, typed_sales_columns())],
                          F.when(~passes, F.struct(*raw.columns)).alias("rejected"), "failed_rules",
                          F.when(passes, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"))
    split.write.partitionBy("outcome").parquet(f"{run}/split")
    storage.commit(spark, run)
    done = spark.read.schema(split.schema).parquet(f"{storage.latest_run(spark, base)}/split")
    return done.where(F.col("outcome") == "quarantine").select(
        "rejected.order_id", "rejected.order_date",
        trim_spaces(F.col("rejected.region")).alias("region"),
        trim_spaces(F.col("rejected.deal_status")).alias("deal_status"),
        "rejected.ingested_at", "failed_rules")


def passing_rows(spark: SparkSession, run: str) -> DataFrame:
    """The clean table of a committed quarantine run: rows that broke no rule."""
    return spark.read.parquet(f"{run}/split").where(F.col("outcome") == "clean").select(*SALES_COLUMNS)


# Dimensions whose (region, value) state feeds the batch's report tables.
BATCH_SEGMENTS = (segments.REGION_TOTAL, "quarter", "sales_rep", "product_category", "customer_type",
                  "deal_size", "discount_band")

# Report jobs the batch keeps in flight at once; each is a full Spark job, so a few suffice.
BATCH_CONCURRENT_JOBS = 4


def report_tables(seg: DataFrame, targets: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The eleven grouped report tables of the batch diagnostic, finished from segment
    state (see `segments.segment_state` over BATCH_SEGMENTS), by output name."""
    focus = is_focus(cfg.focus_region)
    by_region = segments.slice_segments(seg, segments.REGION_TOTAL)
    by_quarter = segments.slice_segments(seg, "quarter")
    by_rep = segments.slice_segments(seg, "sales_rep")

    def by(dim: str) -> DataFrame:
        return segments.slice_segments(seg, dim)

    def focus_table(dim: str) -> DataFrame:
        return summaries.summarize_state(by(dim).where(focus), ["region", dim])

    return {
        "region_summary": scorecards.region_summary_from_state(by_region, targets),
        "quarter_region": scorecards.quarter_region_from_state(by_quarter, targets),
        "south_quarter": scorecards.focus_quarter_from_state(by_quarter, targets, cfg),
        "rep_summary": summaries.rep_summary_from_state(by_rep),
        "south_rep": benchmarks.rank_rep_opportunity(
            benchmarks.rep_opportunity_from_state(by_rep, (cfg.focus_region,))),
        "category_summary": summaries.summarize_state(by("product_category"), ["region", "product_category"]),
        "south_category": summaries.rank_by_revenue(focus_table("product_category"), "product_category"),
        "south_customer": focus_table("customer_type"),
        "south_deal_size": focus_table("deal_size"),
        "discount_summary": summaries.discount_summary_from_state(by("discount_band"), cfg),
        "mix_benchmark": benchmarks.mix_from_state(seg, (cfg.focus_region,), cfg).drop("value"),
    }


def _manifest(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """One row per output with the number of rows written to it, in writing order."""
    return spark.createDataFrame(list(counts.items()), "output string, rows bigint")


def write_reports(spark: SparkSession, run: str, raw: DataFrame, targets: DataFrame,
                  cfg: DiagnosticConfig = DEFAULT_CONFIG) -> dict[str, int]:
    """Write thirteen CSV tables, three JSON documents and two JSON record sets into a run
    folder, and a manifest of the rows written to each; returns those counts by output.

    The cleaned rows are stored once, by quarter (see `clean_table`), which also cuts the
    lineage back to the raw rows. One scan of that copy builds the segment state
    from which the eleven grouped tables and the headline figures are finished.
    """
    # Outputs that do not depend on each other run as concurrent Spark jobs, so a
    # small job (one target file, a grouped table) does not leave the cluster idle
    # behind a large one. Any failed write fails the run before it is committed.
    with ThreadPoolExecutor(max_workers=BATCH_CONCURRENT_JOBS) as pool:
        quality_doc = pool.submit(storage.write_json_document, quality.quality_report(raw, targets, cfg),
                                  f"{run}/quality.json")
        target_rows = pool.submit(export_targets, targets, run)
        clean_table.write(clean_sales(raw), f"{run}/{clean_table.FOLDER}")
        clean = clean_table.read(spark, f"{run}/{clean_table.FOLDER}").select(*SALES_COLUMNS)
        clean_rows = pool.submit(export_clean_sales, add_discount_band(clean, cfg), run)
        dashboard_doc = pool.submit(storage.write_json_document, periods.dashboard_document(clean, targets, cfg),
                                    f"{run}/dashboard_data.json")
        # One scan of the stored rows builds the segment state every grouped table is finished from.
        segments.segment_state(clean, BATCH_SEGMENTS, cfg).write.parquet(f"{run}/_segments")
        seg = spark.read.parquet(f"{run}/_segments")
        tables = {name: pool.submit(storage.write_csv, df, f"{run}/{name}.csv")
                  for name, df in report_tables(seg, targets, cfg).items()}
        stats_doc = pool.submit(
            storage.write_json_document,
            scorecards.headline_stats_from_state(segments.slice_segments(seg, segments.REGION_TOTAL), targets, cfg),
            f"{run}/stats.json")
        written = {"clean_data": clean_rows, "regional_targets": target_rows, **tables,
                   "quality": quality_doc, "stats": stats_doc, "dashboard_data": dashboard_doc}
        written = {name: job.result() for name, job in written.items()}
    _manifest(spark, written).coalesce(1).write.parquet(f"{run}/manifest")
    return written


def diagnostic_report_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole batch diagnostic of the stored tables (see `write_reports`); returns the manifest."""
    base = storage.job_base(spark, "diagnostic_report_batch", out_dir)
    run = storage.new_run(base)
    write_reports(spark, run, read_opportunities(spark, data_dir), read_targets(spark, data_dir), cfg)
    storage.commit(spark, run)
    return spark.read.parquet(f"{storage.latest_run(spark, base)}/manifest")


def sql_diagnostic_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """The warehouse-style run: store the cleaned table once, publish it as the view
    `clean_sales`, and store six result sets read from it (as concurrent jobs);
    returns a manifest."""
    base = storage.job_base(spark, "sql_diagnostic_batch", out_dir)
    run = storage.new_run(base)
    raw = read_opportunities(spark, data_dir)
    targets = read_targets(spark, data_dir)
    stored = {"clean_sales": clean_table.write(clean_sales(raw), f"{run}/{clean_table.FOLDER}")}
    clean = clean_table.publish(spark, f"{run}/{clean_table.FOLDER}")
    results = {
        "quality": quality.sql_quality_summary(clean, cfg),
        "scorecard": scorecards.regional_scorecard(clean, targets, cfg),
        "south_trend": scorecards.quarterly_trend(clean, targets, cfg),
        "rep_diagnostic": benchmarks.rep_diagnostic(clean, cfg),
        "category_diagnostic": benchmarks.category_diagnostic(clean, cfg),
        "loss_queue": summaries.large_deal_loss_queue(clean, cfg),
    }
    with ThreadPoolExecutor(max_workers=BATCH_CONCURRENT_JOBS) as pool:
        jobs = {name: pool.submit(storage.write_parquet, df, f"{run}/{name}") for name, df in results.items()}
        stored.update({name: job.result() for name, job in jobs.items()})
    _manifest(spark, stored).coalesce(1).write.parquet(f"{run}/manifest")
    storage.commit(spark, run)
    return spark.read.parquet(f"{storage.latest_run(spark, base)}/manifest")
