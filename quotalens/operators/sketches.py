"""Cheap estimates for very large inputs: distinct ids, deal-value quantiles and
the spread of discounts each rep grants.

All are mergeable sketches (HyperLogLog++ and Greenwald-Khanna) built by
Spark's partial aggregation, so no exact distinct or sort is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.measures import ratio

# Relative standard deviation asked of the distinct-count sketch (1%), well inside
# a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_orders_by_region(clean: DataFrame) -> DataFrame:
    """Exact rows and an estimate of distinct order_ids per region."""
    agg = clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd=DISTINCT_RSD).alias("distinct_order_ids"))
    return agg.select(
        "region", "rows", F.col("distinct_order_ids").cast("long").alias("distinct_order_ids"),
        (F.lit(1.0) - F.try_divide(F.col("distinct_order_ids").cast("double"), F.col("rows").cast("double")))
        .alias("repeated_share_estimate"))


def deal_value_quantiles(clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile deal value per (region, deal_size)."""
    v = F.col("deal_value").cast("double")
    agg = clean.groupBy("region", "deal_size").agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(quantiles), QUANTILE_ACCURACY).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("region", "deal_size", "n",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def rep_discount_dispersion(clean: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region and sales rep: the median and 90th percentile discount granted and
    the share of discounted deals above the approval gate, next to the region's.

    One scan aggregates both levels at once (grouping sets of (region, rep) and
    (region)); the region figures reach the rep rows through a window over the
    aggregate, whose partitions hold one row per rep. Quantiles are sketch
    estimates; counts and shares are exact. `above_region` marks reps whose share
    of deals past the gate exceeds their region's.
    """
    d = F.col("discount_pct")
    stats = clean.groupingSets([["region", "sales_rep"], ["region"]], "region", "sales_rep").agg(
        F.grouping("sales_rep").alias("_region_row"),
        F.count(F.lit(1)).alias("opportunities"),
        F.count(d).alias("discounted_opportunities"),
        F.sum(d).alias("_disc"),
        F.count_if(d > F.lit(cfg.discount_gate)).alias("_gated"),
        F.percentile_approx(d.cast("double"), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    is_region = F.col("_region_row") == 1
    gated = ratio(F.col("_gated"), F.col("discounted_opportunities"))

    def region_value(c):
        return F.max(F.when(is_region, c)).over(Window.partitionBy("region"))

    both = stats.select(
        "*", gated.alias("gated_share"),
        region_value(F.col("_q")[0]).alias("region_median_discount"),
        region_value(F.col("_q")[1]).alias("region_p90_discount"),
        region_value(gated).alias("region_gated_share"))
    return both.where(~is_region).select(
        "region", "sales_rep", "opportunities", "discounted_opportunities",
        ratio(F.col("_disc"), F.col("discounted_opportunities")).alias("avg_discount"),
        F.col("_q")[0].alias("median_discount"), F.col("_q")[1].alias("p90_discount"),
        "gated_share", "region_median_discount", "region_p90_discount", "region_gated_share",
        (F.col("gated_share") - F.col("region_gated_share")).alias("gated_share_gap"),
        F.coalesce(F.col("gated_share") > F.col("region_gated_share"), F.lit(False)).alias("above_region"),
    )
