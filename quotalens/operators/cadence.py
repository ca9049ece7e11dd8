"""Weekly operating scorecard: each region's week against the rest of the company.

The weekly cadence tracks the levers behind a missed target: conversion, the
depth of discounting, large-deal conversion and margin. Each region's week is
set against the same week of all other rows, and a flag marks every lever on
the wrong side of its threshold (the peer figure, or the discount approval gate).
Rows are aggregated once per (region, week); the per-region focus and peer
sides are folded from those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.measures import fold_state, gross_margin, mean, state_aggs, summed, win_rate
from quotalens.operators.cleaning import CLEAN_SALES_SQL


def week_start(d):
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", d).cast("date")


def weekly_operating_scorecard(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    large = F.col("deal_size").isin(list(cfg.loss_sizes))
    dated = sales.where(F.col("order_date").isNotNull()).withColumn("week_start", week_start(F.col("order_date")))
    by_region = dated.groupBy("region", "week_start").agg(*state_aggs(cfg), *state_aggs(cfg, where=large, prefix="l_"))
    regions = F.array(*[F.lit(r) for r in cfg.regions])
    exploded = by_region.select(F.explode(regions).alias("focus"), *by_region.columns)
    mine = F.col("region") == F.col("focus")
    other = ~F.coalesce(mine, F.lit(False))
    st = exploded.groupBy("focus", "week_start").agg(
        *fold_state("", "f_", where=mine), *fold_state("", "p_", where=other),
        *fold_state("l_", "fl_", where=mine), *fold_state("l_", "pl_", where=other),
    ).where(F.col("f_n") > 0)
    rate, peer_rate = win_rate("f_"), win_rate("p_")
    large_rate, peer_large_rate = win_rate("fl_"), win_rate("pl_")
    margin, peer_margin = gross_margin("f_"), gross_margin("p_")
    disc = mean("f_", "disc")
    return st.select(
        F.col("focus").alias("region"), "week_start",
        F.col("f_n").alias("opportunities"),
        F.col("f_won").alias("wins"),
        summed("f_", "rev").alias("revenue"),
        rate.alias("win_rate"), peer_rate.alias("peer_win_rate"),
        disc.alias("avg_discount"),
        F.col("fl_n").alias("large_deal_opportunities"),
        large_rate.alias("large_deal_win_rate"), peer_large_rate.alias("peer_large_deal_win_rate"),
        margin.alias("gross_margin"), peer_margin.alias("peer_gross_margin"),
        F.coalesce(rate < peer_rate, F.lit(False)).alias("win_rate_flag"),
        F.coalesce(disc > F.lit(float(cfg.discount_gate)), F.lit(False)).alias("discount_flag"),
        F.coalesce(large_rate < peer_large_rate, F.lit(False)).alias("large_deal_flag"),
        F.coalesce(margin < peer_margin, F.lit(False)).alias("margin_flag"),
    )


# Reference SQL (DuckDB) for the weekly scorecard.
def _weekly_sql() -> str:
    def side(cond: str, p: str) -> str:
        big = "deal_size IN ('Large', 'Enterprise')"
        return f"""COUNT(*) FILTER (WHERE {cond}) AS {p}n,
    COUNT(*) FILTER (WHERE {cond} AND deal_status = 'Won') AS {p}won,
    CAST(COALESCE(SUM(revenue) FILTER (WHERE {cond}), 0) AS DOUBLE) AS {p}rev,
    CAST(COALESCE(SUM(gross_profit) FILTER (WHERE {cond}), 0) AS DOUBLE) AS {p}gp,
    CAST(SUM(discount_pct) FILTER (WHERE {cond}) AS DOUBLE)
      / NULLIF(COUNT(discount_pct) FILTER (WHERE {cond}), 0) AS {p}disc,
    COUNT(*) FILTER (WHERE {cond} AND {big}) AS {p}ln,
    COUNT(*) FILTER (WHERE {cond} AND {big} AND deal_status = 'Won') AS {p}lwon"""

    parts = []
    for r in ("North", "South", "East", "West", "Central"):
        parts.append(f"""SELECT '{r}' AS region, week_start,
    {side(f"region = '{r}'", "f_")},
    {side(f"region IS DISTINCT FROM '{r}'", "p_")}
  FROM dated GROUP BY week_start""")
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH clean AS ({CLEAN_SALES_SQL}),
dated AS (SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week_start FROM clean
          WHERE order_date IS NOT NULL),
s AS ({body}),
m AS (SELECT region, week_start, f_n, f_won, f_rev, f_disc, f_ln,
             CAST(f_won AS DOUBLE) / NULLIF(f_n, 0) AS rate, CAST(p_won AS DOUBLE) / NULLIF(p_n, 0) AS peer_rate,
             CAST(f_lwon AS DOUBLE) / NULLIF(f_ln, 0) AS lrate, CAST(p_lwon AS DOUBLE) / NULLIF(p_ln, 0) AS peer_lrate,
             f_gp / NULLIF(f_rev, 0) AS margin, p_gp / NULLIF(p_rev, 0) AS peer_margin
      FROM s WHERE f_n > 0)
SELECT region, week_start, f_n AS opportunities, f_won AS wins, f_rev AS revenue,
       rate AS win_rate, peer_rate AS peer_win_rate, f_disc AS avg_discount,
       f_ln AS large_deal_opportunities, lrate AS large_deal_win_rate, peer_lrate AS peer_large_deal_win_rate,
       margin AS gross_margin, peer_margin AS peer_gross_margin,
       COALESCE(rate < peer_rate, FALSE) AS win_rate_flag,
       COALESCE(f_disc > 0.10, FALSE) AS discount_flag,
       COALESCE(lrate < peer_lrate, FALSE) AS large_deal_flag,
       COALESCE(margin < peer_margin, FALSE) AS margin_flag
FROM m"""


WEEKLY_OPERATING_SCORECARD_SQL = _weekly_sql()
