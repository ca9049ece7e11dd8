"""What moved each product's gross profit against the same quarter a year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig

PRODUCT = ("region", "product_category", "product_name")
SUMS = ("units", "listed", "revenue", "cost")


def gross_profit_bridge(deals: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each product's change in gross profit, split into volume, list price, discount and cost.

    deals: one row per order_id. Every quarter's sums are sent to that quarter and to the one a year
    later, so that both years meet in one grouping instead of a join. A product sold in only one of the
    two quarters has its whole change as range effect.
    """
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    sold = deals.where((F.col("deal_status") == cfg.won) & (F.col("quantity") > 0)).dropna(subset=["order_date", "unit_price", "revenue", "cost"])
    sums = sold.groupBy(*PRODUCT, quarter.alias("q")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("listed"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    span = sums.agg(F.min("q").alias("first"), F.max("q").alias("last"))
    later = F.explode(F.array(F.struct(F.col("q"), F.lit(True).alias("now")), F.struct((F.col("q") + 4).alias("q"), F.lit(False).alias("now"))))
    both = (sums.select(*PRODUCT, *SUMS, later.alias("at")).groupBy(*PRODUCT, F.col("at.q").alias("q"))
            .agg(*[F.sum(F.when(F.col("at.now") == now, F.col(c))).alias(f"{c}{end}") for c in SUMS for now, end in ((True, ""), (False, "_then"))])
            .where(F.col("q").between(span.select(F.col("first") + 4).scalar(), span.select("last").scalar())))
    value = lambda c: F.col(c).cast("double")
    profit, before = (F.coalesce(F.col(f"revenue{end}") - F.col(f"cost{end}"), F.lit(0)) for end in ("", "_then"))
    # What this quarter's units would have brought and cost at last year's figures per unit.
    growth = value("units") / value("units_then")
    effects = {
        "volume_effect": (growth - 1) * (value("revenue_then") - value("cost_then")),
        "price_effect": value("listed") - growth * value("listed_then"),
        "discount_effect": growth * (value("listed_then") - value("revenue_then")) - (value("listed") - value("revenue")),
        "cost_effect": growth * value("cost_then") - value("cost"),
        "range_effect": F.when(growth.isNull(), profit - before),
    }
    money = "decimal(28,2)"
    return both.select(
        *PRODUCT, F.concat(F.floor(F.col("q") / 4).cast("string"), F.lit("-Q"), (F.col("q") % 4 + 1).cast("string")).alias("order_quarter"),
        profit.cast(money).alias("profit"), before.cast(money).alias("previous_profit"),
        *[F.coalesce(effect, F.lit(0)).cast(money).alias(name) for name, effect in effects.items()])


# Reference SQL (DuckDB), over the view latest_deals: this year's sales joined with last year's.
GROSS_PROFIT_BRIDGE_SQL = """
WITH sold AS (SELECT region, product_category, product_name, year(order_date) * 4 + quarter(order_date) - 1 AS q, sum(quantity) AS n,
                     CAST(sum(quantity * unit_price) AS DOUBLE) / sum(quantity) AS p, CAST(sum(revenue) AS DOUBLE) / sum(quantity) AS s,
                     CAST(sum(cost) AS DOUBLE) / sum(quantity) AS c, sum(revenue) - sum(cost) AS profit
              FROM latest_deals WHERE deal_status = 'Won' AND quantity > 0 AND order_date IS NOT NULL AND unit_price IS NOT NULL
                   AND revenue IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
paired AS (SELECT coalesce(a.region, b.region) AS region, coalesce(a.product_category, b.product_category) AS product_category,
                  coalesce(a.product_name, b.product_name) AS product_name, coalesce(a.q, b.q + 4) AS k,
                  a.n, a.p, a.p - a.s AS d, a.c, a.profit, b.n AS n0, b.p AS p0, b.p - b.s AS d0, b.c AS c0, b.profit AS profit0
           FROM sold a FULL JOIN sold b ON a.q = b.q + 4 AND a.region IS NOT DISTINCT FROM b.region
                AND a.product_category IS NOT DISTINCT FROM b.product_category AND a.product_name IS NOT DISTINCT FROM b.product_name)
SELECT region, product_category, product_name, (k // 4) || '-Q' || (k % 4 + 1) AS order_quarter, coalesce(profit, 0) AS profit, coalesce(profit0, 0) AS previous_profit,
       coalesce(round((n - n0) * (p0 - d0 - c0), 2), 0) AS volume_effect, coalesce(round(n * (p - p0), 2), 0) AS price_effect,
       coalesce(round(n * (d0 - d), 2), 0) AS discount_effect, coalesce(round(n * (c0 - c), 2), 0) AS cost_effect,
       CASE WHEN n IS NULL OR n0 IS NULL THEN coalesce(profit, 0) - coalesce(profit0, 0) ELSE 0 END AS range_effect
FROM paired WHERE k BETWEEN (SELECT min(q) + 4 FROM sold) AND (SELECT max(q) FROM sold)
"""
