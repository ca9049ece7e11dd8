"""Cleaning: the one row-removal rule, typing, cohorts, bands and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import discount_band, typed_sales_columns


# Reference SQL (DuckDB) for the cleaned table; other reference queries build on it.
# Amounts go through their shortest decimal text so that rounding is half up on the
# printed value, as Spark's double-to-decimal cast does.
CLEAN_SALES_SQL = """
SELECT order_id,
       CAST(order_date AS DATE) AS order_date,
       trim(quarter, ' ') AS quarter,
       trim(region, ' ') AS region,
       trim(sales_rep, ' ') AS sales_rep,
       trim(product_category, ' ') AS product_category,
       trim(product_name, ' ') AS product_name,
       trim(customer_type, ' ') AS customer_type,
       trim(deal_size, ' ') AS deal_size,
       CAST(quantity AS INTEGER) AS quantity,
       CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) AS unit_price,
       CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(9,6)) AS discount_pct,
       CAST(CAST(deal_value AS VARCHAR) AS DECIMAL(18,2)) AS deal_value,
       trim(deal_status, ' ') AS deal_status,
       CAST(CAST(sale_unit_price AS VARCHAR) AS DECIMAL(18,2)) AS sale_unit_price,
       CAST(CAST(revenue AS VARCHAR) AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(unit_cost AS VARCHAR) AS DECIMAL(18,2)) AS unit_cost,
       CAST(CAST(cost AS VARCHAR) AS DECIMAL(18,2)) AS cost,
       CAST(CAST(gross_profit AS VARCHAR) AS DECIMAL(18,2)) AS gross_profit
FROM opportunity_rows
WHERE order_id IS NOT NULL
"""

# The nine summary measures in DuckDB SQL, over the cleaned rows of a group.
SUMMARY_MEASURES_SQL = """
COUNT(*) AS opportunities,
COUNT(*) FILTER (WHERE deal_status = 'Won') AS wins,
CAST(COALESCE(SUM(deal_value), 0) AS DOUBLE) AS pipeline_value,
CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue,
CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) AS gross_profit,
CAST(SUM(discount_pct) AS DOUBLE) / NULLIF(COUNT(discount_pct), 0) AS avg_discount,
CAST(SUM(deal_value) AS DOUBLE) / NULLIF(COUNT(deal_value), 0) AS avg_deal_value,
CAST(COUNT(*) FILTER (WHERE deal_status = 'Won') AS DOUBLE) / COUNT(*) AS win_rate,
CAST(COALESCE(SUM(gross_profit), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(revenue), 0) AS DOUBLE), 0) AS gross_margin
"""


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Rows that have an order_id; duplicates and rule-breaking rows stay."""
    return raw.where(F.col("order_id").isNotNull())


def clean_sales(raw: DataFrame) -> DataFrame:
    """The cleaned opportunity table: keyed rows, text trimmed of outer spaces,
    amounts at cents, discount at six places. The arrival time is not carried."""
    return drop_null_keys(raw).select(*typed_sales_columns())


def clean_sales_with_arrival(raw: DataFrame) -> DataFrame:
    """The cleaned table plus each row's arrival time, for timing reports and streams."""
    return drop_null_keys(raw).select(*typed_sales_columns(), F.col("ingested_at"))


def register_clean_sales(raw: DataFrame, name: str = "clean_sales") -> DataFrame:
    """Clean the rows and publish them as a temporary view for SQL and later jobs."""
    clean = clean_sales(raw)
    clean.createOrReplaceTempView(name)
    return clean


def add_discount_band(sales: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    return sales.withColumn("discount_band", discount_band(F.col("discount_pct"), cfg))
