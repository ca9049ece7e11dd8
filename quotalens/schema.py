"""Fixed schemas of the raw inputs and of the cleaned opportunity table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 6)

# The 19 opportunity columns, in sheet order.
SALES_COLUMNS: tuple[str, ...] = (
    "order_id", "order_date", "quarter", "region", "sales_rep", "product_category",
    "product_name", "customer_type", "deal_size", "quantity", "unit_price", "discount_pct",
    "deal_value", "deal_status", "sale_unit_price", "revenue", "unit_cost", "cost", "gross_profit",
)
# Text columns that cleaning trims (order_id is kept as it is).
TRIMMED_TEXT: tuple[str, ...] = (
    "quarter", "region", "sales_rep", "product_category", "product_name",
    "customer_type", "deal_size", "deal_status",
)
AMOUNT_COLUMNS: tuple[str, ...] = (
    "unit_price", "deal_value", "sale_unit_price", "revenue", "unit_cost", "cost", "gross_profit",
)

RAW_OPPORTUNITY_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("order_date", DateType()),
    StructField("quarter", StringType()),
    StructField("region", StringType()),
    StructField("sales_rep", StringType()),
    StructField("product_category", StringType()),
    StructField("product_name", StringType()),
    StructField("customer_type", StringType()),
    StructField("deal_size", StringType()),
    StructField("quantity", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("discount_pct", DoubleType()),
    StructField("deal_value", DoubleType()),
    StructField("deal_status", StringType()),
    StructField("sale_unit_price", DoubleType()),
    StructField("revenue", DoubleType()),
    StructField("unit_cost", DoubleType()),
    StructField("cost", DoubleType()),
    StructField("gross_profit", DoubleType()),
    StructField("ingested_at", TimestampNTZType()),
])

CLEAN_SALES_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("order_date", DateType()),
    StructField("quarter", StringType()),
    StructField("region", StringType()),
    StructField("sales_rep", StringType()),
    StructField("product_category", StringType()),
    StructField("product_name", StringType()),
    StructField("customer_type", StringType()),
    StructField("deal_size", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", MONEY),
    StructField("discount_pct", RATE),
    StructField("deal_value", MONEY),
    StructField("deal_status", StringType()),
    StructField("sale_unit_price", MONEY),
    StructField("revenue", MONEY),
    StructField("unit_cost", MONEY),
    StructField("cost", MONEY),
    StructField("gross_profit", MONEY),
])

BANDED_SALES_SCHEMA = StructType(CLEAN_SALES_SCHEMA.fields + [StructField("discount_band", StringType())])

TARGET_SCHEMA = StructType([
    StructField("region", StringType()),
    StructField("quarter", StringType()),
    StructField("quarterly_target", DoubleType()),
    StructField("actual_revenue", DoubleType()),
    StructField("attainment", DoubleType()),
    StructField("planning_note", StringType()),
    StructField("revision", LongType()),
])
# Only the first five target columns are the target record.
TARGET_COLUMNS: tuple[str, ...] = ("region", "quarter", "quarterly_target", "actual_revenue", "attainment")

STAGE_SCHEMA = StructType([
    StructField("entry_id", LongType()),
    StructField("order_id", StringType()),
    StructField("stage", StringType()),
    StructField("entered_at", TimestampNTZType()),
    StructField("competitor", StringType()),
    StructField("loss_reason", StringType()),
])

WORKBOOK_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# Rows decoded from a workbook's sales sheet: raw types, plus where each row came from.
WORKBOOK_SALES_SCHEMA = StructType([
    StructField("order_id", StringType()),
    StructField("order_date", DateType()),
    StructField("quarter", StringType()),
    StructField("region", StringType()),
    StructField("sales_rep", StringType()),
    StructField("product_category", StringType()),
    StructField("product_name", StringType()),
    StructField("customer_type", StringType()),
    StructField("deal_size", StringType()),
    StructField("quantity", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("discount_pct", DoubleType()),
    StructField("deal_value", DoubleType()),
    StructField("deal_status", StringType()),
    StructField("sale_unit_price", DoubleType()),
    StructField("revenue", DoubleType()),
    StructField("unit_cost", DoubleType()),
    StructField("cost", DoubleType()),
    StructField("gross_profit", DoubleType()),
    StructField("source_path", StringType()),
    StructField("source_row", LongType()),
])

WORKBOOK_TARGETS_SCHEMA = StructType([
    StructField("region", StringType()),
    StructField("quarter", StringType()),
    StructField("quarterly_target", DoubleType()),
    StructField("actual_revenue", DoubleType()),
    StructField("attainment", DoubleType()),
    StructField("source_path", StringType()),
    StructField("source_row", LongType()),
])
