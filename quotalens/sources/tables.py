"""Read the stored raw tables with their fixed schemas.

A data folder holds one Parquet table per input: `opportunity_rows`,
`opportunity_stages`, `quarter_targets` and `workbook_files`. Reads declare the schema, so nothing is
inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotalens.schema import RAW_OPPORTUNITY_SCHEMA, STAGE_SCHEMA, TARGET_SCHEMA, WORKBOOK_FILE_SCHEMA

OPPORTUNITIES = "opportunity_rows"
TARGETS = "quarter_targets"
STAGES = "opportunity_stages"
WORKBOOKS = "workbook_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw opportunity rows, as loaded: nothing trimmed, cast or removed."""
    return spark.read.schema(RAW_OPPORTUNITY_SCHEMA).parquet(table_path(data_dir, OPPORTUNITIES))


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly target records as kept by planning, notes included."""
    return spark.read.schema(TARGET_SCHEMA).parquet(table_path(data_dir, TARGETS))


def read_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage log: one row each time an opportunity enters a stage."""
    return spark.read.schema(STAGE_SCHEMA).parquet(table_path(data_dir, STAGES))


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of uploaded workbook files with their binary content."""
    return spark.read.schema(WORKBOOK_FILE_SCHEMA).parquet(table_path(data_dir, WORKBOOKS))
