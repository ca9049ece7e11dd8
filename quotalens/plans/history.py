"""Every version of each opportunity with its period of validity, merged from arriving batches.

A merge stores one row for each opportunity and arrival time of its batch: the greatest of those that came
at that time. Readers take the greatest over all merges, so batches may come in any order, a replayed batch
changes nothing, and a merge writes no more than its batch, however long the history is. Versions are worked
out when the history is read, because a late row may split a period in two, and an arrival that changed
nothing today may end a version tomorrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotalens.functions.columns import typed_sales_columns
from quotalens.operators.cleaning import CLEAN_SALES_SQL, drop_null_keys
from quotalens.plans import storage
from quotalens.plans.upsert import arrival_batches
from quotalens.schema import SALES_COLUMNS
from quotalens.sources.tables import read_opportunities

KEY = ["order_id", "ingested_at"]


def _arrivals(raw: DataFrame) -> DataFrame:
    """(order_id, ingested_at, row): the greatest typed row of each opportunity and arrival time."""
    typed = drop_null_keys(raw).select(*typed_sales_columns(), "ingested_at")
    return typed.groupBy(*KEY).agg(F.max(F.struct(*SALES_COLUMNS)).alias("row"))


def merge_history(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Merge raw rows into the stored history; readers see them when they are whole."""
    run = storage.new_run(table_dir)
    _arrivals(batch).write.option("compression", "zstd").parquet(f"{run}/arrivals")
    storage.commit(spark, run)


def versions(arrivals: DataFrame) -> DataFrame:
    """The opportunity columns of each version, valid_from, valid_to (NULL for the current one) and the
    sorted names of the columns that changed. An arrival opens a version if any column differs from the one before."""
    in_order = Window.partitionBy("order_id").orderBy("ingested_at")
    before = F.col("before")
    changed = F.array_compact(F.array(*[F.when(~F.col("row")[c].eqNullSafe(before[c]), F.lit(c)) for c in sorted(SALES_COLUMNS)]))
    opened = (arrivals.withColumn("before", F.lag("row").over(in_order))
              .where(before.isNull() | ~F.col("row").eqNullSafe(before))
              .withColumn("changed_columns", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed)))
    return (opened.withColumn("valid_to", F.lead("ingested_at").over(in_order))
            .select("row.*", F.col("ingested_at").alias("valid_from"), "valid_to", "changed_columns"))


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The versions of the stored history."""
    merged = spark.read.parquet(*[f"{run}/arrivals" for run in storage.committed_runs(spark, table_dir)])
    # An opportunity's rows are brought together once, for the greatest of each time and for the versions.
    return versions(merged.repartition("order_id").groupBy(*KEY).agg(F.max("row").alias("row")))


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The opportunity rows that were valid at a moment, to run any report as of then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*SALES_COLUMNS)


def opportunity_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the history of the raw rows, one arrival year per merge."""
    table_dir = storage.new_run(storage.job_base(spark, "opportunity_history", out_dir))
    for _, rows in arrival_batches(read_opportunities(spark, data_dir)):
        merge_history(spark, table_dir, rows)
    return read_history(spark, table_dir)


def _history_sql() -> str:
    columns = ", ".join(SALES_COLUMNS)
    typed = CLEAN_SALES_SQL.replace("FROM opportunity_rows", ", ingested_at FROM opportunity_rows")
    greatest = ", ".join(f"{c} DESC NULLS LAST" for c in SALES_COLUMNS)
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(SALES_COLUMNS))
    return f"""WITH typed AS ({typed}),
arrivals AS (SELECT * FROM typed
             QUALIFY row_number() OVER (PARTITION BY order_id, ingested_at ORDER BY {greatest}) = 1),
compared AS (SELECT *, row_number() OVER w AS nth, list_filter([{changes}], lambda c: c IS NOT NULL) AS changes
             FROM arrivals WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST))
SELECT {columns}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST) AS valid_to,
       CASE WHEN nth = 1 THEN [] ELSE changes END AS changed_columns
FROM compared WHERE nth = 1 OR len(changes) > 0"""


# Reference SQL (DuckDB): every version of every opportunity.
OPPORTUNITY_HISTORY_SQL = _history_sql()
