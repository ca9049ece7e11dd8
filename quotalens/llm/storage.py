"""Intermediate tables of a job, written to the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotalens.plans.storage import work_root


#: Rows of ids and small numbers up to which a table is broadcast (at most 32 bytes each).
BROADCAST_ROWS = 2_000_000


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new folder under the session's shared folder; nothing is ever overwritten."""
    return f"{work_root(spark)}/quotalens-llm/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write the rows once and read them back: later steps neither recompute them nor
    depend on an executor that may be lost."""
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(stored: DataFrame) -> DataFrame:
    """A stored table of ids, with a broadcast hint if its rows, counted here, are few enough.
    Larger ones are left to a shuffled join, which splits hot keys."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
