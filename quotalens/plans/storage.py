"""Where jobs write, and how a finished output replaces an earlier one.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(or a folder the caller passes). Every run writes into a fresh run folder and
marks it committed only after all of its outputs are complete; readers take
the newest committed run. A rerun therefore replaces earlier output as a whole,
a run stopped midway is never read, and no job deletes anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

COMMIT_MARKER = "_committed"
#: Rows of a text file at most. Readers can't split a file whose records may span lines or that is compressed.
FILE_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def job_base(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    base = out_dir.rstrip("/") if out_dir else f"{work_root(spark)}/quotalens"
    return f"{base}/{job}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_run(base: str) -> str:
    """A fresh run folder; names sort by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, run: str) -> str:
    """Mark a run complete; written last, so its presence means every output is whole."""
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("committed_at")) \
        .coalesce(1).write.mode("errorifexists").json(f"{run}/{COMMIT_MARKER}")
    return run


def is_committed(spark: SparkSession, run: str) -> bool:
    return exists(spark, f"{run}/{COMMIT_MARKER}/_SUCCESS")


def latest_run(spark: SparkSession, base: str) -> str:
    """The newest committed run folder under `base`."""
    for name in reversed(list_names(spark, base)):
        if name.startswith("run-") and is_committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    raise FileNotFoundError(f"no committed run under {base}")


def committed_runs(spark: SparkSession, base: str) -> list[str]:
    """Every committed run folder under `base`, oldest first, for tables that keep each run's rows."""
    return [f"{base}/{name}" for name in list_names(spark, base) if name.startswith("run-") and is_committed(spark, f"{base}/{name}")]


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """The frame with a row count collected while it is written (no second pass)."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Parquet; returns the number of rows written."""
    df, obs = _observed(df)
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return obs.get["rows"]


def write_csv(df: DataFrame, path: str, compression: str = "none") -> int:
    """CSV with a header; NULL as an empty field, empty text as "", spaces kept.
    Returns the number of rows written."""
    df, obs = _observed(df)
    (df.write.mode("errorifexists").option("compression", compression).option("maxRecordsPerFile", FILE_ROWS)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))
    return obs.get["rows"]


def write_json_records(df: DataFrame, path: str, compression: str = "none") -> int:
    """JSON records, one per line; dates as YYYY-MM-DD and NULL fields kept.
    Returns the number of rows written."""
    df, obs = _observed(df)
    (df.write.mode("errorifexists").option("compression", compression).option("maxRecordsPerFile", FILE_ROWS)
     .option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", False)
     .json(path))
    return obs.get["rows"]


def write_json_document(one_row: DataFrame, path: str) -> int:
    """A single JSON object (the DataFrame holds one row); returns the row count."""
    return write_json_records(one_row.coalesce(1), path)
