"""Read report CSV files back into typed rows with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType

from quotalens.schema import BANDED_SALES_SCHEMA


# Spark's CSV reader turns a quoted empty field into its null marker when that
# marker is the empty string. Quoted empties are read as this private-use
# character instead and mapped back to empty text after parsing.
_EMPTY_MARK = "\ue000"


#: Files from this many bytes on are read in parts where no record of theirs spans lines.
LARGE_FILE = 128 << 20


def _by_form(spark: SparkSession, path: str, large_file: int) -> tuple[list[str], list[str]]:
    """The files to read whole, and those to read in parts.

    Every line of a file is a record of its own if each has an even number of quotes and no carriage return
    before its end. Only large files are looked at.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", F.col("_metadata.file_path").alias("uri")).collect()
    large = {f["uri"]: f["path"] for f in files if f["length"] >= large_file}
    if large:
        odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
        spanning = spark.read.text(list(large.values()), lineSep="\n").where(odd | F.col("value").rlike(r"\r.")).select(F.col("_metadata.file_path").alias("uri")).distinct().collect()
        for row in spanning:
            del large[row["uri"]]
    parts = sorted(large.values())
    return sorted({f["path"] for f in files} - set(parts)), parts


def read_csv(spark: SparkSession, path: str, schema: StructType, large_file: int = LARGE_FILE) -> DataFrame:
    """Header CSV as written by the exports: an empty field is NULL, "" is empty text.

    Quoted fields may hold commas, quotes and line breaks, so records are parsed
    across lines; a malformed record fails the read instead of being dropped.
    Files of `large_file` bytes or more without line breaks in fields are split over tasks.
    """
    def read(paths: str | list[str], across_lines: bool) -> DataFrame:
        return (spark.read.schema(schema)
                .option("header", True).option("quote", '"').option("escape", '"')
                .option("nullValue", "").option("emptyValue", _EMPTY_MARK)
                .option("multiLine", across_lines).option("mode", "FAILFAST")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("dateFormat", "yyyy-MM-dd")
                .csv(paths))

    whole, parts = _by_form(spark, path, large_file)
    df = read(whole if parts and whole else path, True) if whole or not parts else read(parts, False)
    if whole and parts:
        df = df.unionAll(read(parts, False))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The analysis-ready opportunity CSV: 19 typed columns plus discount_band."""
    return read_csv(spark, path, BANDED_SALES_SCHEMA)
