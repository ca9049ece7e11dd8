"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotalens.llm.storage import store


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0):
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most `per_class` labelled texts of each class with their weight: (text, label, weight).

    Held-out documents and null labels are left out. The rows are picked by a hash of doc_id, so
    a rerun picks the same ones; a row's weight is the number of labelled rows it stands for.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out())
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id")
    picked = None
    for value, total in sorted(totals.items()):
        rows = (known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
                .withColumn("weight", F.lit(max(1.0, total / per_class))))
        picked = rows if picked is None else picked.unionAll(rows)
    if picked is None:
        picked = known.withColumn("weight", F.lit(1.0))
    # At most 2 * per_class rows of three numbers: small enough to broadcast.
    return store(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                 .join(F.broadcast(picked), "doc_id").select("text", "label", "weight"), "labelled")
