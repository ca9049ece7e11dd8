"""Toxicity scores from a linear model over character n-grams.

The features are the presence of hashed character n-grams, each scaled by its naive Bayes
log-count ratio between toxic and other texts; a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotalens.functions.optimize import minimise, summed
from quotalens.llm.storage import store
from quotalens.llm.text import slices
from quotalens.llm.training import held_out, labelled_sample

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
#: Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 10_000
#: n-grams that the model weighs: those whose ratio is the most certain.
FEATURES = 1 << 14
#: Bytes of text whose n-grams a task holds at once; they take about a hundred times as much memory.
GRAM_SLICE = 1 << 19


def present_grams(texts: list[str], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the n-grams present in each text, each once; `keep` marks the wanted buckets."""
    gap = "\0" * max(ORDERS)
    padded = [f" {t.lower()} ".replace("\n", " ") for t in texts]
    codes = np.frombuffer(gap.join(padded).encode("utf-32-le", "replace"), "<u4")
    starts = np.cumsum([0] + [len(t) + len(gap) for t in padded[:-1]])
    found = []
    for n in ORDERS:
        if len(codes) < n:
            continue
        h = np.zeros(len(codes) - n + 1, np.uint32)
        for k in range(n):
            h *= np.uint32(0x01000193)
            h ^= codes[k: len(codes) - n + 1 + k]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
        h >>= np.uint32(32 - BUCKET_BITS)
        at = np.flatnonzero(keep[h]) if keep is not None else np.arange(len(h))
        row = np.searchsorted(starts, at, side="right") - 1
        found.append((row << BUCKET_BITS) | h[at])
    both = np.concatenate([np.zeros(0, np.int64), *found])
    # np.unique would build a hash table, which takes several times the memory and time of sorting.
    both.sort()
    first = np.ones(len(both), bool)
    first[1:] = both[1:] != both[:-1]
    both = both[first]
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each n-gram bucket (0: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        row, bucket = present_grams(texts, self.weights != 0)
        z = np.bincount(row, self.weights[bucket], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _class_counts(sample: DataFrame) -> DataFrame:
    """Texts of each class with every bucket: (bucket, toxic, clean), added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for part in slices(batch, limit=GRAM_SLICE):
                row, bucket = present_grams(part.column("text").to_pylist())
                label = part.column("label").to_numpy()[row]
                for k in (0, 1):
                    sums[k] += np.bincount(bucket[label == k], minlength=1 << BUCKET_BITS).astype(np.int32)
        at = np.flatnonzero(sums.any(axis=0))
        for lo in range(0, len(at), 100_000):
            some = at[lo: lo + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[1][some]), pa.array(sums[0][some])], names=["bucket", "toxic", "clean"])

    return sample.mapInArrow(count, "bucket long, toxic int, clean int").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def logistic_regression(rows: DataFrame, values: np.ndarray, presence: np.ndarray, penalty: float = 1e-4, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weight of each feature and the intercept, fitted on stored rows (features array<int>, label, share).

    `values` scales the features, `presence` is the share of rows with each, and the shares of all rows add up to 1.
    The rows stay in Spark, which adds up the gradient at each step; the weights alone travel.
    """

    def loss(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[float, np.ndarray]:
        lists, label, share = batch.column("features"), batch.column("label").to_numpy(), batch.column("share").to_numpy()
        feature = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        odds = np.bincount(row, (values * weights[:-1])[feature], len(lists)) + weights[-1]
        error = share * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label)
        return float(share @ (np.logaddexp(0, odds) - label * odds)), np.append(values * np.bincount(feature, error[row], len(values)), error.sum())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = summed(rows, loss, weights)
        slope = penalty * np.append(weights[:-1], 0)
        return value + float(slope @ weights) / 2, gradient + slope

    found = minimise(objective, np.zeros(len(values) + 1), np.append(presence * values ** 2 / 4 + penalty, 0.25), tolerance=1e-5, steps=steps)
    return found[:-1], float(found[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from at most `per_class` labelled texts of each class (labels: doc_id and toxic).

    Without labels of both classes the model gives every text the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class)
    sizes = {r["label"]: (r["n"], r["w"]) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    weights = np.zeros(1 << BUCKET_BITS, np.float64)
    if len(sizes) < 2:
        return ToxicityModel(weights, 10.0 if 1 in sizes else -10.0)
    toxic, clean = float(sizes[1][0]), float(sizes[0][0])
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    seen = F.col("toxic") + F.col("clean")
    chosen = (_class_counts(sample).where(seen >= 4)
              .select("bucket", ratio.alias("ratio"), F.abs(ratio / error).alias("certainty"), (seen / (toxic + clean)).alias("presence"))
              .where(F.col("certainty") >= 3).orderBy(F.desc("certainty"), "bucket").limit(FEATURES).toPandas())
    if chosen.empty:
        return ToxicityModel(weights, float(np.log(sizes[1][1] / sizes[0][1])))
    buckets, ratios = chosen["bucket"].to_numpy(), chosen["ratio"].to_numpy()
    place = np.full(len(weights), -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    total = float(sizes[0][1] + sizes[1][1])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=GRAM_SLICE):
                row, bucket = present_grams(part.column("text").to_pylist(), place >= 0)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(place[bucket])), part.column("label"),
                                                  pa.array(part.column("weight").to_numpy() / total)], names=["features", "label", "share"])

    rows = store(sample.mapInArrow(features, "features array<int>, label int, share double"), "toxicity-features")
    found, intercept = logistic_regression(rows, ratios, chosen["presence"].to_numpy())
    weights[buckets] = found * ratios
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted (1 at `threshold` or above) of every whole text.

    docs: doc_id and text; other columns are ignored. Null and empty texts have the score of a text
    without any known n-gram; repeated rows each get a row.
    """
    # One number for each bucket: 8 MB at any size of corpus.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, limit=GRAM_SLICE):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own.score(texts))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below `threshold`; all columns and repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, limit=GRAM_SLICE):
                yield part.filter(pa.array(own.score([t or "" for t in part.column("text").to_pylist()]) < threshold))

    return docs.mapInArrow(keep, docs.schema)
