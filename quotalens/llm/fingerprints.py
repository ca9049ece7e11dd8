"""Document fingerprints by consistent weighted sampling.

A document is a weighted set: its words (A-Z lower-cased) and how often each occurs. Every
sample draws, from a hash of the word and the sample's number, two Gamma(2, 1) values r and c
and a uniform b. A word of weight w has the quantised weight exp(r * (t - b)) with
t = floor(ln(w) / r + b), and the rank c / (weight * exp(r)); the sample is the lowest rank in
the document. Two documents have the same lowest rank exactly if they picked the same word
at the same quantised weight, and the chance of that is the generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

#: The standard error of a likeness s is sqrt(s * (1 - s) / SAMPLES): at most 0.044.
SAMPLES = 128
#: Samples that one row of an aggregation takes. With many more, its code gets too long to be compiled.
GROUP = 8
#: The values of r: the middles of so many equally likely ranges of Gamma(2, 1).
RANGES = 1024
#: The values of c: so many levels, each half as likely as the one before, in so many steps. Low values
#: decide, so they are as finely told apart as high ones at any length of text.
LEVELS, STEPS = 24, 256
SPACES = r"[\x20\x09-\x0D]+"


def _gamma_table(chances: np.ndarray, change: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> Column:
    """A constant array of (changed) Gamma(2, 1) values that are exceeded from below with the given chances."""
    x = np.concatenate(([0], np.geomspace(1e-6, 40, 400_000)))
    values = change(np.interp(chances, -np.expm1(-x) - x * np.exp(-x), x))
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")    # one expression to plan, not one for each value


def draw_tables() -> tuple[Column, Column]:
    """All values of ln(c), level by level, and of r."""
    steps = (1 + (np.arange(STEPS) + 0.5) / STEPS) / 2
    return _gamma_table(np.outer(0.5 ** np.arange(LEVELS), steps).ravel(), np.log), _gamma_table((np.arange(RANGES) + 0.5) / RANGES)


def sample_draws(seed: Column, tables: tuple[Column, Column]) -> tuple[Column, Column, Column]:
    """ln(c), r and b from the 64-bit hash of a word and a sample's number: 24 bits for the level, 8 for the step, 10 for r, 22 for b."""
    coins = F.shiftrightunsigned(seed, 40).bitwiseOR(F.lit(1 << (LEVELS - 1)))
    level = F.bit_count(F.bitwise_not(coins).bitwiseAND(coins - 1))     # the zeros at the end
    step = F.shiftrightunsigned(seed, 32).bitwiseAND(F.lit(STEPS - 1)).cast("int")
    r = F.shiftrightunsigned(seed, 22).bitwiseAND(F.lit(RANGES - 1)).cast("int")
    return F.get(tables[0], level * STEPS + step), F.get(tables[1], r), (seed.bitwiseAND(F.lit((1 << 22) - 1)) + F.lit(0.5)) / float(1 << 22)


def log_rank(log_weight: Column, log_c: Column, r: Column, b: Column) -> Column:
    """ln(c / (y * exp(r))) with the quantised weight y."""
    return log_c - r * (F.floor(log_weight / r + b) - b + 1)


def adjacent_documents(docs: DataFrame, parts: int) -> DataFrame:
    """Put each document beside its successor with one shuffle: (part, row, guest, doc_id, text, next_text).

    Documents go to ranges of doc_id, cut at quantiles that are themselves doc_ids. The first
    document of a range is also sent, as a guest, to the range before it (that of the first
    range to the last), so every document finds its successor in its own range.
    """
    lowest = -(1 << 63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"), F.col("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = keyed.agg(F.min("key").alias("low"), F.percentile_approx("key", [k / parts for k in range(1, parts)], 100_000).alias("cuts")).first()
    bounds = sorted({cuts["low"], *(cuts["cuts"] or [])}) if cuts["low"] is not None else [lowest]
    edges = F.array(*[F.lit(x) for x in bounds])
    part = F.size(F.filter(edges, lambda e: e <= F.col("key")))
    home = keyed.withColumn("part", part)
    opens = F.element_at(edges, F.col("part")) == F.col("key")
    before = F.when(F.col("part") > 1, F.col("part") - 1).otherwise(F.lit(len(bounds)))
    places = F.when(opens, F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(F.col("part"), F.lit(False).alias("guest"))))
    spread = home.select("key", "doc_id", "text", F.explode(places).alias("at")).select("at.part", "at.guest", "key", "doc_id", "text")
    order = Window.partitionBy("part").orderBy("guest", "key", "text")
    return (spread.withColumn("row", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order)))


def sample_texts(rows: DataFrame, keys: list[str], texts: tuple[str, ...], samples: int = SAMPLES) -> DataFrame:
    """Signatures of one or more versions of each row's text: the keys and, for every text column,
    an array of `samples` 32-bit values named like it.

    The words of all versions are counted together, so a word that several share is drawn once.
    Rows that lie together by one of the keys are not shuffled again. Texts without words (and
    null ones) have an empty set: rows where no version has words are left out, and in others
    the samples of such a version are all 0.
    """
    fold = lambda c: F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    versions = F.array(*[F.struct(F.lit(k).alias("version"), F.col(t).alias("t")) for k, t in enumerate(texts)])
    words = rows.select(*keys, F.explode(versions).alias("x")).select(*keys, "x.version", F.explode(F.split(fold(F.col("x.t")), SPACES)).alias("word"))
    counts = (words.where(F.col("word") != "").groupBy(*keys, F.xxhash64("word").alias("word"))
              .agg(*[F.sum((F.col("version") == k).cast("int")).alias(f"n_{k}") for k in range(len(texts))]))
    groups = F.array(*[F.struct(F.lit(g).alias("group"), F.xxhash64("word", F.lit(g)).alias("seed")) for g in range(-(-samples // GROUP))])
    # A word has a row for each different weight. `in_k` is 0 in the versions with that weight and null in others: added to a
    # rank it leaves those out of the minimum, while a condition would have every rank computed once for each version.
    weights = F.array_distinct(F.array(*[f"n_{k}" for k in range(len(texts))]))
    inside = [f"in_{k}" for k in range(len(texts))]
    spread = (counts.withColumn("weight", F.explode(weights)).where("weight > 0")
              .select(*keys, F.ln("weight").alias("log_weight"), *[F.when(F.col(f"n_{k}") == F.col("weight"), 0.0).alias(c) for k, c in enumerate(inside)],
                      F.explode(groups).alias("x")).select(*keys, "log_weight", *inside, "x.group", "x.seed"))
    tables = draw_tables()
    ranks = [log_rank(F.col("log_weight"), *sample_draws(F.xxhash64(F.col("seed").bitwiseXOR(F.lit(i))), tables)) for i in range(GROUP)]
    lowest = spread.groupBy(*keys, "group").agg(*[F.min(rank + F.col(c)).alias(f"low_{k}_{i}") for i, rank in enumerate(ranks) for k, c in enumerate(inside)])
    # Only whether two samples are equal matters from here on, which half as many bytes tell.
    sample = lambda low: F.when(F.col(low).isNotNull(), F.hash(low)).otherwise(0)
    runs = lowest.select(*keys, F.struct("group", *[F.array(*[sample(f"low_{k}_{i}") for i in range(GROUP)]).alias(f"run_{k}")
                                                    for k in range(len(texts))]).alias("run"))
    ordered = runs.groupBy(*keys).agg(F.array_sort(F.collect_list("run")).alias("runs"))
    return ordered.select(*keys, *[F.slice(F.flatten(F.col(f"runs.run_{k}")), 1, samples).alias(t) for k, t in enumerate(texts)])


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES, parts: int | None = None) -> DataFrame:
    """Fingerprints of every whole text, and of an edited version of it that shares its first half.

    docs: doc_id and text; other columns are ignored. In the edited text the last
    floor(n_chars / 2) code points are replaced by the first as many (or all) of the next
    document in ascending doc_id order (after the last: the first). Returns doc_id, n_chars,
    edited_sha256, and three arrays of `samples` values: fingerprint, edited_fingerprint and
    next_fingerprint, that of the next document. The samples of a text without words are all 0.
    Null texts count as empty, rows that share a doc_id are ordered by text, and rows without a
    doc_id come first.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = adjacent_documents(docs, parts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    texts = pairs.withColumn("edited", edited)
    # doc_id is among the keys so that both uses of `texts` need the same columns and share one shuffle.
    sampled = sample_texts(texts, ["part", "row", "doc_id"], ("text", "edited"), samples).select(
        "part", "row", F.col("text").alias("own"), F.col("edited").alias("changed"))
    facts = texts.select("part", "row", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    empty = F.array_repeat(F.lit(0), samples)
    order = Window.partitionBy("part").orderBy("row")
    return (facts.join(sampled, ["part", "row"], "left")
            .select("part", "row", "guest", "doc_id", "n_chars", "edited_sha256", F.coalesce("own", empty).alias("fingerprint"),
                    F.coalesce("changed", empty).alias("edited_fingerprint"))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where(~F.col("guest")).drop("part", "row", "guest"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a).cast("double")


def as_text(samples: str) -> Column:
    """A fingerprint as hexadecimal text, 8 digits for each sample."""
    return F.array_join(F.transform(F.col(samples), lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_digest(prints: DataFrame) -> DataFrame:
    return prints.select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                         as_text("edited_fingerprint").alias("edited_fingerprint"), likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness("fingerprint", "next_fingerprint").alias("near_next"))
