"""Find benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts become templates: numbers, units after a number, and names inside a sentence turn into
typed placeholders, case and punctuation go. Windows of template words are hash-joined with
those of the benchmark. Around every match the item is laid beside the document; where words were
inserted or left out, the parts before and after are added up. The words behind the placeholders
must correspond one to one, as they do when a question was given new parameters. All of it is SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotalens.llm.storage import hinted, store

#: Template words in a row that mark a place to look at; a shorter item is one window of its own length.
WINDOW = 8
#: Rows of the benchmark's window table up to which it is broadcast (28 bytes each).
BROADCAST_WINDOWS = 1_000_000
UNITS = "km|m|cm|mm|miles?|kg|g|mg|lbs?|l|ml|s|ms|h|hours?|minutes?|seconds?|days?|years?|dollars?|euros?|cents?|percent|degrees?"
#: Applied in this order; none adds or removes white space, so words keep their places.
PLACEHOLDERS = (
    (rf"(?<=[0-9]\x20)(?:{UNITS})(?![\p{{L}}\p{{N}}])", "<unit>"),
    (r"(?<![\p{L}\p{N}<])[0-9]+(?:[.,:/][0-9]+)*", "<number>"),
    (r"(?<=[\p{Ll},;]\x20)\p{Lu}\p{Ll}+", "<name>"),
    (r"[^\p{L}\p{N}\x20<>]+", ""),
)


def one_spaced(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "))


def template_words(text: Column) -> Column:
    """Words of the template, one for each word of the one-spaced text."""
    for pattern, placeholder in PLACEHOLDERS:
        text = F.regexp_replace(text, pattern, placeholder)
    return F.split(F.lower(text), " ", -1)


def template_windows(hashes: Column, length: Column) -> Column:
    """(at, window): a hash for each run of `length` template words, given the hashes of the words."""
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - length), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(hashes, i + 1, length)).alias("window")))
    return F.when(F.size(hashes) >= length, runs).otherwise(F.array().cast("array<struct<at:int,window:bigint>>"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, share, placeholders).

    docs: doc_id and text; benchmark: item_id and text; other columns are ignored. `share` is
    the part of the item's template words that stand at one place of the document, at least
    `min_share`; up to half as many words as the item has may be inserted or missing at a point.
    Each part between such points needs WINDOW template words in a row that are unchanged, a shorter item all.
    `placeholders` counts the places where the template stands for a number, name or unit.
    A pair whose placeholders don't correspond one to one is left out, and an item of nothing but
    placeholders is only found word for word. Null and empty texts
    match nothing, repeated rows give one row for each pair, empty tables an empty result.
    """
    items = (benchmark.select(F.col("item_id"), one_spaced(F.col("text")).alias("item")).where(F.col("item") != "").distinct()
             .withColumn("item_words", template_words(F.col("item"))).withColumn("n", F.size("item_words")))
    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w)).alias("hashes")
    item_windows = store(items.select("item_id", "n", hashes(F.col("item_words")))
                         .select("item_id", "n", F.inline(template_windows(F.col("hashes"), F.least("n", F.lit(WINDOW)))).alias("item_at", "window")), "benchmark-windows")
    small = item_windows.count() <= BROADCAST_WINDOWS
    # At most WINDOW lengths.
    lengths = [r[0] for r in item_windows.select(F.least("n", F.lit(WINDOW))).distinct().collect()] or [WINDOW]
    windows = (docs.select("doc_id", hashes(template_words(one_spaced(F.col("text")))))
               .select("doc_id", F.inline(F.concat(*[template_windows(F.col("hashes"), F.lit(n)) for n in lengths])).alias("doc_at", "window")))
    matched = windows.join(F.broadcast(item_windows) if small else item_windows, "window")
    # Windows of one copy of an item lie at one distance from those of the document; inserted and
    # missing words change it a little, another copy by the length of the item.
    shifts = matched.select("doc_id", "item_id", "n", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = (F.col("shift") - F.lag("shift").over(by_shift) > F.col("n") / 2).cast("int")
    places = store(shifts.withColumn("apart", F.coalesce(apart, F.lit(0))).select("doc_id", "item_id", "shift", F.sum("apart").over(by_shift).alias("place")),
                   "benchmark-places")

    # The stretch of the document that the item would cover, word by word beside the item.
    own = one_spaced(F.col("text"))
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    here = lambda words: F.slice(words, F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("n"))
    there = lambda words: F.slice(words, skipped + 1, F.col("n"))
    side_by_side = F.arrays_zip(there(F.col("item_words")).alias("kind"), here(template_words(own)).alias("found"),
                                there(F.split("item", " ", -1)).alias("item"), here(F.split(own, " ", -1)).alias("doc"))
    one = ["doc_id", "item_id", "body", "item_body"]       # ids may be repeated with other texts
    same = (docs.select("doc_id", "text").join(hinted(places), "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", F.xxhash64("text").alias("body"), F.xxhash64("item").alias("item_body"), "n", "place", "shift", skipped.alias("skipped"),
                    F.posexplode(side_by_side).alias("k", "p"))
            .where(F.col("p.kind") == F.col("p.found")).select(*one, "n", "place", "shift", (F.col("k") + F.col("skipped")).alias("at"), "p.kind", "p.item", "p.doc")
            .repartition("doc_id", "item_id"))
    # A word of the item counts once, where most words around it are the same.
    run = F.col("at") - F.row_number().over(Window.partitionBy(*one, "shift").orderBy("at"))
    weight = F.struct(F.count("*").over(Window.partitionBy(*one, "shift", "run")).alias("run"), F.count("*").over(Window.partitionBy(*one, "shift")).alias("all"), "shift")
    words = (same.withColumn("run", run).withColumn("weight", weight).groupBy(*one, "n", "place", "at")
             .agg(F.max_by(F.struct("kind", "item", "doc"), "weight").alias("word")).select(*one, "n", "place", "word.*"))
    slot = F.col("kind").isin("<number>", "<name>", "<unit>")
    distinct = lambda *fields: F.size(F.collect_set(F.when(slot, F.struct(*fields))))
    found = words.groupBy(*one, "n", "place").agg(
        (F.count("*") / F.col("n")).alias("share"), F.count(F.when(slot, 1)).cast("int").alias("placeholders"),
        distinct("item", "doc").alias("pairs"), distinct("item").alias("item_slots"), distinct("doc").alias("doc_slots"),
        (F.max(~slot & (F.col("kind") != "")) | F.min(F.col("item") == F.col("doc"))).alias("telling"))
    return (found.where((F.col("share") >= min_share) & (F.col("pairs") == F.col("item_slots")) & (F.col("pairs") == F.col("doc_slots")) & F.col("telling"))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("placeholders").alias("placeholders")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item; all columns and repeated rows stay."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(hinted(store(leaks, "leaks")), "doc_id", "left_anti").select(*docs.columns)
