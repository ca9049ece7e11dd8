"""Lines that many documents share, as compressed keep bitmaps, and texts without them.

Only 64-bit line hashes are shuffled and sorted, never lines. The result names the lines to
drop in each document, so that a corpus is cleaned by one join and the decision can be stored,
inspected or combined with others before any text is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotalens.llm.storage import store

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lines are heavy beyond this part of all lines; there are fewer of them than this number.
HEAVY = 1000


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _line_key(min_chars: int):
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(F.length(bare) >= min_chars, F.xxhash64(F.translate(bare, CAPITALS, CAPITALS.lower())))
    return key


def _version(text: Column) -> Column:
    """Tells texts apart that share a doc_id."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _heavy_keys(lines: DataFrame) -> DataFrame:
    """Keys that hold more than 1 / HEAVY of all lines, and some others: at most HEAVY rows."""
    top = F.expr(f"approx_top_k(key, {HEAVY}, {10 * HEAVY})")
    return lines.agg(top.alias("top")).select(F.explode("top.item").alias("key"))


def line_bitmaps(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """(doc_id, version, gaps) of every document that loses lines.

    Lines are equal if they are so without white space at both ends and with A-Z lower-cased.
    Those of at least `min_chars` characters that stand in `min_docs` documents or more go, all but
    the first by doc_id and position if `keep_first`. `gaps` is the keep bitmap with gap
    coding: for each dropped line, in order, how many lines before it stay since the last dropped one.

    docs: doc_id and text; other columns are ignored. Rows that share a doc_id count as one document,
    a null doc_id is one too; `version`, a hash of the text, tells their texts apart. Null and
    empty texts have one empty line. An empty table gives an empty result.

    Hashes are partitioned by range and sorted by document and position, so that documents are
    counted, and first lines found, in one pass over each range. Lines that make up a large part of the
    corpus are counted apart, with partial sums, and never meet in one task.
    """
    hashed = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version(F.col("text")).alias("version"),
                               F.transform(text_lines(F.col("text")), _line_key(min_chars)).alias("keys"))
                   .where(F.exists("keys", lambda k: k.isNotNull())), "line-keys")
    lines = hashed.select("doc_id", "version", F.posexplode("keys").alias("pos", "key")).where(F.col("key").isNotNull())
    heavy = store(_heavy_keys(lines), "heavy-lines")
    place = F.struct("doc_id", "version", "pos")

    # Both broadcasts hold at most HEAVY rows.
    of_heavy = lines.join(F.broadcast(heavy), "key")
    per_document = of_heavy.groupBy("key", "doc_id").agg(F.min(place).alias("first"))
    shared = (per_document.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("first").alias("first"))
              .where(F.col("n_docs") >= min_docs).select("key", "first"))
    heavy_lines = of_heavy.join(F.broadcast(shared), "key").select("doc_id", "version", "pos", (place == F.col("first")).alias("is_first"))

    by_key = Window.partitionBy("key")
    others = (lines.join(F.broadcast(heavy), "key", "left_anti")
              .repartitionByRange("key").sortWithinPartitions("key", "doc_id", "version", "pos")
              .withColumn("nth_doc", F.dense_rank().over(by_key.orderBy("doc_id")))
              .withColumn("nth_line", F.row_number().over(by_key.orderBy("doc_id", "version", "pos")))
              .withColumn("n_docs", F.max("nth_doc").over(by_key))
              .where(F.col("n_docs") >= min_docs)
              .select("doc_id", "version", "pos", (F.col("nth_line") == 1).alias("is_first")))
    dropped = heavy_lines.unionAll(others)
    if keep_first:
        dropped = dropped.where(~F.col("is_first"))
    at = dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    before = F.concat(F.array(F.lit(-1)), F.slice("at", 1, F.size("at") - 1))
    return at.select("doc_id", "version", F.zip_with("at", before, lambda a, b: a - b - 1).alias("gaps"))


def kept_text(text: Column, gaps: Column) -> Column:
    """The lines that a keep bitmap leaves, joined by line feeds; all of them if it is null."""
    flags = F.flatten(F.transform(gaps, lambda n: F.concat(F.array_repeat(F.lit(True), n), F.array(F.lit(False)))))
    kept = F.zip_with(text_lines(text), flags, lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line))
    return F.when(gaps.isNull(), F.coalesce(text.cast("string"), F.lit(""))).otherwise(F.array_join(kept, "\n"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents with the text that their bitmaps leave (null texts become empty), n_lines, the lines each
    had, and n_dropped, those it has lost. All columns but these and repeated rows stay."""
    own = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), _version(F.col("text")).alias("own_version"))
    joined = own.join(bitmaps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own_version") == F.col("version")), "left")
    text = F.col("doc")["text"]
    columns = [kept_text(text, F.col("gaps")).alias("text") if c == "text" else F.col("doc")[c].alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, F.size(text_lines(text)).cast("long").alias("n_lines"), F.coalesce(F.size("gaps"), F.lit(0)).cast("long").alias("n_dropped"))
