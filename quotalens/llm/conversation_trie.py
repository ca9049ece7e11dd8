"""The prefix tree of a corpus of conversations, and what training on shared beginnings once would save.

Every distinct beginning of a conversation is a node. The tree is peeled from its deepest level: the
conversations that end at a level join the nodes that survive from below, rows with an equal
path become one node, and each node loses its last turn to stand for its parent. Each level is one
aggregation with partial sums, so a beginning that a third of all conversations share costs no more than others.
Most conversations end in many turns that they share with no other; those are peeled in one step, so that the
number of levels follows from the longest shared beginning and not from the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from quotalens.llm.storage import fresh_path, store

WORD = r"[^\x20\x09-\x0D]+"
PATH = "array<struct<turn_key:bigint,words:int>>"
CHUNK_SCHEMA = f"key_1 long, key_2 long, conv_id long, path {PATH}, n long, ids string"
ENDS_SCHEMA = f"path {PATH}, conv_id long, n_convs long, ends_sha256 string"

# The digest of no ids.
NO_IDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): for each turn, in order, a hash of role and text and the text's number of words.

    turns: conv_id, turn, role and text; other columns are ignored. A null turn number comes first, turns
    with an equal number are ordered by hash, a null role or text is empty. Repeated rows are turns of their own.
    Rows without a conv_id belong to no conversation and are left out. An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("turn_key"),
        F.regexp_count(text, F.lit(WORD)).cast("int").alias("words"))
    return (keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turn_key", "words"))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["turn_key"].alias("turn_key"), t["words"].alias("words"))).alias("path")))


def _group_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Rows of a sorted batch whose keys differ from those of the row before."""
    one, two = (batch.column(c).to_numpy() for c in ("key_1", "key_2"))
    return np.flatnonzero(np.concatenate(([True], (one[1:] != one[:-1]) | (two[1:] != two[:-1]))))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each group of a sorted batch as one text, with the group's path and size."""
    for batch in batches:
        if batch.num_rows:
            starts = _group_starts(batch)
            bounds = np.append(starts, batch.num_rows)
            ids = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), batch.column("conv_id").cast(pa.string())), ",")
            first = batch.take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*(first.column(c) for c in ("key_1", "key_2", "conv_id", "path")), pa.array(np.diff(bounds)), ids],
                                             names=["key_1", "key_2", "conv_id", "path", "n", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of sorted pieces, with the digest of its joined ids. Holds one batch and one digest."""
    key = digest = None
    path, least, count = None, 0, 0

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.concat_arrays([d[0] for d in done]), *(pa.array([d[k] for d in done], t) for k, t in
                                           ((1, pa.int64()), (2, pa.int64()), (3, pa.string())))], names=["path", "conv_id", "n_convs", "ends_sha256"])

    for batch in batches:
        done = []
        columns = [batch.column(c).to_pylist() for c in ("key_1", "key_2", "conv_id", "n", "ids")]
        for k, (one, two, conv_id, n, ids) in enumerate(zip(*columns)):
            if (one, two) == key:
                digest.update(b"," + ids.encode())
                count += n
                continue
            if key is not None:
                done.append((path, least, count, digest.hexdigest()))
            key, digest, path, least, count = (one, two), hashlib.sha256(ids.encode()), batch.column("path").slice(k, 1), conv_id, n
        if done:
            yield rows(done)
    if key is not None:
        yield rows([(path, least, count, digest.hexdigest())])


def _ended(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: path, smallest conv_id, their number, and the digest of all their ids.

    A digest has to read its ids in order, so the ids of a large group are sorted and joined by many
    tasks, and one task streams over the joined pieces.
    """
    keyed = paths.select(F.xxhash64("path").alias("key_1"), F.xxhash64(F.lit(1), "path").alias("key_2"), "conv_id", F.col("path").cast(PATH).alias("path"))
    order = ["key_1", "key_2", "conv_id"]
    pieces = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, CHUNK_SCHEMA)
    return pieces.repartition("key_1", "key_2").sortWithinPartitions(*order).mapInArrow(_digests, ENDS_SCHEMA)


def _with_cuts(ended: DataFrame) -> DataFrame:
    """Add `cut`, a depth from which on a path is the only one on its nodes: the first power of two of
    which that is true, or the path's length."""
    powers = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda depth: depth <= F.size("path"))
    beginnings = ended.select("conv_id", "path", F.explode(powers).alias("cut")).select("conv_id", "cut", F.xxhash64(F.slice("path", 1, F.col("cut"))).alias("key"))
    alone = (beginnings.groupBy("cut", "key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
             .where(F.col("n") == 1).groupBy("conv_id").agg(F.min("cut").alias("cut")))
    return ended.join(alone, "conv_id", "left").withColumn("cut", F.coalesce("cut", F.size("path")))


def _tail_nodes(ended: DataFrame) -> DataFrame:
    """The nodes below each path's cut; each has one child, the next, and the last one none."""
    turns = ended.where(F.size("path") > F.col("cut")).select(
        "conv_id", "n_convs", "ends_sha256", "cut", F.size("path").alias("length"), F.posexplode("path").alias("at", "turn")).where(F.col("at") >= F.col("cut"))
    on = Window.partitionBy("conv_id").orderBy(F.desc("at"))
    last = F.col("at") + 1 == F.col("length")
    return turns.select("conv_id", (F.col("at") + 1).cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs",
                        F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                        F.sum((F.col("n_convs") - 1) * F.col("turn.words")).over(on).alias("saved_tokens"),
                        F.when(last, F.col("ends_sha256")).otherwise(F.lit(NO_IDS)).alias("ends_sha256"))


def conversation_trie(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    paths: conv_id, not repeated, and path as `conversation_paths` makes it; a path may be empty.
    conv_id is a node's smallest conversation, which with depth names the node; parent_conv_id names its parent.
    n_convs counts the conversations that begin so, n_children and n_leaves the nodes next below and the
    childless ones at or below it. saved_tokens adds up, over the node and all below it, the words of
    the last turn for each conversation but one. ends_sha256 is the digest of the comma-joined ids of
    the conversations that end there. No conversations give no nodes.
    """
    spark = paths.sparkSession
    ended = store(_with_cuts(store(_ended(paths), "ended-conversations")), "cut-conversations")
    deepest = ended.agg(F.max("cut")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                                         "saved_tokens long, ends_sha256 string")
    folder = fresh_path(spark, "conversation-trie")
    tail = F.slice("path", F.col("cut") + 1, F.greatest(F.size("path") - F.col("cut"), F.lit(0)))
    tail_words = F.aggregate(tail, F.lit(0).cast("long"), lambda total, turn: total + turn["words"])
    goes_on = F.size("path") > F.col("cut")
    below = None
    for depth in range(deepest, -1, -1):
        rows = ended.where(F.col("cut") == depth).select(
            F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", goes_on.cast("int").alias("child"), goes_on.cast("int").alias("n_leaves"),
            ((F.col("n_convs") - 1) * tail_words).alias("saved_tokens"), F.when(~goes_on, F.col("ends_sha256")).alias("ends_sha256"))
        if below is not None:
            rows = rows.unionAll(below.select(F.slice("path", 1, depth), "conv_id", "n_convs", F.lit(1), "n_leaves", "saved_tokens", F.lit(None)))
        words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], F.lit(0))
        level = (rows.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
                                          F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.max("ends_sha256").alias("ends_sha256"))
                 .select("path", "conv_id", "n_convs", "n_children", F.greatest("leaves", F.lit(1)).alias("n_leaves"),
                         (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
        level.write.parquet(f"{folder}/depth={depth}")
        below = spark.read.schema(level.schema).parquet(f"{folder}/depth={depth}")
    nodes = spark.read.parquet(folder).withColumn("depth", F.col("depth").cast("long"))
    parents = nodes.where(F.col("n_children") > 0).select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)).cast("int")))
    return (nodes.withColumn("above", above).join(parents, F.col("above") == F.col("parent_path"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
            .unionAll(_tail_nodes(ended)))
