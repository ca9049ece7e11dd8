"""Link documents whose sets of word n-grams are nearly equal, by a prefix-tree join.

Every document becomes the sorted array of its n-grams under one global order: rare ones first,
by hash, and then the frequent ones by frequency. Two sets can only be similar enough if they
share an n-gram among their first few, so documents meet in groups by those. In a group, a tree
holds the sets of the members; walking it with one set counts the overlap once for all members
with the same beginning, and leaves a branch as soon as what remains is too short.

Copies with equal sets count as one. The members of a group are compared with its first member, and
with each other only where that left them in different components. Large groups are cut into
blocks: each pair of blocks is a tree of its own, and their pairs of documents are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotalens.llm.components import connected, spanning
from quotalens.llm.storage import hinted, store
from quotalens.llm.text import mix, slices, words

#: n-grams that come last in the global order, at most; the frequency is counted over all documents.
FREQUENT = 200_000
#: Documents in a run of about 8 MB of text that must hold an n-gram to be a candidate for these.
SEEN = 4
#: Texts that must share one of their first n-grams for it to be moved among the frequent ones.
COMMON = 6
#: Members up to which a group may list pairs of documents.
SMALL_GROUP = 64
#: Documents compared in one tree.
TREE_SIZE = 256
RARE_BITS = 62


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram hash) of the word n-grams of each text; a shorter text is one n-gram."""
    w = words(texts)
    n = np.diff(w.first)
    h = np.zeros(max(len(w.hash) - size + 1, 0), np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(3) + w.hash[k: k + len(h)])
    whole = w.row[: len(h)] == w.row[size - 1:] if len(h) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < size))
    alone = np.array([mix(np.array([hash(tuple(w.hash[w.first[r]: w.first[r + 1]].tolist())) & 0xFFFFFFFFFFFFFFFF], np.uint64))[0] for r in short], np.uint64)
    return np.concatenate((w.row[: len(h)][whole], short)), np.concatenate((h[whole], alone))


def ordered_sets(texts: pa.Array, size: int, frequent: np.ndarray, rank: np.ndarray) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted keys of the global order."""
    row, h = shingle_sets(texts, size)
    keys = (h >> np.uint64(64 - RARE_BITS)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        keys = np.where(frequent[at] == keys, rank[at] + (1 << RARE_BITS), keys)
    order = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[order], np.arange(len(texts) + 1))
    keys = keys[order]
    return [np.unique(keys[a:b]) for a, b in zip(ends[:-1], ends[1:])]


class PrefixTree:
    """Sorted sets that share their beginnings: each node holds a run of keys."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.children, self.members = keys, {}, []
        self.shortest, self.longest = 1 << 60, 0    # sizes of the sets below

    def insert(self, keys: np.ndarray, member: int) -> None:
        node, at, size = self, 0, len(keys)
        while True:
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            if at == size:
                node.members.append((member, size))
                return
            child = node.children.get(int(keys[at]))
            if child is None:
                leaf = PrefixTree(keys[at:])
                leaf.members, leaf.shortest, leaf.longest = [(member, size)], size, size
                node.children[int(keys[at])] = leaf
                return
            n = min(len(child.keys), size - at)
            differ = np.flatnonzero(child.keys[:n] != keys[at: at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.keys):      # split the run where the sets part
                top = PrefixTree(child.keys[:same])
                top.shortest, top.longest = child.shortest, child.longest
                child.keys = child.keys[same:]
                top.children[int(child.keys[0])] = child
                node.children[int(keys[at])] = child = top
            node, at = child, at + same

    def similar(self, keys: np.ndarray, percent: int) -> Iterator[int]:
        """Members whose set has at least `percent` % Jaccard similarity with this one."""
        n = len(keys)
        stack = [(self, 0, 0)]
        while stack:
            node, depth, shared = stack.pop()
            place = np.searchsorted(keys, node.keys)
            shared += int(np.count_nonzero(keys[np.minimum(place, n - 1)] == node.keys)) if n else 0
            depth += len(node.keys)
            left = n - int(place[-1]) if len(place) else n
            # 100 * overlap >= percent * (n + size - overlap), with the largest overlap still possible.
            if (100 + percent) * (shared + min(left, node.longest - depth)) < percent * (n + node.shortest):
                continue
            yield from (m for m, size in node.members if (100 + percent) * shared >= percent * (n + size))
            stack += [(child, depth, shared) for child in node.children.values()]


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams (as rare keys, sorted) and the place of each by frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            for run in slices(batch, limit=8 << 20):
                sets = [k for part in slices(run) for k in ordered_sets(part.column("text"), size, none, none)]
                keys, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[n >= SEEN]), pa.array(n[n >= SEEN])], names=["key", "n"])

    top = (docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow())
    keys = top["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], (len(keys) - 1 - np.arange(len(keys)))[order]


def _extended(keys: np.ndarray, rank: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequent n-grams with more of them, which come before those already known."""
    more = more[more < (1 << RARE_BITS)]
    both = np.concatenate((keys, more))
    places = np.concatenate((rank + len(more), np.arange(len(more))[::-1]))
    order = np.argsort(both)
    return both[order], places[order]


def _compare(trees: DataFrame, docs: DataFrame, size: int, percent: int, order) -> DataFrame:
    """Similar pairs (a, b) among documents that meet in a tree: as many as connect what is similar
    there, fewer than the tree has documents.

    trees: hub and tree name a tree; stored says whether it holds the document, asked whether
    the document is compared with those it holds.
    """
    trees = store(trees, "trees")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*row, keys) for batch in batches for part in slices(batch) for *row, keys in zip(
            *(part.column(c).to_pylist() for c in ("hub", "tree", "doc_id", "stored", "asked")), ordered_sets(part.column("text"), size, *order.value)))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            tree, questions = PrefixTree(np.zeros(0, np.int64)), []
            for _, _, doc_id, stored, asked, keys in group:
                if stored:
                    tree.insert(keys, doc_id)
                if asked:
                    questions.append((doc_id, keys))
            links = list(spanning((doc_id, other) for doc_id, keys in questions for other in tree.similar(keys, percent)))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    # The texts travel, not their sets: those are several times larger and don't compress.
    together = (docs.join(hinted(trees), "doc_id").select("hub", "tree", "doc_id", "stored", "asked", "text")
                .repartition("hub", "tree").sortWithinPartitions("hub", "tree"))
    return store(together.mapInArrow(compare, "a long, b long"), "similar")


def link_near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Each document's number of distinct word n-grams and its component: (doc_id, n_shingles, component_id).

    docs: doc_id and text; other columns are ignored. Words are split at ASCII white space, A-Z
    lower-cased; a text with fewer than `size` words is one n-gram. Documents link at `percent` % Jaccard
    similarity or more; component_id is the smallest doc_id that links lead to. Null and empty
    texts link with nothing. Repeated rows each get a row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(_frequent(docs, size))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ordered_sets(part.column("text"), size, *order.value)
                n = np.array([len(k) for k in sets], np.int64)
                one, two = (np.array([int(np.bitwise_xor.reduce(mix(k.astype(np.uint64) * np.uint64(m)))) if len(k) else 0 for k in sets], np.uint64).view(np.int64)
                            for m in (3, 5))
                first = [k[: len(k) - -(-percent * len(k) // 100) + 1] for k in sets]
                ends = np.concatenate(([0], np.cumsum([len(k) for k in first]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(one), pa.array(two), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(first)))], names=["doc_id", "n", "one", "two", "first"])

    def first_keys() -> tuple[DataFrame, DataFrame, DataFrame]:
        """Sets, distinct texts, and the first keys of those."""
        sets = store(docs.mapInArrow(digest, "doc_id long, n long, one long, two long, first array<long>"), "shingle-sets")
        # Documents with equal sets are one text, named by the smallest doc_id.
        texts = store(sets.where(F.col("n") > 0).groupBy("n", "one", "two").agg(F.min("doc_id").alias("text_id")), "distinct-sets")
        entries = sets.join(hinted(texts.select(F.col("text_id").alias("doc_id"))), "doc_id", "left_semi")
        return sets, texts, entries.select("doc_id", "n", F.posexplode("first").alias("at", "key"))

    # The first keys show which n-grams are shared more often than the counts by batch could tell:
    # with those moved to the end of the order as well, hardly any document meets others by them.
    common = first_keys()[2].groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON).orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    order = docs.sparkSession.sparkContext.broadcast(_extended(*order.value, common["key"].to_numpy()))
    sets, texts, entries = first_keys()
    entries = store(entries, "first-keys")

    groups = (entries.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("members")).where(F.col("members") > 1)
              .select("key", F.col("first.doc_id").alias("hub"), F.col("first.n").alias("n_hub"), "members"))
    shared = store(entries.join(hinted(store(groups, "key-groups")), "key"), "shared-keys")
    near = lambda a, b: (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))
    yes, no = F.lit(True), F.lit(False)

    def stars(pairs: DataFrame) -> DataFrame:
        """Trees in which each document of column hub is compared with all others it is paired with."""
        trees = pairs.groupBy("hub").agg(F.ceil(F.count("*") / TREE_SIZE).alias("trees"))
        others = pairs.join(trees, "hub").select("hub", (-1 - F.pmod(F.xxhash64("doc_id"), "trees")).alias("tree"), "doc_id", yes.alias("stored"), no.alias("asked"))
        return others.unionAll(others.select("hub", "tree", F.col("hub").alias("doc_id"), no, yes).distinct())

    # First each group's members against its smallest document, ...
    first = store(shared.where((F.col("doc_id") != F.col("hub")) & near("n", "n_hub")).select("hub", "doc_id").distinct(), "pairs")
    links = _compare(stars(first), docs, size, percent, order)
    # ... then members that are still in different components: in small groups the pairs whose sizes
    # and places of the shared n-gram allow it, ...
    found = connected(links)
    placed = store(shared.join(found, shared.doc_id == found.node, "left")
                   .select("key", "hub", "members", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("component")), "placed-keys")
    x, y = (placed.where(F.col("members") <= SMALL_GROUP).alias(k) for k in "xy")
    possible = F.least(F.col("x.at"), F.col("y.at")) + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = (x.join(y, F.col("x.key") == F.col("y.key"))
             .where((F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component")) & near("x.n", "y.n")
                    & ((100 + percent) * possible >= percent * (F.col("x.n") + F.col("y.n"))))
             .select(F.col("x.doc_id").alias("hub"), F.col("y.doc_id").alias("doc_id")).distinct().join(first, ["hub", "doc_id"], "left_anti"))
    # ... and in large ones every block of members with every other.
    large = placed.where((F.col("members") > SMALL_GROUP) & (F.col("doc_id") != F.col("hub")))
    sizes = (large.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count_distinct("doc_id").alias("size"))
             .where("low < high").select("hub", F.ceil(F.col("size") / TREE_SIZE).cast("int").alias("blocks")))
    blocks = (large.select("hub", "doc_id").distinct().join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("hub", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).cast("long").alias("tree"), "doc_id",
                      (F.col("block") <= F.col("other")).alias("stored"), (F.col("block") >= F.col("other")).alias("asked")))
    more = _compare(stars(store(pairs, "pairs")).unionAll(blocks), docs, size, percent, order)
    component = store(connected(links.unionAll(more)), "components")

    named = texts.join(component, texts.text_id == component.node, "left").select("n", "one", "two", F.coalesce("component", "text_id").alias("component_id"))
    return sets.join(store(named, "named-sets"), ["n", "one", "two"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One document of each component stays: the one with the smallest doc_id. All columns stay.
    Of repeated rows of that document, one stays."""
    linked = link_near_copies(docs, size, percent)
    kept = store(linked.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("n")), "kept")
    rest = docs.join(hinted(kept.select("doc_id")), "doc_id", "left_semi").select(*docs.columns)
    return rest.dropDuplicates(["doc_id"]) if kept.where("n > 1").limit(1).count() else rest
