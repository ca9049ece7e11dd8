"""Which tokens of one vocabulary stand for which of another, counted over a corpus.

Both tokenizers encode every text. Where a token of each ends at the same byte, the two are linked.
The links are an inverted index: for each pair of ids, compressed bitmaps of the documents
that hold it, with further bitmaps for the binary digits of how often. Popcounts of the bitmaps give the
pair's counts, and the same postings then carry the counts back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from quotalens.llm.storage import store
from quotalens.llm.text import slices, worker_state

#: Documents of a chunk at most, and bytes of text that a task holds at once (one document at least).
CHUNK_DOCS = 4096
CHUNK_BYTES = 8 << 20
BITMAP_BYTES = CHUNK_DOCS // 8
INDEX_SCHEMA = ("chunk long, doc_id long, slot int, n_a long, n_b long, n_groups long, groups_sha256 string, "
                "a int, b int, plane int, n int, docs binary")
SCORE_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
# Both vocabularies may be cut before a blank between other characters; texts with such places are encoded whole.
UNCUT = re.compile(r"\A |\s | \Z")
# How byte-level vocabularies of this kind split a text before merging; ids are ranks, the lowest merges first.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that are encoded in one call.
RUN = 256
#: Texts from this length on go to a slower encoder with equal results, which has no limit on runs of white space.
LONG = 200_000


def byte_of_symbol() -> dict[str, int]:
    """The bytes that the symbols of a byte-level vocabulary stand for: printable Latin-1 characters
    are their own code, the other bytes follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Token bytes by id, and ids as text with either mark that may follow them in a list of groups."""

    def __init__(self, tokens: list[bytes], end_of_side: str):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.labels = [f"{k}{mark}" for mark in (",", end_of_side) for k in range(len(tokens))]


class Pieces(NamedTuple):
    """Distinct pieces of text in both vocabularies: for each, whether its tokens spell it, its numbers of tokens
    and links, and its groups as text. `pairs` holds the links of all pieces in order, as a << 32 | b."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    links: np.ndarray
    pairs: np.ndarray
    groups: pa.LargeBinaryArray


def _data(values: pa.Array) -> memoryview:
    """The bytes of all values of a binary array in a row."""
    values = values.cast(pa.large_binary())
    if not len(values) or values.buffers()[2] is None:
        return memoryview(b"")
    at = np.frombuffer(values.buffers()[1], np.int64)
    return memoryview(values.buffers()[2]).cast("B")[at[values.offset]: at[values.offset + len(values)]]


class PairEncoder:
    """Encodes pieces of text with a byte-level BPE file and a piece model, and aligns the tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer
        with open(byte_level_file, encoding="utf-8") as file:
            symbols = json.load(file)["model"]["vocab"]
        codes = byte_of_symbol()
        ranks = {bytes(codes[c] for c in t): k for t, k in symbols.items() if all(c in codes for c in t)}
        tokens = [b""] * (max(symbols.values()) + 1)
        for token, k in ranks.items():
            tokens[k] = token
        self.a = Vocabulary(tokens, "|")
        self.one = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.long = Tokenizer.from_file(byte_level_file)
        self.long.encode_special_tokens = True
        self.two = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [(self.two.id_to_piece(k), self.two.is_byte(k)) for k in range(self.two.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces], ";")
        self.labels = pa.array([t.encode() for t in self.a.labels + self.b.labels], pa.large_binary())

    def _ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of " " + text, and of the text, to which the piece model adds the blank."""
        one = [self.one.encode_ordinary(" " + t) if len(t) < LONG else self.long.encode(" " + t, add_special_tokens=False).ids for t in texts]
        return [np.array(x, np.int64) for x in one], [np.array(x, np.int64) for x in self.two.encode(texts, num_threads=1)]

    def _spells(self, text: str, one: np.ndarray, two: np.ndarray) -> bool:
        wanted = b" " + text.encode()
        return _data(self.a.bytes.take(pa.array(one))) == wanted and _data(self.b.bytes.take(pa.array(two))) == wanted

    def encode(self, pieces: list[str], first_alone: int) -> Pieces:
        """Align the tokens of each piece with a blank before it. Pieces from `first_alone` on
        can't be joined to others: they hold blanks or end with white space."""
        sizes = np.array([len(p.encode()) + 1 for p in pieces], np.int64)
        sound = np.ones(len(pieces), bool)
        ids: tuple[list, list] = ([], [])
        joined = [" ".join(pieces[k: min(k + RUN, first_alone)]) for k in range(0, first_alone, RUN)]
        starts = [*range(0, first_alone, RUN), *range(first_alone, len(pieces))]
        for start, text, one, two in zip(starts, texts := joined + pieces[first_alone:], *self._ids(texts)):
            if self._spells(text, one, two):
                ids[0].append(one)
                ids[1].append(two)
                continue
            own = pieces[start: min(start + RUN, first_alone)] if start < first_alone else [text]
            for k, (piece, *both) in enumerate(zip(own, *self._ids(own)), start):
                sound[k] = self._spells(piece, *both)
                if sound[k]:
                    ids[0].append(both[0])
                    ids[1].append(both[1])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in ids)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        piece_ends = np.cumsum(sizes * sound)
        n_a, n_b, links = (np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0) for ends in (ends_a, ends_b, common))
        # Each group lists its tokens of one vocabulary, then those of the other.
        before_b = np.concatenate(([0], last_b + 1))[np.searchsorted(common, ends_a)]
        upto_a = (last_a + 1)[np.searchsorted(common, ends_b)]
        label = np.empty(len(a) + len(b), np.int64)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a], closes_b[last_b] = 1, 1
        label[np.arange(len(a)) + before_b] = a + closes_a * len(self.a.sizes)
        label[np.arange(len(b)) + upto_a] = len(self.a.labels) + b + closes_b * len(self.b.sizes)
        text = self.labels.take(pa.array(label))
        at = np.frombuffer(text.buffers()[1], np.int64)[: len(label) + 1] if len(label) else np.zeros(1, np.int64)
        offsets = np.concatenate(([0], at[np.cumsum(n_a + n_b)]))
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(offsets), text.buffers()[2] or pa.py_buffer(b"")])
        return Pieces(sound, n_a, n_b, links, a[last_a] << 32 | b[last_b], groups)


def _encoder(byte_level_file: str, piece_file: str) -> PairEncoder:
    state, key = worker_state(), f"pair encoder {byte_level_file} {piece_file}"
    if key not in state:
        state[key] = PairEncoder(byte_level_file, piece_file)
    return state[key]


def _bitmaps(pair: np.ndarray, slot: np.ndarray, pairs: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each pair with documents (rows sorted by pair and slot): its number, their count, and their bitmap,
    which lists 16-bit slots if that is shorter than one bit for each slot."""
    n = np.bincount(pair, minlength=pairs)
    found = np.flatnonzero(n)
    n = n[found]
    ends = np.cumsum(n)
    data = slot.astype("<u2").tobytes()
    out = [data[2 * (e - k): 2 * e] for e, k in zip(ends.tolist(), n.tolist())]
    for k in np.flatnonzero(2 * n >= BITMAP_BYTES):
        bits = np.zeros(CHUNK_DOCS, np.uint8)
        bits[slot[ends[k] - n[k]: ends[k]]] = 1
        out[k] = np.packbits(bits).tobytes()
    return found, n, pa.array(out, pa.binary())


def _slots(docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `_bitmaps`: (row, slot) of every document in the bitmaps."""
    sizes = pc.binary_length(docs).to_numpy(zero_copy_only=False)
    short, full = np.flatnonzero(sizes < BITMAP_BYTES), np.flatnonzero(sizes == BITMAP_BYTES)
    listed = np.frombuffer(_data(docs.take(pa.array(short))), "<u2")
    bits = np.frombuffer(_data(docs.take(pa.array(full))), np.uint8).reshape(len(full), BITMAP_BYTES)
    row, slot = np.nonzero(np.unpackbits(bits, axis=1))
    return np.concatenate((np.repeat(short, sizes[short] // 2), full[row])), np.concatenate((listed.astype(np.int64), slot))


def _index_chunk(encoder: PairEncoder, chunk: int, batch: pa.RecordBatch, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of a chunk's documents, then those of its postings."""
    rows, n_pieces, words = batch.num_rows, [], []
    for text in batch.column("text").to_pylist():
        own = [] if not text else [text] if UNCUT.search(text) else text.split(" ")
        n_pieces.append(len(own))
        words += own
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    del words
    distinct = coded.dictionary.to_pylist()
    alone = np.array([" " in p or p[-1].isspace() for p in distinct], bool)
    order = np.argsort(alone, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    piece = rank[coded.indices.to_numpy()]
    found = encoder.encode([distinct[k] for k in order], int((~alone).sum()))
    row = np.repeat(np.arange(rows), n_pieces)
    # The tokens of a text spell it if those of all its pieces do.
    broken = np.unique(row[~found.sound[piece]])
    if len(broken):
        keep = ~np.isin(row, broken)
        row, piece = row[keep], piece[keep]
    totals = [np.bincount(row, x[piece], rows).astype(np.int64) for x in (found.n_a, found.n_b, found.links)]
    groups = found.groups.take(pa.array(piece))
    text, at = groups.buffers()[2], np.frombuffer(groups.buffers()[1], np.int64) if len(piece) else np.zeros(1, np.int64)
    data, bounds = memoryview(text or b""), at[np.searchsorted(row, np.arange(rows + 1))].tolist()
    digests = [hashlib.sha256(data[s: e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:])]

    def emit(size: int, **columns) -> pa.RecordBatch:
        columns["chunk"] = np.full(size, chunk)
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    yield emit(rows, doc_id=batch.column("doc_id"), slot=np.arange(rows), n_a=totals[0], n_b=totals[1], n_groups=totals[2], groups_sha256=digests)

    # Count each piece of a document once, then each of its pairs.
    pieces = len(found.sound)
    if not pieces or not len(row):
        return
    place, times = np.unique(row * pieces + piece, return_counts=True)
    row, piece = place // pieces, place % pieces
    codes, pair = np.unique(found.pairs, return_inverse=True)
    n = found.links[piece]
    first = np.cumsum(found.links)[piece] - n
    link = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    place, which = np.unique(pair[link] * CHUNK_DOCS + np.repeat(row, n), return_inverse=True)
    more = np.bincount(which, np.repeat(times, n)).astype(np.int64) - 1
    pair, slot = place // CHUNK_DOCS, place % CHUNK_DOCS
    plane, digit = 0, np.ones(len(place), bool)
    while plane == 0 or more.any():
        if digit.any():
            which, count, docs = _bitmaps(pair[digit], slot[digit], len(codes))
            yield emit(len(which), a=codes[which] >> 32, b=codes[which] & 0xFFFFFFFF, plane=np.full(len(which), plane), n=count, docs=docs)
        more = more if plane == 0 else more >> 1
        plane, digit = plane + 1, more & 1 == 1


def link_index(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The stored index of a corpus: a row for each document and one for each bitmap.

    docs: doc_id and text; other columns are ignored, and repeated rows are documents of their own. Texts that are null or
    empty, or that a tokenizer's tokens don't spell, have no tokens. Documents are numbered by slots within chunks.
    Bitmaps of plane 0 hold the documents with a pair of ids; a document in plane k > 0 has 2^(k-1) further links of it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, chunk, held, size = _encoder(byte_level_file, piece_file), TaskContext.get().partitionId(), 0, [], 0
        parts = (part.slice(k, CHUNK_DOCS) for batch in batches for part in slices(batch) for k in range(0, part.num_rows, CHUNK_DOCS))
        for part in parts:
            if held and (size + part.nbytes > CHUNK_BYTES or sum(p.num_rows for p in held) + part.num_rows > CHUNK_DOCS):
                yield from _index_chunk(encoder, task << 32 | chunk, pa.concat_batches(held), schema)
                chunk, held, size = chunk + 1, [], 0
            held.append(part)
            size += part.nbytes
        if held:
            yield from _index_chunk(encoder, task << 32 | chunk, pa.concat_batches(held), schema)

    schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for name, kind in (c.split(" ") for c in INDEX_SCHEMA.split(", "))])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return store(rows.mapInArrow(index, INDEX_SCHEMA), "token-links")


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, n_docs, n_links, best) of every linked pair of ids; `best` marks those that no other
    pair with the same b exceeds. A b has at most as many pairs as the other vocabulary has tokens."""
    links = F.col("n") * F.pow(F.lit(2), F.greatest(F.col("plane") - 1, F.lit(0))).cast("long")
    counts = index.where(F.col("plane").isNotNull()).groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("n_docs"), F.sum(links).alias("n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _score_chunk(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up what the postings of a chunk bring to its documents."""
    n_best, total = np.zeros(CHUNK_DOCS, np.int64), np.zeros(CHUNK_DOCS, np.int64)
    for batch in postings.to_batches():
        row, slot = _slots(batch.column("docs"))
        plane, links, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("plane", "n_links", "best"))
        times = np.int64(1) << np.maximum(plane.astype(np.int64) - 1, 0)
        np.add.at(total, slot, (times * links)[row])
        np.add.at(n_best, slot, (times * best)[row])
    slot = docs["slot"].to_numpy()
    return pa.table({"doc_id": docs["doc_id"], "n_a": docs["n_a"], "n_b": docs["n_b"], "n_groups": docs["n_groups"], "n_links": docs["n_groups"],
                     "n_best": n_best[slot], "count_sum": total[slot], "groups_sha256": docs["groups_sha256"]})


def document_links(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every document's tokens, groups and links, how many links are their b's best, and the sum of their pairs' counts.

    groups_sha256 is the digest of the aligned groups, `a1,a2|b1;a3|b2,b3`, or empty without tokens. Both sides of a chunk are bounded
    by the chunk's size, so no group grows with the corpus.
    """
    documents = index.where(F.col("plane").isNull()).select(F.col("chunk").alias("of_chunk"), "slot", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    postings = (index.where(F.col("plane").isNotNull()).select("chunk", "a", "b", "plane", "docs").join(pairs.select("a", "b", "n_links", "best"), ["a", "b"])
                .select("chunk", "plane", "docs", "n_links", "best"))
    return documents.groupBy("of_chunk").cogroup(postings.groupBy("chunk")).applyInArrow(_score_chunk, SCORE_SCHEMA)
