"""Token ids of a corpus as Parquet list columns that can be read selectively."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotalens.llm.text import slices, worker_state

TOKEN_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, lang string, source string, ids array<int>"
# White space other than the blank and the line feed; texts with it are encoded in one piece.
RARE_SPACES = ("\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
               "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
# Marks where a text is cut. Texts that hold it are never cut, as it is one of the rare spaces.
CUT = "\x1f"
# Marks at the end of a word, which are cut off; an apostrophe may belong to the letters after it.
LAST_MARKS = rf"([A-Za-z])([!-&(-/:-@\[-`{{-~]+{CUT})"
# Bytes of text whose distinct words are encoded together (one text at least); they take about 15 times as much memory.
CHUNK_BYTES = 8 << 20
# Pieces that are encoded as one text, and such texts in one call.
RUN = 64
CALL = 1024
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",                 # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "true",            # the ids: at most the vocabulary's size
    "parquet.enable.dictionary#doc_id": "false",    # ascending: delta
    "parquet.enable.dictionary#start_in_shard": "false",
}


class Encoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct piece of a chunk once and many pieces in a call.

    The tokenizer's split pattern never joins a character to white space after it, nor a letter to a mark
    after it, so a text may be cut there and the ids concatenated.
    Texts that end with white space, hold rare kinds of it or the name of a special token are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join((rf"[ \n]\z|[{RARE_SPACES}]", *special))
        # Each symbol of a token stands for one byte.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, k in self.tokenizer.get_vocab().items():
            self.sizes[k] = len(token)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end."""
        found = [np.array(e.ids, "<u4") for k in range(0, len(texts), CALL)
                 for e in self.tokenizer.encode_batch_fast(texts[k: k + CALL], add_special_tokens=False)]
        return np.concatenate([np.zeros(0, "<u4"), *found]), np.cumsum([len(x) for x in found], dtype=np.int64)

    def _pieces(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each piece. Pieces that begin with white space are joined to those before them,
        and the ids are cut by the tokens' bytes afterwards."""
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        joined = pc.match_substring_regex(pieces, r"\A[ \n]").to_numpy(zero_copy_only=False)
        joined[::RUN] = False
        bounds = np.concatenate(([0], ends))[np.append(np.flatnonzero(~joined), len(pieces))].tolist()
        data = memoryview(pieces.buffers()[2] or b"")
        ids, _ = self._ids([str(data[s:e], "utf-8") for s, e in zip(bounds, bounds[1:])])
        return _binary(ids, np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right"))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by the end id, and where each text's end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.uncut)
        cut = pc.if_else(whole, "", texts)
        for old, new in ((" ", f"{CUT} "), ("\n", f"{CUT}\n"), (f" {CUT}", " "), (f"\n{CUT}", "\n")):
            cut = pc.replace_substring(cut, old, new)
        lists = pc.split_pattern(pc.replace_substring_regex(cut, LAST_MARKS, rf"\1{CUT}\2"), CUT)
        bounds, coded = lists.offsets.to_numpy().astype(np.int64), lists.values.dictionary_encode()
        # Whole texts take the place of the empty piece that was left of them; the end id follows every text.
        uncut = texts.filter(whole)
        piece = coded.indices.to_numpy().astype(np.int64)
        piece[bounds[:-1][whole.to_numpy(zero_copy_only=False)]] = len(coded.dictionary) + np.arange(len(uncut))
        piece = np.insert(piece, bounds[1:], len(coded.dictionary) + len(uncut))
        table = pa.concat_arrays([self._pieces(coded.dictionary), _binary(*self._ids(uncut.to_pylist())), _binary(np.array([end_id], "<u4"), np.array([1]))])
        found = table.take(pa.array(piece))
        ends = np.frombuffer(found.buffers()[1], np.int64)[bounds[1:] + np.arange(1, len(texts) + 1)] // 4
        return np.frombuffer(found.buffers()[2], "<i4", ends[-1]), ends


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Runs of ids, given where each ends, as binary values of four bytes an id."""
    offsets = 4 * np.concatenate(([0], ends)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def _encoder(tokenizer_file: str) -> Encoder:
    state, key = worker_state(), f"encoder {tokenizer_file}"
    if key not in state:
        state[key] = Encoder(tokenizer_file)
    return state[key]


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      row_group_bytes: int = 64 << 20, page_rows: int = 1000) -> None:
    """Encode every whole text and write the ids in ascending doc_id order.

    docs: doc_id and text; lang and source are stored beside the ids when present, other
    columns are left out. A null or empty text has the end id alone. Rows without a
    doc_id come first; rows that share one are ordered by text. An empty table gives an
    empty token table. Each file is one shard: `start_in_shard` counts the ids before a
    document in its file, so a reader can seek; row groups and pages are small enough for
    the page index to skip what a query doesn't need.
    """
    extra = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c)
             for c in ("lang", "source")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=CHUNK_BYTES):
                ids, ends = encoder.encode(part.column("text"), end_id)
                n = np.diff(ends, prepend=0)
                offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(n), shard, np.int32)), pa.array(start + ends - n), pa.array(n),
                     part.column("lang"), part.column("source"), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                    names=["doc_id", "shard", "start_in_shard", "n_tokens", "lang", "source", "ids"])
                start += int(ends[-1])
        # The worker lives on after the task: give back what the chunks took.
        pa.default_memory_pool().release_unused()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *extra)
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, TOKEN_SCHEMA).write.options(**WRITE_OPTIONS)
     .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; only the selected columns, row groups and pages are read."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def shard_starts(tokens: DataFrame) -> DataFrame:
    """Ids in all shards before each one: (shard, shard_start), a row for each file."""
    sums = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))


def token_digest(tokens: DataFrame) -> DataFrame:
    """Where each stored document starts in the corpus, its length and the CRC-32 of its ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "shard", "start_in_shard", "n_tokens")),
                                              pa.array(crc, pa.int64())],
                                             names=["doc_id", "shard", "start_in_shard", "n_tokens", "ids_crc32"])

    read = tokens.select("doc_id", "shard", "start_in_shard", "n_tokens", "ids").mapInArrow(
        checksums, "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long")
    # One row for each file: small enough to broadcast at any size of corpus.
    return (read.join(F.broadcast(shard_starts(tokens)), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"))
