"""Score texts with a bitwise language model that mixes several hashed contexts.

A word is predicted bit by bit, with a blank at its end. Six predictors each look at another
context: nothing, the last one to four bytes of the word, and the whole word so far. A predictor
has the counts of zeros and ones that followed its context, kept in hashed slots. A gate, the
position in the word and how well the longest context is known, picks the weights with which the
predictions are mixed in the logistic domain; the weights are learned online, and a last table
corrects the mixed probability adaptively. The counts come from every training text. Since no context
reaches beyond its word, a word always costs the same number of bits, so each distinct word is
predicted once and not once for each place in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from quotalens.llm.storage import store
from quotalens.llm.text import mix, slices, words
from quotalens.llm.training import held_out

ORDERS = 6
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
POSITIONS = 8                   # gates by position in the word; later ones share the last
TRUST = np.array([1, 3, 16, 256])      # occurrences at which the whole-word context is trusted more
GATES = POSITIONS * (ORDERS - 1 + len(TRUST))
STEPS = 33                      # levels of the last correction
#: Words whose counts and scores every task keeps at hand; the others are joined.
FREQUENT_WORDS = 1_000_000
LESSONS = 16                    # times each task learns from a run of words before it goes on
END = b"\0"                     # the end of a text, learned and predicted in place of a word
END_HASH = -1                   # its place among the hashes of words
MIN_P = 1 / 4096


class Symbols(NamedTuple):
    """The bytes of several words, each with its contexts. A beginning that a word has in common with
    the word before it is there once: sorted words need the fewest symbols."""

    word: np.ndarray        # which word, for every byte of it
    symbol: np.ndarray      # which symbol, likewise
    byte: np.ndarray        # from here on an entry for each symbol
    position: np.ndarray
    contexts: np.ndarray    # a hash for each order

    def sum(self, values: np.ndarray) -> np.ndarray:
        """For each symbol, the values of all words that have it."""
        return np.bincount(self.symbol, values[self.word], len(self.byte))


def symbols(texts: list[bytes]) -> Symbols:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    word = np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes
    position = np.arange(len(data)) - starts[word]
    powers = np.full(int(position.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[position], dtype=np.uint64)))
    begun = sums - np.append(sums[starts][word], np.uint64(0))      # the word before each byte
    after = sums[1:] - sums[starts][word]
    # A byte is new unless the word before has the same beginning up to it.
    last = np.maximum(word - 1, 0)
    new = (word == 0) | (position >= sizes[last])
    new |= after != after[np.where(new, 0, starts[last] + position)]
    by_position = np.argsort(position, kind="stable")
    latest = np.maximum.accumulate(np.where(new[by_position], np.arange(len(data)), 0))
    symbol = np.empty(len(data), np.int64)
    symbol[by_position] = (np.cumsum(new) - 1)[by_position[latest]]

    contexts = np.zeros((ORDERS, len(data)), np.uint64)
    for k in range(1, ORDERS - 1):
        before = np.concatenate((np.zeros(k, np.uint8), data[:-k]))[: len(data)]
        before = np.where(position >= k, before.astype(np.uint64) + np.uint64(1), np.uint64(0))
        contexts[k] = contexts[k - 1] * np.uint64(257) + before
    contexts[-1] = begun[:-1]
    contexts = contexts[:, new]
    for k in range(ORDERS):
        contexts[k] = mix(contexts[k] * np.uint64(ORDERS) + np.uint64(k))
    return Symbols(word, symbol, data[new], position[new], contexts)


def bits(s: Symbols) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of all bytes: node (the bits before it), bit, slots by order."""
    for k in range(8):
        node = (np.uint64(1) << np.uint64(k)) | (s.byte.astype(np.uint64) >> np.uint64(8 - k))
        bit = (s.byte >> (7 - k)) & 1
        slots = ((s.contexts ^ (node * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)
        yield node.astype(np.int64), bit, slots.astype(np.int64)


def squash(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -12, 12)))


def judged(ones: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each slot of each order tells: its stretched prediction by confidence and plain, and how
    well its context is known (a level for the gate; that of the whole word is above all others)."""
    n = ones + zeros
    z = np.log(ones + 0.02) - np.log(zeros + 0.02)
    known = np.where(n > 0, np.arange(ORDERS)[:, None], 0)
    known[-1] = np.where(n[-1] > 0, ORDERS - 2 + np.searchsorted(TRUST, n[-1], side="right"), 0)
    # The two numbers of a slot lie together as one complex value, so they are looked up at once.
    return (z * n / (n + 4) + 1j * (z * (n > 0) * 0.25)).astype(np.complex64), known.astype(np.uint8)


class Mixer:
    """Predict bits from the counts; `learn` also moves the weights and the last correction."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None, correction: np.ndarray | None = None):
        self.counts = counts                    # order, slot, bit
        self.weights = np.full((GATES, 2 * ORDERS), 0.3, np.float32) if weights is None else weights
        levels = squash(np.linspace(-8, 8, STEPS))
        self.correction = np.tile(levels, (256, 1)) if correction is None else correction
        self._tables: dict[bool, tuple[np.ndarray, np.ndarray]] = {}

    def tables(self, learning: bool) -> tuple[np.ndarray, np.ndarray]:
        """What every slot tells. For learning there are two entries a slot, one for each bit, with one
        occurrence of it taken out of the counts, so that no word helps to predict itself."""
        if learning not in self._tables:
            zeros, ones = self.counts[:, :, 0], self.counts[:, :, 1]
            if learning:
                without = judged(ones, np.maximum(zeros - 1, 0)), judged(np.maximum(ones - 1, 0), zeros)
                self._tables[learning] = tuple(np.stack(pair, 2).reshape(ORDERS, 2 * SLOTS) for pair in zip(*without))
            else:
                self._tables[learning] = judged(ones, zeros)
        return self._tables[learning]

    def steps(self, s: Symbols, learning: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]]:
        """For each of the eight bits of all bytes, sorted by gate: places in s, inputs, bit, node, and
        (gate, begin, end) of the gates present."""
        told, known = self.tables(learning)
        position = (np.minimum(s.position, POSITIONS - 1) * (GATES // POSITIONS)).astype(np.uint8)
        for node, bit, slots in bits(s):
            cells = slots * 2 + bit if learning else slots
            gate = position + np.max([known[k].take(cells[k]) for k in range(ORDERS)], axis=0)
            order = np.argsort(gate, kind="stable")
            x = np.stack([told[k].take(cells[k].take(order)) for k in range(ORDERS)], 1).view(np.float32)
            ends = np.cumsum(np.bincount(gate, minlength=GATES)).tolist()
            yield order, x, bit[order], node[order], [(g, a, b) for g, (a, b) in enumerate(zip([0] + ends, ends)) if a < b]

    def mixed(self, x: np.ndarray, node: np.ndarray, gates: list) -> tuple[np.ndarray, np.ndarray]:
        """Probability of a one before the last correction, and the cell of that."""
        z = np.empty(len(x), np.float32)
        for g, a, b in gates:
            np.dot(x[a:b], self.weights[g], out=z[a:b])
        np.clip(z, -8, 8, out=z)
        return squash(z), node * STEPS + np.rint((z + 8) * ((STEPS - 1) / 16)).astype(np.int64)

    def learn(self, texts: list[bytes], times: np.ndarray, rate: float = 0.1, lessons: int = LESSONS) -> None:
        """Online steps, one for each bit position; words count as often as they occur, damped."""
        s = symbols(texts)
        share = s.sum(times ** 0.75).astype(np.float32)
        steps = [(x, bit, node, gates, share[order]) for order, x, bit, node, gates in self.steps(s, True)]
        cells, flat = 256 * STEPS, self.correction.reshape(-1)
        for _ in range(lessons):
            for x, bit, node, gates, own in steps:
                mixed, cell = self.mixed(x, node, gates)
                pull = own * (bit - mixed)
                for g, a, b in gates:
                    self.weights[g] += rate / own[a:b].sum() * (pull[a:b] @ x[a:b])
                hits, ones = np.bincount(cell, own, cells), np.bincount(cell, own * bit, cells)
                flat += (ones - hits * flat) / (hits + 50)

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each word with its end."""
        s = symbols(texts)
        total = np.zeros(len(s.byte))
        for order, x, bit, node, gates in self.steps(s, False):
            mixed, cell = self.mixed(x, node, gates)
            p = np.clip((mixed + self.correction.reshape(-1)[cell]) / 2, MIN_P ** 2, 1 - MIN_P ** 2)
            total[order] += np.log10(np.where(bit == 1, p, 1 - p))
        return np.bincount(s.word, total[s.symbol], len(texts))


def _runs(batch: pa.RecordBatch, rows: int = 8192) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of a vocabulary batch with their words, each with the blank at its end."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        for some in slices(part, "word", 1 << 17):
            yield some, [w if w == END else w + b" " for w in some.column("word").to_pylist()]


def vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct words of all texts: (hash, word, n), n in training texts. The end of a text is one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, times, found = [], [], []
            for part in slices(batch, limit=1 << 23):
                texts = part.column("text")
                w = words(texts)
                train = part.column("train").to_numpy(zero_copy_only=False)
                h, first, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
                n = np.bincount(inverse, train[w.row].astype(np.float64), len(h)).astype(np.int64)
                spelled = b" ".join(t.encode().lower() for t in texts.to_pylist() if t).split()
                hashes.append(h.view(np.int64)), times.append(n), found.append(pa.array([spelled[i] for i in first], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.concat_arrays(found), pa.array(np.concatenate(times))], names=["hash", "word", "n"])

    rows = docs.select("text", (~held_out(parts=7, part=2)).alias("train"))
    found = rows.mapInArrow(count, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))
    ends = rows.agg(F.count_if("train").alias("n")).select(F.lit(END_HASH).cast("long").alias("hash"), F.lit(END).alias("word"), "n")
    found = found.unionAll(ends)
    # Words with the same beginning lie together, their groups in random order; ranges split large groups.
    group = F.xxhash64(F.substring("word", 1, 3))
    return found.repartitionByRange(group, "word").sortWithinPartitions(group, "word")


def context_counts(vocab: DataFrame) -> np.ndarray:
    """Counts of zeros and ones in every slot of every order, over the whole training corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ORDERS, SLOTS * 2), np.float64)
        for batch in batches:
            for part, texts in _runs(batch):
                s = symbols(texts)
                n = s.sum(part.column("n").to_numpy())
                for _, bit, slots in bits(s):
                    for k in range(ORDERS):
                        np.add.at(sums[k], slots[k] * 2 + bit, n)
        flat = sums.reshape(-1)
        at = np.flatnonzero(flat)
        for lo in range(0, len(at), 1 << 17):
            some = at[lo: lo + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[some])], names=["cell", "n"])

    # At most 2 * ORDERS * SLOTS rows, whatever the corpus.
    cells = vocab.where("n > 0").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * ORDERS * SLOTS, np.float32)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(ORDERS, SLOTS, 2)


def fit_mixer(vocab: DataFrame) -> Mixer:
    """Counts over all training words, then weights learned online in every task and averaged."""
    counts = context_counts(vocab)
    shared = vocab.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(shared.value), 0.0
        for batch in batches:
            for part, texts in _runs(batch):
                times = part.column("n").to_numpy().astype(np.float64)
                mixer.learn(texts, times)
                seen += float((times ** 0.75).sum())
        yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([mixer.weights.tobytes()]), pa.array([mixer.correction.tobytes()])],
                                         names=["seen", "weights", "correction"])

    # One small row for each task.
    found = [r for r in vocab.where("n > 0").mapInArrow(learn, "seen double, weights binary, correction binary").collect() if r["seen"]]
    if not found:
        return Mixer(counts)
    total = sum(r["seen"] for r in found)
    average = lambda name, like: sum(np.frombuffer(r[name], like.dtype).reshape(like.shape) * (r["seen"] / total) for r in found)
    start = Mixer(counts)
    return Mixer(counts, average("weights", start.weights), average("correction", start.correction))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text: (doc_id, held_out, n_tokens, n_known, train_tokens, n_bytes, base_score, score).

    docs: doc_id and text; other columns are ignored. The model learns from the documents that aren't
    held out. Tokens are words and one end for each text. `score` is the model's log10 probability of the
    lower-cased words, their ends and the end of the text; with n_bytes it gives the bits a byte.
    base_score is that of single tokens with one added to each count. Null and empty texts have
    the end alone; repeated rows each get a row.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocab = store(vocabulary(docs), "vocabulary")
    n, v, ends = vocab.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.max(F.when(F.col("hash") == END_HASH, F.col("n")))).first()
    mixer = fit_mixer(vocab)
    end_score = float(mixer.log10([END])[0])
    shared = spark.sparkContext.broadcast((mixer.counts, mixer.weights, mixer.correction))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(*shared.value)
        for batch in batches:
            for part, texts in _runs(batch):
                yield pa.RecordBatch.from_arrays([part.column("hash"), part.column("n"), pa.array(own.log10(texts))], names=["hash", "n", "score"])

    priced = store(vocab.mapInArrow(price, "hash long, n long, score double"), "word-scores")
    base = lambda c: np.log10((c + 1) / (n + v + 1))
    top = priced.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toArrow().sort_by("hash")
    frequent = spark.sparkContext.broadcast((top["hash"].to_numpy(), top["n"].to_numpy(), top["score"].to_numpy()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, score = frequent.value
        for batch in batches:
            for part in slices(batch):
                w, rows = words(part.column("text")), part.num_rows
                h = w.hash.view(np.int64)
                at = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
                hit = known[at] == h if len(known) else np.zeros(len(h), bool)
                total = lambda x: np.bincount(w.row[hit], x, rows)
                c = times[at[hit]]
                missed, row = h[~hit], w.row[~hit]
                ends_at = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()), pa.array(np.diff(w.first) + 1),
                     pa.array(total((c > 0).astype(float)).astype(np.int64)), pa.array(total(base(c))), pa.array(total(score[at[hit]])),
                     pa.ListArray.from_arrays(pa.array(ends_at), pa.array(missed))],
                    names=["doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score", "rare"])

    sums = store(docs.mapInArrow(add_up, "doc_id long, n_bytes long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
                 .withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = (sums.select("row", F.explode("rare").alias("hash")).join(priced, "hash").groupBy("row")
            .agg(F.sum((F.col("n") > 0).cast("long")).alias("more_known"), F.sum(F.log10((F.col("n") + 1) / F.lit(float(n + v + 1)))).alias("more_base"),
                 F.sum("score").alias("more_score")))
    plus = lambda a, b, end: F.col(a) + F.coalesce(b, F.lit(0)) + F.lit(end)
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out(parts=7, part=2).alias("held_out"), "n_tokens", plus("n_known", "more_known", int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), plus("base_score", "more_base", float(base(ends))).alias("base_score"),
        plus("score", "more_score", end_score).alias("score"), "n_bytes")
