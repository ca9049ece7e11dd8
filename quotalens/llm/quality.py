"""Quality scores by attention-based multiple-instance learning.

A label speaks about a whole document, but a document may hold good and bad passages. Every
passage is encoded; a gated attention, learned from the documents' labels alone, weighs the
passages, and the weighted sum of their encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotalens.llm.text import slices
from quotalens.llm.training import held_out, labelled_sample

PASSAGE = 400               # code points
#: Classes of characters; a passage is described by how often each follows each other.
GROUPS = ("\n", " ", "0123456789", ".", ",;:", "!?", "*%$#&@|<>{}[]~^=_+\\/", "'\"()-")
UPPER, LOWER, OTHER = len(GROUPS), len(GROUPS) + 1, len(GROUPS) + 2
CLASSES = len(GROUPS) + 3
EXTRA = 3                   # repeated character runs, repeated passages, length of the text
FEATURES = CLASSES ** 2 + EXTRA
HIDDEN = 16
#: Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 4000


def _class_table() -> np.ndarray:
    table = np.full(0x250, LOWER, np.int64)
    for c in range(len(table)):
        table[c] = UPPER if chr(c).isupper() else LOWER if chr(c).isalpha() else OTHER
    for k, group in enumerate(GROUPS):
        table[[ord(c) for c in group]] = k
    return table


CLASS_OF = _class_table()


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and, for each text, where its passages begin (one more entry than
    texts). A text has one passage at least, however short."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(-(-sizes // PASSAGE), 1)
    first = np.concatenate(([0], np.cumsum(counts)))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(codes)) - starts[row]
    passage = first[row] + at // PASSAGE
    kind = np.where(codes < len(CLASS_OF), CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)], OTHER)
    before = np.concatenate(([0], kind[:-1]))
    before[at == 0] = 0
    x = np.bincount(passage * CLASSES ** 2 + before * CLASSES + kind, minlength=first[-1] * CLASSES ** 2).reshape(first[-1], -1).astype(np.float32)
    n = np.maximum(x.sum(axis=1, keepdims=True), 1)
    # Eight characters that stood in the text before, at any distance.
    h = np.zeros(len(codes), np.int64)
    for k in range(8):
        h[: len(h) - k] = h[: len(h) - k] * 1000003 + codes[k:]
    key = (row << 40) | (h & ((1 << 40) - 1))
    whole = np.flatnonzero(at + 8 <= sizes[row])        # places whose eight characters lie in their own text
    seen = np.zeros(len(codes), bool)
    seen[whole] = True
    seen[whole[np.unique(key[whole], return_index=True)[1]]] = False
    repeated = np.bincount(passage, seen, first[-1])[:, None] / n
    share = np.repeat(np.add.reduceat(repeated[:, 0], first[:-1]) / counts, counts)[:, None]
    size = np.repeat(np.log1p(sizes) / 10, counts)[:, None]
    return np.concatenate((np.sqrt(x / n), repeated, share, size), 1).astype(np.float32), first


class Attention(NamedTuple):
    """Encoder, gated attention and the final weights; `mean` and `scale` normalise the features."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    final: np.ndarray       # the last entry is the intercept

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        h = np.tanh(((x - self.mean) / self.scale) @ self.encode + self.bias)
        content, gate = np.tanh(h @ self.content), 1 / (1 + np.exp(-(h @ self.gate)))
        e = (content * gate) @ self.attend
        counts = np.diff(first)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first[:-1]), counts))
        a = e / np.repeat(np.add.reduceat(e, first[:-1]), counts)
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return h, content, gate, a, z, 1 / (1 + np.exp(-np.clip(z @ self.final[:-1] + self.final[-1], -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        return self.forward(*passages(texts))[-1]


def train(x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int = 40, batch: int = 256, rate: float = 0.01) -> Attention:
    """Fit by stochastic gradient descent with adaptive steps; the seed is fixed."""
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    prior = np.clip(np.average(label, weights=weight), 0.01, 0.99)
    model = Attention(x.mean(axis=0), x.std(axis=0) + 0.05, draw(x.shape[1], HIDDEN), np.zeros(HIDDEN), draw(HIDDEN, HIDDEN), draw(HIDDEN, HIDDEN),
                      draw(HIDDEN), np.concatenate((np.zeros(HIDDEN), [np.log(prior / (1 - prior))])))
    values = list(model[2:])
    moments, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    weight = weight / weight.mean()
    for epoch in range(epochs):
        order = random.permutation(len(label))
        for lo in range(0, len(order), batch):
            docs = order[lo: lo + batch]
            counts = first[docs + 1] - first[docs]
            begins = np.concatenate(([0], np.cumsum(counts)))
            own = x[np.repeat(first[docs] - begins[:-1], counts) + np.arange(begins[-1])]
            now = model._replace(**dict(zip(Attention._fields[2:], values)))
            h, content, gate, a, z, p = now.forward(own, begins)
            error = weight[docs] * (p - label[docs]) / len(docs)
            d_z = np.repeat(error[:, None] * now.final[:-1], counts, axis=0)
            d_a = (d_z * h).sum(axis=1)
            d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, begins[:-1]), counts))
            d_content = d_e[:, None] * now.attend * gate * (1 - content ** 2)
            d_gate = d_e[:, None] * now.attend * content * gate * (1 - gate)
            d_h = (a[:, None] * d_z + d_content @ now.content.T + d_gate @ now.gate.T) * (1 - h ** 2)
            grads = [((own - now.mean) / now.scale).T @ d_h, d_h.sum(axis=0), h.T @ d_content, h.T @ d_gate, ((content * gate) * d_e[:, None]).sum(axis=0),
                     np.concatenate((error @ z, [error.sum()]))]
            step += 1
            pace = rate * (1 - epoch / epochs)
            for k, g in enumerate(grads):
                g = g + 1e-4 * values[k]
                moments[k] = 0.9 * moments[k] + 0.1 * g
                squares[k] = 0.99 * squares[k] + 0.01 * g ** 2
                values[k] = values[k] - pace * moments[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
    return model._replace(**dict(zip(Attention._fields[2:], values)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Attention:
    """Learn from at most `per_class` labelled texts of each class (labels: doc_id and quality).

    Only features of their passages come to the driver. Without labels every text scores about 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x, first = passages(part.column("text").to_pylist())
                rows = [x[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("label"), part.column("weight")], names=["x", "label", "weight"])

    rows = sample.mapInArrow(encode, "x binary, label int, weight double").toArrow()
    if not rows.num_rows:
        return train(np.zeros((2, FEATURES), np.float32), np.arange(3), np.array([0, 1]), np.ones(2), epochs=0)
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in rows["x"].to_pylist()]
    first = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
    return train(np.concatenate(bags).astype(np.float32), first, rows["label"].to_numpy(), rows["weight"].to_numpy())


def score_quality(docs: DataFrame, model: Attention, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 at `threshold` or above) of every whole text.

    docs: doc_id and text; other columns are ignored. Null and empty texts are one empty passage;
    repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))     # a few kilobytes

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Attention(*shared.value)
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own.score(texts).astype(float))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
