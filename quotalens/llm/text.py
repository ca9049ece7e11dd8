"""Vectorised text helpers for Python tasks: slices of bounded size, word hashes."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space ends a word; A-Z are lower-cased.
SPACES = b"\t\n\x0b\x0c\r "
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 21


def worker_state() -> dict:
    """State that outlives a task, kept while Spark reuses its Python worker."""
    name = "_quotalens_worker_state"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `limit` bytes of text (one row at least),
    so that work arrays stay small however long the texts are."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """P^i and P^-i modulo 2^64 for i < n."""
    state = worker_state()
    have = state.get("powers")
    if have is None or len(have[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        base = 0x9E3779B97F4A7C15
        up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = state["powers"] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return have


class Words(NamedTuple):
    """The words of several texts in order: row of the text and 64-bit hash of each,
    and where each row's words begin (one more entry than rows)."""

    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(texts: pa.Array) -> Words:
    """Words of every text (null: none), A-Z lower-cased. Equal words have equal hashes."""
    n = len(texts)
    raw = pc.fill_null(texts, "")
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), raw), "\n")[0].as_py().encode() + b"\n"
    data = np.frombuffer(joined, np.uint8)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    ends_of_rows = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    blank = np.zeros(256, bool)
    blank[list(SPACES)] = True
    gap = np.concatenate(([True], blank[data]))
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    stops = np.flatnonzero(~gap[:-1] & gap[1:])
    up, down = _powers(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    row = np.searchsorted(ends_of_rows, starts, side="right")
    return Words(row, hashes, np.searchsorted(row, np.arange(n + 1)))
