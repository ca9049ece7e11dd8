"""Minimise a smooth convex function whose value and gradient Spark adds up over a table.

Only the weights travel to the tasks and only sums come back, so the rows a model is fitted on
stay where they are. The method is limited-memory BFGS.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Part = Callable[[pa.RecordBatch, np.ndarray], tuple[float, np.ndarray]]


def summed(rows: DataFrame, part: Part, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The sums of `part` (a value and a gradient) over all batches of a table, added up in each task first."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def add(batches):
        value, gradient = 0.0, np.zeros(len(weights))
        for batch in batches:
            if batch.num_rows:
                more, slope = part(batch, weights)
                value, gradient = value + more, gradient + slope
        yield pa.RecordBatch.from_arrays([pa.array([value]), pa.array([gradient.tobytes()], pa.binary())], names=["value", "gradient"])

    parts = rows.mapInArrow(add, "value double, gradient binary").collect()
    total = np.zeros(len(weights))
    for p in parts:
        total += np.frombuffer(p["gradient"])
    return sum(p["value"] for p in parts), total


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, curvature: np.ndarray,
             tolerance: float = 1e-7, steps: int = 200, memory: int = 10) -> np.ndarray:
    """The point at which no gradient component exceeds the tolerance, or the best after `steps`.

    `curvature` estimates the second derivative along each axis at the start.
    """
    x = start
    value, gradient = evaluate(x)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(gradient).max(initial=0) <= tolerance:
            break
        way, shares = gradient.copy(), []
        for s, y in reversed(pairs):
            shares.append((s @ way) / (s @ y))
            way -= shares[-1] * y
        way /= curvature
        if pairs:
            s, y = pairs[-1]
            way *= (s @ y) / (y @ (y / curvature))
        for (s, y), share in zip(pairs, reversed(shares)):
            way += (share - (y @ way) / (s @ y)) * s
        size, slope = 1.0, -(gradient @ way)
        while True:
            ahead = x - size * way
            new_value, new_gradient = evaluate(ahead)
            if new_value <= value + 1e-4 * size * slope or size < 1e-6:
                break
            size /= 2
        s, y = ahead - x, new_gradient - gradient
        if s @ y > 1e-16:
            pairs = [*pairs[1 - memory:], (s, y)]
        x, value, gradient = ahead, new_value, new_gradient
    return x
