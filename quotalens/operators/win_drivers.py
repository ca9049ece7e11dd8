"""What moves the odds of winning: a logistic regression over the factors of an opportunity.

Each value of each factor has an effect on the log-odds, with the other factors held equal. The model is fitted on
counts per combination of values, which Spark keeps and adds up; only one number for each value leaves the cluster.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from quotalens.config import DEFAULT_CONFIG, DiagnosticConfig
from quotalens.functions.columns import is_won
from quotalens.functions.optimize import minimise, summed
from quotalens.operators.cleaning import add_discount_band

FACTORS = ("region", "sales_rep", "product_category", "customer_type", "deal_size", "discount_band")
RESULT_SCHEMA = "factor string, value string, opportunities bigint, win_rate double, odds_ratio double"


def combinations(clean: DataFrame, cfg: DiagnosticConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opportunities (n) and wins for each combination of the factors' values; repeats count."""
    return (add_discount_band(clean, cfg).groupBy(*FACTORS)
            .agg(F.count("*").alias("n"), F.count_if(F.coalesce(is_won(cfg), F.lit(False))).alias("wins")))


def _level_totals(counts: DataFrame) -> list[tuple[str, str | None, int, int]]:
    """(factor, value, n, wins) of each value: as many rows as there are regions, reps, and so on."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])).alias("level")
    rows = counts.select(each, "n", "wins").groupBy("level.factor", "level.value").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins"))
    return sorted(map(tuple, rows.collect()), key=lambda r: (FACTORS.index(r[0]), r[1] is not None, r[1] or ""))


def win_drivers(counts: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Odds ratio of each factor value, and of the intercept, from stored `combinations`.

    The effects minimise the mean negative log-likelihood plus `penalty` times the sum of their squares, the
    intercept's excepted. NULL is a value of its own. If all opportunities are won, or none, there is nothing to explain and no rows.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = counts.sparkSession
    levels = _level_totals(counts)
    n, wins = (sum(r[k] for r in levels if r[0] == FACTORS[0]) for k in (2, 3))
    if wins in (0, n):
        return spark.createDataFrame([], RESULT_SCHEMA)
    # Place 0 is the intercept; the values of a factor follow each other.
    first = {f: 1 + min(k for k, r in enumerate(levels) if r[0] == f) for f in FACTORS}
    values = {f: pa.array([r[1] for r in levels if r[0] == f], pa.string()) for f in FACTORS}

    def likelihood(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[float, np.ndarray]:
        places = [first[f] + pc.index_in(batch.column(f), values[f]).to_numpy(zero_copy_only=False).astype(np.int64) for f in FACTORS]
        count, won = batch.column("n").to_numpy(), batch.column("wins").to_numpy()
        odds = weights[0] + sum(weights[p] for p in places)
        error = count / (1 + np.exp(-odds)) - won
        gradient = sum(np.bincount(p, error, len(weights)) for p in places)
        gradient[0] = error.sum()
        return float((count * np.logaddexp(0, odds) - won * odds).sum()), gradient

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = summed(counts, likelihood, weights)
        effects = np.concatenate(([0.0], weights[1:]))
        return value / n + penalty * float(effects @ effects), gradient / n + 2 * penalty * effects

    share = wins / n
    start = np.zeros(1 + len(levels))
    start[0] = math.log(share / (1 - share))
    curvature = share * (1 - share) * np.array([1.0] + [r[2] / n for r in levels]) + 2 * penalty
    # An effect is off by at most the gradient's length over twice the penalty.
    found = minimise(objective, start, curvature, tolerance=penalty * 1e-3)
    rows = [("intercept", None, n, share, math.exp(found[0]))]
    rows += [(f, value, count, won / count, math.exp(effect)) for (f, value, count, won), effect in zip(levels, found[1:])]
    return spark.createDataFrame([(f, v, int(c), float(r), float(o)) for f, v, c, r, o in rows], RESULT_SCHEMA)
