"""Odds ratios against a plain Newton optimiser over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from handmade import hand_sales
from quotalens.operators import win_drivers
from quotalens.operators.cleaning import add_discount_band, clean_sales
from quotalens.sources.tables import read_opportunities


def newton(rows, penalty=0.0005):
    """{(factor, value): odds ratio} by full Newton steps on a dense design matrix."""
    levels = sorted({(f, r[f]) for r in rows for f in win_drivers.FACTORS}, key=str)
    place = {level: k + 1 for k, level in enumerate(levels)}
    x = np.zeros((len(rows), len(levels) + 1))
    x[:, 0] = 1
    for k, r in enumerate(rows):
        x[k, [place[f, r[f]] for f in win_drivers.FACTORS]] = 1
    y = np.array([r["deal_status"] == "Won" for r in rows], float)
    ridge = np.full(len(levels) + 1, 2 * penalty)
    ridge[0] = 0
    w = np.zeros(len(levels) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge), x.T @ (p - y) / len(y) + ridge * w)
    return {level: np.exp(w[k]) for level, k in place.items()} | {("intercept", None): np.exp(w[0])}


def test_odds_ratios(spark, sf001):
    clean = clean_sales(read_opportunities(spark, sf001))
    want = newton([r.asDict() for r in add_discount_band(clean).collect()])
    found = win_drivers.win_drivers(win_drivers.combinations(clean).cache()).collect()
    assert {(r.factor, r.value) for r in found} == set(want)
    for r in found:
        assert r.odds_ratio == pytest.approx(want[r.factor, r.value], rel=0.01), (r.factor, r.value)
    assert sum(r.opportunities for r in found if r.factor == "region") == clean.count()


def test_nothing_to_explain(spark):
    won = clean_sales(hand_sales(spark)).where(F.col("deal_status") == "Won")
    assert win_drivers.win_drivers(win_drivers.combinations(won)).count() == 0
    assert win_drivers.win_drivers(win_drivers.combinations(won.limit(0))).count() == 0
