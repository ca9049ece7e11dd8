"""Sketch estimates against exact answers computed by brute force."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quotalens.operators import sketches
from quotalens.operators.cleaning import clean_sales
from quotalens.sources.tables import read_opportunities


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, request):
    return clean_sales(read_opportunities(spark, os.path.join(data_root(), request.param))).cache()


def test_distinct_estimate_within_five_percent(clean):
    exact = {r.region: (r.rows, r.d) for r in clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("d")).collect()}
    got = sketches.approx_distinct_orders_by_region(clean).collect()
    assert {r.region for r in got} == set(exact)
    for r in got:
        rows, d = exact[r.region]
        assert r.rows == rows
        assert abs(r.distinct_order_ids - d) <= 0.05 * d
        assert r.repeated_share_estimate == pytest.approx(1 - r.distinct_order_ids / rows)


def test_quantiles_within_one_percent_of_rank(clean):
    values = {}
    for r in clean.select("region", "deal_size", F.col("deal_value").cast("double").alias("v")).collect():
        values.setdefault((r.region, r.deal_size), [])
        if r.v is not None:
            values[(r.region, r.deal_size)].append(r.v)
    got = sketches.deal_value_quantiles(clean).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.region, r.deal_size)])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert est is None
                continue
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            lo, hi = bisect.bisect_left(vs, est) + 1, bisect.bisect_right(vs, est)
            assert est in vs
            assert min(abs(k - exact_rank) for k in range(lo, hi + 1)) <= 0.01 * n


def _within_rank(vs, q, est, tol):
    n = len(vs)
    exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
    lo, hi = bisect.bisect_left(vs, est) + 1, bisect.bisect_right(vs, est)
    return est in vs and min(abs(k - exact_rank) for k in range(lo, hi + 1)) <= tol * n


def test_rep_discount_dispersion_against_brute_force(clean):
    rows = clean.select("region", "sales_rep", F.col("discount_pct").cast("double").alias("d")).collect()
    by_rep, by_region = {}, {}
    for r in rows:
        by_rep.setdefault((r.region, r.sales_rep), []).append(r.d)
        by_region.setdefault(r.region, []).append(r.d)
    got = sketches.rep_discount_dispersion(clean).collect()
    assert {(r.region, r.sales_rep) for r in got} == set(by_rep)

    def gated(ds):
        known = [x for x in ds if x is not None]
        return sum(x > 0.10 + 1e-12 for x in known) / len(known) if known else None

    for r in got:
        ds = by_rep[(r.region, r.sales_rep)]
        known = sorted(x for x in ds if x is not None)
        assert (r.opportunities, r.discounted_opportunities) == (len(ds), len(known))
        region = sorted(x for x in by_region[r.region] if x is not None)
        for vs, q, est in ((known, 0.5, r.median_discount), (known, 0.9, r.p90_discount),
                           (region, 0.5, r.region_median_discount), (region, 0.9, r.region_p90_discount)):
            assert est is None if not vs else _within_rank(vs, q, est, 0.01)
        assert r.gated_share == pytest.approx(gated(ds))
        assert r.region_gated_share == pytest.approx(gated(by_region[r.region]))
        if known:
            assert r.avg_discount == pytest.approx(sum(known) / len(known))


def test_rep_discount_dispersion_by_hand(spark):
    from handmade import hand_sales
    got = {(r.region, r.sales_rep): r for r in sketches.rep_discount_dispersion(clean_sales(hand_sales(spark))).collect()}
    a, b, c = got[("South", "A")], got[("South", "B")], got[("North", "C")]
    assert (a.median_discount, a.p90_discount, a.gated_share) == (0.2, 0.3, pytest.approx(2 / 3))
    assert (a.region_median_discount, a.region_p90_discount, a.region_gated_share) == (0.1, 0.3, 0.5)
    assert (a.above_region, b.above_region, b.gated_share) == (True, False, 0.0)
    assert (c.median_discount, c.region_gated_share, c.gated_share_gap) == (0.0, 0.0, 0.0)
