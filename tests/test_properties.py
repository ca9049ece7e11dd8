"""Properties that must hold for any input, checked on generated made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, settings, strategies as st
from pyspark.sql import functions as F

from quotalens.functions.columns import discount_band
from quotalens.schema import RAW_OPPORTUNITY_SCHEMA

REGIONS = st.sampled_from(["North", "South", "East", " South", "south", None, "West\t"])
STATUS = st.sampled_from(["Won", "Lost", "Won ", None, "Open"])
ROW = st.tuples(
    st.sampled_from(["a", "b", "c", "d", None]), REGIONS, st.sampled_from(["R1", "R2", None]),
    st.sampled_from(["Flooring", "Roofing", None]), st.sampled_from(["Large", "Small", None]),
    st.integers(1, 50), st.sampled_from([0.0, 0.05, 0.1, 0.2, 0.4, None]), STATUS,
    st.one_of(st.none(), st.integers(0, 100000).map(lambda c: c / 100)),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def make_raw(spark, rows):
    out = []
    for i, (oid, region, rep, cat, size, qty, disc, status, rev) in enumerate(rows):
        out.append((oid, dt.date(2024, 1 + i % 12, 1), "2024-Q1", region, rep, cat, "Item", "Trade", size,
                    qty, 10.0, disc, qty * 10.0, status, 9.0, rev, 7.0, None, rev,
                    dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(out, RAW_OPPORTUNITY_SCHEMA)


def test_band_edges(spark):
    values = ["-0.001", "-0.0009", "0", "0.05", "0.050001", "0.3", "0.35", "0.3505", "0.351", "0.351001"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "d decimal(9,6)")
    got = [r.b for r in df.select(discount_band(F.col("d")).alias("b")).collect()]
    assert got == [None, "0-5%", "0-5%", "0-5%", "5-10%", "25-30%", "30%+", "30%+", "30%+", None]
