"""Operators against results worked out by hand on the small made-up input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from handmade import hand_sales, hand_targets
from quotalens.operators.cleaning import add_discount_band, clean_sales


@pytest.fixture(scope="module")
def raw(spark):
    return hand_sales(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_sales(raw)


@pytest.fixture(scope="module")
def targets(spark):
    return hand_targets(spark)


def one(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k) == v)
    rows = df.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_discount_bands_are_right_closed(clean):
    bands = {r.order_id: r.discount_band for r in add_discount_band(clean).collect()}
    assert bands["o4"] == "0-5%" and bands["o5"] == "0-5%"
    assert bands["o1"] == "5-10%" and bands["o2"] == "15-20%" and bands["o3"] == "25-30%"
