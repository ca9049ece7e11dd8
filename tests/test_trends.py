"""Pacing and mix reports against results worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from handmade import DEALS, hand_sales, opportunity_row
from quotalens.operators import trends
from quotalens.operators.cleaning import clean_sales
from quotalens.schema import RAW_OPPORTUNITY_SCHEMA, TARGET_SCHEMA


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_quarter_index(spark):
    df = spark.createDataFrame([("2024-Q1",), ("2023-Q4",), ("2024-Q5",), ("24-Q1",), (None,)], "q string")
    got = [r.i for r in df.select(trends.quarter_index(F.col("q")).alias("i")).collect()]
    assert got == [2024 * 4, 2023 * 4 + 3, None, None, None]


def test_quarter_to_date_attainment(spark):
    # Made-up rows: the week of Monday 2024-09-30 spans Q3 (one day) and Q4.
    rows = [
        opportunity_row("q3", "South", "A", "Flooring", "Small", 8, 0.0, "Won",
                        day=dt.date(2024, 9, 30), quarter="2024-Q3"),
        opportunity_row("q4a", "South", "A", "Flooring", "Small", 10, 0.0, "Won",
                        day=dt.date(2024, 10, 2), quarter="2024-Q4"),
        opportunity_row("q4b", "South", "A", "Flooring", "Small", 7, 0.0, "Lost",
                        day=dt.date(2024, 10, 4), quarter="2024-Q4"),
        opportunity_row("q4c", "South", "B", "Roofing", "Small", 5, 0.0, "Won",
                        day=dt.date(2024, 10, 9), quarter="2024-Q4"),
        # The typed quarter label is wrong; the order date decides the quarter.
        opportunity_row("q4d", "South", "B", "Roofing", "Small", 1, 0.0, "Won",
                        day=dt.date(2024, 10, 10), quarter="2024-Q3"),
        opportunity_row("nodate", "South", "B", "Roofing", "Small", 1, 0.0, "Won", day=None),
    ]
    sales = clean_sales(spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    targets = spark.createDataFrame(
        [("South", "2024-Q4", 9000.0, None, None, None, 1),
         ("South", "2024-Q4", 6000.0, None, None, "revised", 2)], TARGET_SCHEMA)
    got = rows_by(trends.quarter_to_date_attainment(sales, targets), "quarter", "week_start")
    assert len(got) == 3
    q3 = got[("2024-Q3", dt.date(2024, 9, 30))]
    assert (q3.as_of_date, q3.quarter_elapsed, q3.quarterly_target, q3.on_pace) == (dt.date(2024, 9, 30), 1.0, None, None)
    assert q3.quarter_to_date_revenue == pytest.approx(800)
    w1 = got[("2024-Q4", dt.date(2024, 9, 30))]
    assert (w1.opportunities, w1.wins, w1.as_of_date) == (2, 1, dt.date(2024, 10, 6))
    assert w1.quarterly_target == 6000.0
    assert w1.quarter_elapsed == pytest.approx(6 / 92)
    assert w1.attainment_to_date == pytest.approx(1000 / 6000)
    assert w1.projected_attainment == pytest.approx((1000 / 6000) / (6 / 92))
    assert w1.on_pace is True
    w2 = got[("2024-Q4", dt.date(2024, 10, 7))]
    assert w2.week_revenue == pytest.approx(600)
    assert w2.quarter_to_date_revenue == pytest.approx(1600)
    assert w2.remaining_to_target == pytest.approx(4400)
    assert w2.projected_attainment == pytest.approx((1600 / 6000) / (13 / 92))


def test_lost_pipeline_share(spark):
    # Made-up rows: the hand-made deals plus one lost deal without a region.
    rows = [opportunity_row(*d) for d in DEALS]
    rows.append(opportunity_row("o9", None, "D", "Flooring", "Large", 10, 0.0, "Lost"))
    sales = clean_sales(spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    got = rows_by(trends.lost_pipeline_share(sales), "region", "deal_size", "product_category")
    assert set(got) == {("South", "Large", "Flooring"), ("South", "Enterprise", "Flooring"),
                        ("North", "Large", "Roofing"), (None, "Large", "Flooring")}
    r = got[("South", "Large", "Flooring")]
    assert (r.opportunities, r.lost_opportunities, r.region_rank) == (2, 1, 2)
    assert (r.loss_rate, r.lost_pipeline) == (0.5, 2000.0)
    assert r.share_of_lost_pipeline == pytest.approx(2000 / 7000)
    assert r.share_of_region_lost_pipeline == pytest.approx(0.4)
    top = got[("South", "Enterprise", "Flooring")]
    assert (top.region_rank, top.share_of_region_lost_pipeline) == (1, pytest.approx(0.6))
    unknown = got[(None, "Large", "Flooring")]
    assert (unknown.region_rank, unknown.share_of_region_lost_pipeline) == (1, 1.0)
    assert sum(x.share_of_lost_pipeline for x in got.values()) == pytest.approx(1.0)


def test_rep_quarterly_trend(spark):
    # Made-up rows: rep A sells in Q1 (hand-made deals), Q2 (one label padded) and Q4.
    rows = [opportunity_row(*d) for d in DEALS]
    rows += [
        opportunity_row("a2", "South", "A", "Flooring", "Small", 10, 0.10, "Won",
                        day=dt.date(2024, 5, 1), quarter="2024-Q2"),
        opportunity_row("a3", "South", "A", "Flooring", "Small", 5, 0.0, "Won",
                        day=dt.date(2024, 5, 2), quarter=" 2024-Q2"),
        opportunity_row("a4", "South", "A", "Flooring", "Small", 5, 0.0, "Lost",
                        day=dt.date(2024, 11, 2), quarter="2024-Q4"),
        opportunity_row("a5", "South", "A", "Flooring", "Small", 5, 0.0, "Lost",
                        day=dt.date(2024, 12, 2), quarter=None),
    ]
    sales = clean_sales(spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    got = {r.quarter: r for r in trends.rep_quarterly_trend(sales).where(F.col("sales_rep") == "A").collect()}
    assert set(got) == {"2024-Q1", "2024-Q2", "2024-Q4", None}
    q1, q2 = got["2024-Q1"], got["2024-Q2"]
    assert q1.previous_win_rate is None and q1.win_rate == pytest.approx(1 / 3)
    assert (q2.opportunities, q2.wins, q2.revenue) == (2, 2, 1400.0)
    assert q2.previous_win_rate == pytest.approx(1 / 3)
    assert q2.win_rate_change == pytest.approx(2 / 3)
    assert q2.discount_change == pytest.approx(0.05 - 0.2)
    assert q2.previous_revenue == pytest.approx(900)
    assert got["2024-Q4"].previous_win_rate is None
    assert got[None].previous_win_rate is None


def test_category_margin_mix_splits_the_margin_gap(spark):
    sales = clean_sales(hand_sales(spark))
    out = trends.category_margin_mix(sales).collect()
    raw = [opportunity_row(*d) for d in DEALS]
    rev = {}
    gp = {}
    for r in raw:
        key = (r[3], r[5])
        rev[key] = rev.get(key, 0) + r[15]
        gp[key] = gp.get(key, 0) + r[18]
    company = sum(gp.values()) / sum(rev.values())
    for region in ("South", "North"):
        mine = [r for r in out if r.region == region]
        region_margin = (sum(v for (g, _), v in gp.items() if g == region)
                         / sum(v for (g, _), v in rev.items() if g == region))
        assert sum(r.mix_effect + r.rate_effect for r in mine) == pytest.approx(region_margin - company)
        assert sum(r.revenue_share for r in mine) == pytest.approx(1.0)
    flooring = next(r for r in out if (r.region, r.product_category) == ("South", "Flooring"))
    c_rev = rev[("South", "Flooring")] + rev[("North", "Flooring")]
    c_margin = (gp[("South", "Flooring")] + gp[("North", "Flooring")]) / c_rev
    share = 900 / 1375
    assert flooring.company_revenue_share == pytest.approx(c_rev / 3250)
    assert flooring.mix_effect == pytest.approx((share - c_rev / 3250) * (c_margin - company))
    assert flooring.rate_effect == pytest.approx(share * (200 / 900 - c_margin))


def test_pacing_accuracy(spark):
    # Made-up rows: a strong first Q4 week over-calls the quarter; the last week settles the miss.
    rows = [
        opportunity_row("w1", "South", "A", "Flooring", "Small", 10, 0.0, "Won",
                        day=dt.date(2024, 10, 2), quarter="2024-Q4"),
        opportunity_row("w2", "South", "A", "Flooring", "Small", 6, 0.0, "Won",
                        day=dt.date(2024, 10, 9), quarter="2024-Q4"),
        opportunity_row("w3", "South", "A", "Flooring", "Small", 1, 0.0, "Won",
                        day=dt.date(2024, 12, 30), quarter="2024-Q4"),
    ]
    sales = clean_sales(spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    targets = spark.createDataFrame([("South", "2024-Q4", 6000.0, None, None, None, 1)], TARGET_SCHEMA)
    got = {r.week_start: r for r in trends.pacing_accuracy(sales, targets).collect()}
    first, second, last = (got[dt.date(2024, 9, 30)], got[dt.date(2024, 10, 7)], got[dt.date(2024, 12, 30)])
    assert [r.final_attainment for r in got.values()] == [pytest.approx(1700 / 6000)] * 3
    assert (first.days_to_close, last.days_to_close) == (86, 0)
    assert (first.call_correct, second.call_correct, last.call_correct) == (False, False, True)
    assert (first.call_settled, second.call_settled, last.call_settled) == (False, False, True)
    assert first.projection_error == pytest.approx((1000 / 6000) / (6 / 92) - 1700 / 6000)
    assert last.projection_error == pytest.approx(0)


def test_rep_ramp_curve(spark):
    # Made-up rows: A, B and C are there from the first quarter; N starts in Q2 with a gap
    # in Q3; M starts in the North in Q2 and sells in the South from Q4. Quarter labels are all Q1.
    def deal(order_id, region, rep, quantity, discount, status, day):
        return opportunity_row(order_id, region, rep, "Flooring", "Small", quantity, discount, status, day=day)

    rows = [opportunity_row(*d) for d in DEALS] + [
        deal("a2", "South", "A", 10, 0.10, "Won", dt.date(2024, 5, 1)),
        deal("n1", "South", "N", 5, 0.0, "Lost", dt.date(2024, 4, 9)),
        deal("n2", "South", "N", 10, 0.10, "Won", dt.date(2024, 5, 9)),
        deal("n3", "South", "N", 5, 0.0, "Won", dt.date(2024, 11, 2)),
        deal("m1", "North", "M", 5, 0.0, "Won", dt.date(2024, 6, 1)),
        deal("m2", "South", "M", 5, 0.0, "Lost", dt.date(2024, 12, 2)),
        deal("x1", "South", None, 5, 0.0, "Won", dt.date(2024, 5, 2)),
        deal("x2", "South", "X", 5, 0.0, "Won", None),
    ]
    sales = clean_sales(spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    got = rows_by(trends.rep_ramp_curve(sales), "sales_rep", "quarter")
    assert set(got) == {("N", "2024-Q2"), ("N", "2024-Q4"), ("M", "2024-Q2"), ("M", "2024-Q4")}
    n2, n4, m4 = got[("N", "2024-Q2")], got[("N", "2024-Q4")], got[("M", "2024-Q4")]
    assert (n2.tenure_quarter, n4.tenure_quarter, m4.tenure_quarter) == (0, 2, 2)
    assert (n2.opportunities, n2.wins, n2.revenue, n2.region_reps_at_tenure) == (2, 1, 900.0, 1)
    assert (n4.opportunities_to_date, n4.wins_to_date, n4.region_reps_at_tenure) == (3, 2, 2)
    assert (n4.region_win_rate_at_tenure, n4.win_rate_vs_region) == (0.5, 0.5)
    assert (m4.region, m4.opportunities_to_date, m4.win_rate_to_date) == ("South", 1, 0.0)
