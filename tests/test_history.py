"""Validity periods from shuffled and replayed arrivals, against reference SQL and the current state."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from handmade import opportunity_row
from quotalens.plans import history, storage
from quotalens.schema import RAW_OPPORTUNITY_SCHEMA


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    found = history.opportunity_history(spark, data, str(tmp_path))
    assert_same_rows(found, data, history.OPPORTUNITY_HISTORY_SQL)


def test_late_row_splits_a_period(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 2, day, 8)
    rows = {day: opportunity_row("o1", "South", "A", "Flooring", "Large", 10, disc, "Won", arrived=at(day))
            for day, disc in ((1, 0.1), (5, 0.1), (3, 0.2))}
    table = str(tmp_path / "t")
    for day in (1, 5):
        history.merge_history(spark, table, spark.createDataFrame([rows[day]], RAW_OPPORTUNITY_SCHEMA))
    assert [(r.valid_from, r.valid_to) for r in history.read_history(spark, table).collect()] == [(at(1), None)]
    history.merge_history(spark, table, spark.createDataFrame([rows[3]], RAW_OPPORTUNITY_SCHEMA))
    found = history.read_history(spark, table)
    got = [(r.valid_from, r.valid_to, r.changed_columns) for r in found.orderBy("valid_from").collect()]
    changed = ["discount_pct", "gross_profit", "revenue", "sale_unit_price"]
    assert got == [(at(1), at(3), []), (at(3), at(5), changed), (at(5), None, changed)]
    assert float(history.as_of(found, "2024-02-04 00:00:00").first().discount_pct) == 0.2


def test_merge_writes_only_its_batch(spark, tmp_path):
    table = str(tmp_path / "t")
    for names in (["o1", "o2", "o3"], ["o2"]):
        rows = [opportunity_row(name, "South", "A", "Flooring", "Large", len(names), 0.1, "Won") for name in names]
        history.merge_history(spark, table, spark.createDataFrame(rows, RAW_OPPORTUNITY_SCHEMA))
    assert spark.read.parquet(f"{storage.latest_run(spark, table)}/arrivals").count() == 1
    assert {r.order_id: r.quantity for r in history.read_history(spark, table).collect()} == {"o1": 3, "o2": 3, "o3": 3}
