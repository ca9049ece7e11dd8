"""Physical-plan checks: pruned and filtered scans, no Python in report plans, and
one scan of the rows however many periods a mart covers."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from quotalens.plans import reports

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
REPORTS = ["rep_summary", "regional_scorecard", "mix_benchmark", "every_region_mix_benchmark", "rep_opportunity",
           "headline_stats", "period_kpis", "period_breakdown", "dashboard_document", "quality_record",
           "row_profile", "weekly_operating_scorecard", "revenue_reconciliation"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, data_dir, name):
    text = plan_text(getattr(reports, name)(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_is_pruned_and_filtered(spark, data_dir):
    text = plan_text(reports.regional_scorecard(spark, data_dir))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "order_id" in line][0]
    assert "product_name" not in scan and "ingested_at" not in scan
    assert "PushedFilters: [IsNotNull(order_id)]" in text


@pytest.mark.parametrize("name", ["period_kpis", "period_breakdown", "every_region_mix_benchmark",
                                  "every_region_headline", "every_region_rep_opportunity"])
def test_one_scan_of_the_rows(spark, data_dir, name):
    text = plan_text(getattr(reports, name)(spark, data_dir))
    scans = [line for line in text.splitlines()
             if line.startswith("(") and "Scan parquet" in line]
    row_scans = [s for s in scans if "opportunity_rows" in s or "Scan parquet" in s]
    described = text.count("opportunity_rows.parquet")
    assert described >= 1
    reused = text.count("ReusedExchange")
    assert len(row_scans) - (1 if "quarter_targets" in text else 0) <= 1 + reused, (name, scans)
