"""Writers, round trips, upserts, the quarantine split and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from handmade import footer_row, hand_sales, hand_targets, opportunity_row
from quotalens.operators.cleaning import clean_sales
from quotalens.plans import outputs, storage
from quotalens.plans.outputs import clean_export_rows
from quotalens.schema import BANDED_SALES_SCHEMA, RAW_OPPORTUNITY_SCHEMA
from quotalens.sources.csv_files import read_csv, read_sales_csv


def write_tables(spark, folder, raw, targets):
    raw.coalesce(1).write.parquet(os.path.join(folder, "opportunity_rows.parquet"))
    targets.coalesce(1).write.parquet(os.path.join(folder, "quarter_targets.parquet"))
    return folder


def awkward_rows(spark):
    """Made-up rows whose text stresses CSV quoting."""
    texts = ['Comma, "quoted" name', "  padded  ", "Line one\nline two", "Ünïcödé ✓", "", "x" * 600]
    rows = [opportunity_row(f"t{i}", "South", "A", "Flooring", "Large", 1, 0.05, "Won") for i in range(len(texts))]
    rows = [r[:6] + (t,) + r[7:] for r, t in zip(rows, texts)]
    return spark.createDataFrame(rows + [footer_row()], RAW_OPPORTUNITY_SCHEMA)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = clean_export_rows(awkward_rows(spark))
    path = str(tmp_path / "clean.csv")
    storage.write_csv(rows, path)
    back = read_sales_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def folder_bytes(path):
    return sum(os.path.getsize(os.path.join(path, name)) for name in os.listdir(path))


def many_rows(spark, n=5000):
    """Made-up rows that differ in their ids."""
    return hand_sales(spark).where("order_id = 'o1'").crossJoin(spark.range(n)).withColumn("order_id", F.concat(F.lit("m"), "id")).drop("id")


def test_exported_records_are_small(spark, tmp_path):
    rows = clean_export_rows(many_rows(spark)).coalesce(1)
    assert outputs.export_clean_sales(rows, str(tmp_path)) == 5000
    assert folder_bytes(tmp_path / "clean_data.csv") < 5000 * 25 and folder_bytes(tmp_path / "clean_data.json") < 5000 * 25
    assert read_sales_csv(spark, str(tmp_path / "clean_data.csv")).exceptAll(rows).isEmpty()
    assert spark.read.json(str(tmp_path / "clean_data.json")).count() == 5000


def test_large_csv_files_are_read_in_parts(spark, tmp_path):
    plain, spanning = clean_export_rows(many_rows(spark)).coalesce(1), clean_export_rows(awkward_rows(spark)).coalesce(1)
    storage.write_csv(plain, str(tmp_path / "t" / "plain"))
    storage.write_csv(spanning, str(tmp_path / "t" / "a b"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        assert read_csv(spark, str(tmp_path / "t" / "plain"), BANDED_SALES_SCHEMA, large_file=1000).rdd.getNumPartitions() > 4
        found = read_csv(spark, str(tmp_path / "t" / "*"), BANDED_SALES_SCHEMA, large_file=1000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(map(tuple, plain.unionAll(spanning).collect()))


def test_csv_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FILE_ROWS", 1000)
    assert storage.write_csv(clean_export_rows(many_rows(spark)).coalesce(1), str(tmp_path / "t")) == 5000
    assert sum(name.endswith(".csv") for name in os.listdir(tmp_path / "t")) == 5


def test_clean_sales_export_replaces_earlier_output(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "in"), hand_sales(spark), hand_targets(spark))
    out = str(tmp_path / "out")
    first = outputs.clean_sales_export(spark, data, out).count()
    second = outputs.clean_sales_export(spark, data, out).count()
    assert first == second == 8
    runs = [n for n in storage.list_names(spark, f"{out}/clean_sales_export") if n.startswith("run-")]
    assert len(runs) == 2


def test_quarantine_places_every_row_once(spark, tmp_path):
    raw = hand_sales(spark).unionByName(
        spark.createDataFrame([opportunity_row("o1", "south", "A", "Flooring", "Large", 10, 0.4, "Open")],
                              RAW_OPPORTUNITY_SCHEMA))
    data = write_tables(spark, str(tmp_path / "in"), raw, hand_targets(spark))
    out = str(tmp_path / "out")
    quarantined = outputs.invalid_row_quarantine(spark, data, out).collect()
    run = storage.latest_run(spark, f"{out}/invalid_row_quarantine")
    clean = outputs.passing_rows(spark, run)
    assert clean.count() + len(quarantined) == raw.count()
    kept = [r.order_id for r in clean.collect()]
    assert sorted(map(tuple, clean.collect())) == sorted(
        map(tuple, clean_sales(raw).where(F.col("order_id").isin(kept)).collect()))
    rules = sorted(tuple(r.failed_rules) for r in quarantined)
    footer = [r for r in rules if "order_id" in r]
    assert len(footer) == 1 and {"status", "region", "discount", "quarter"} <= set(footer[0])
    assert ("discount", "duplicate_id", "region", "status") in rules
    assert ("duplicate_id",) in rules


def test_quarantine_of_an_empty_table(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "in"), hand_sales(spark).limit(0), hand_targets(spark))
    assert outputs.invalid_row_quarantine(spark, data, str(tmp_path / "out")).count() == 0


def test_sql_batch_manifest_counts(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "in"), hand_sales(spark), hand_targets(spark))
    manifest = {r.output: r.rows for r in outputs.sql_diagnostic_batch(spark, data, str(tmp_path / "o")).collect()}
    assert manifest == {"clean_sales": 8, "quality": 1, "scorecard": 2, "south_trend": 1,
                        "rep_diagnostic": 2, "category_diagnostic": 2, "loss_queue": 1}


def test_report_batch_manifest_matches_files(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "in"), awkward_rows(spark), hand_targets(spark))
    out = str(tmp_path / "o")
    manifest = {r.output: r.rows for r in outputs.diagnostic_report_batch(spark, data, out).collect()}
    run = storage.latest_run(spark, f"{out}/diagnostic_report_batch")
    csv = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    read_back = {}
    for name in manifest:
        if os.path.exists(f"{run}/{name}.csv"):
            read_back[name] = csv.csv(f"{run}/{name}.csv").count()
        else:
            read_back[name] = spark.read.json(f"{run}/{name}.json").count()
    assert manifest == read_back
    assert manifest["clean_data"] == 6 and manifest["regional_targets"] == 2
    assert spark.read.option("multiLine", False).json(f"{run}/clean_data.json").count() == 6
    assert {manifest[d] for d in ("quality", "stats", "dashboard_data")} == {1}
    assert len(manifest) == 16
