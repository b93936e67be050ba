"""Jobs that write: the gated rebuild, the CSV export and the streaming consolidation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roster_fixture import ROWS, fixture_model
from rosterflow import jobs
from rosterflow.plans import export, rebuild
from rosterflow.sources import sinks
from rosterflow.streaming import points_stream
from rosterflow.sources.readers import read_table

CLEAN_ROWS = [r for r in ROWS if not (r[0] == "f3" and r[3] is None)]


def test_rebuild_publishes_and_reruns_identically(spark, scratch):
    target = os.path.join(scratch, "model")
    first = {r["dataset"]: r["row_count"] for r in
             rebuild.model_rebuild(fixture_model(spark, rows=CLEAN_ROWS), target).collect()}
    second = {r["dataset"]: r["row_count"] for r in
              rebuild.model_rebuild(fixture_model(spark, rows=CLEAN_ROWS), target).collect()}
    assert first == second
    assert set(first) == set(rebuild.PUBLISHED)
    assert first["points_weekly"] == 8
    published = sinks.read_published(spark, target, "company_weekly")
    assert published.count() == 3
    views = sinks.register_views(spark, target)
    assert "company_weekly" in views
    vol = sinks.query_views(spark, "select volume from company_weekly where period_label = :p",
                            p="2026-02-S1").first()["volume"]
    assert vol == 10.0


def test_csv_export_round_trip(spark, scratch):
    model = fixture_model(spark)
    result, path = export.detail_csv_export(model, "point_movements", "2026-02-S1", scratch)
    expected = model.get("point_movements").filter(F.col("period_label") == "2026-02-S1")
    assert result.first()["rows_written"] == expected.count()
    back = spark.read.options(**export.CSV_OPTIONS).csv(path)
    assert back.columns == expected.columns
    want = sorted(tuple("" if v is None else str(v) for v in r)
                  for r in export.csv_ready(expected).collect())
    got = sorted(tuple("" if v is None else (v[:-2] if v.endswith(".0") else v) for v in r)
                 for r in back.collect())
    want = [tuple(v[:-2] if v.endswith(".0") else v for v in r) for r in want]
    assert got == want
    with open(os.path.join(path, next(f for f in os.listdir(path) if f.endswith(".csv"))),
              encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n")
    assert header.split(";") == expected.columns


def test_second_export_supersedes_the_first(spark, scratch):
    model = fixture_model(spark)
    _, first = export.detail_csv_export(model, "store_registry", "2026-02-S1", scratch)
    _, second = export.detail_csv_export(model, "store_registry", "2026-02-S1", scratch)
    assert first != second and os.path.isdir(first)
    newest = export.read_export(spark, scratch, "store_registry", "2026-02-S1")
    direct = spark.read.options(**export.CSV_OPTIONS).csv(second)
    assert newest.columns == direct.columns
    assert sorted(newest.collect()) == sorted(direct.collect())
    assert newest.count() == model.get("store_registry") \
        .filter(F.col("period_label") == "2026-02-S1").count()


def test_csv_export_rejects_other_datasets(spark, scratch):
    with pytest.raises(ValueError):
        export.detail_csv_export(fixture_model(spark), "company_weekly", None, scratch)


def test_stream_equals_points_weekly_and_resumes(spark, sf001, scratch):
    manifest = read_table(spark, sf001, "file_manifest")
    raw_path = f"{sf001}/snapshot_rows*.parquet"
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    points_stream.run_points_stream(spark, raw_path, sink, ckpt)
    points_stream.run_points_stream(spark, raw_path, sink, ckpt)
    streamed = points_stream.read_stream_points(spark, sink, manifest)
    batch = jobs.points_weekly(spark, sf001).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
