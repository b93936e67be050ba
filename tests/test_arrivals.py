"""Weekly totals and points that follow files as they arrive, are registered late, or stop halfway."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roster_fixture import FILES, ROWS, build_inputs
from rosterflow import RosterModel
from rosterflow.plans import refresh
from rosterflow.sources.readers import read_table
from rosterflow.streaming import points_stream

# A supplement to the first week, made up for the test; it arrives last and has no load time.
LATE = {"f1b": ("01 - ENERO/late.xlsx", 2026, 1, 1, "OK", 0)}
LATE_ROWS = [("f1b", "A", "1", "X", "7", "RMU1", "p1", "N"), ("f1b", "C", "9", "Z", "1", "RMU1", "p1", "N")]


def _arrivals(spark):
    inputs = build_inputs(spark, {**FILES, **LATE}, ROWS + LATE_ROWS)
    day = F.when(F.col("file_name") != "f1b.xlsx", F.make_timestamp_ntz(
        F.lit(2026), F.lit(3), F.substring("file_name", 2, 1).cast("int"), F.lit(8), F.lit(0), F.lit(0)))
    return inputs.raw, inputs.manifest.withColumn("loaded_at", day)


def test_refresh_shows_restated_weeks_however_files_fall_into_runs(spark, scratch):
    raw, manifest = _arrivals(spark)
    assert refresh.refresh(raw, manifest, f"{scratch}/once")
    for day in (1, 2, 3):
        assert refresh.refresh(raw, manifest, f"{scratch}/steps", until=dt.datetime(2026, 3, day, 12))
    assert refresh.refresh(raw, manifest, f"{scratch}/steps")
    assert not refresh.refresh(raw, manifest, f"{scratch}/steps")
    once, steps = (sorted(refresh.refreshed_weeks(spark, f"{scratch}/{t}").collect()) for t in ("once", "steps"))
    assert once == steps
    assert [(w.period_label, w.volume, w.stores, w.points, w.first_volume, w.first_points, w.restated)
            for w in once] == [("2026-01-S1", 13.0, 3, 4, 8.0, 3, True), ("2026-01-S2", 8.0, 2, 3, 8.0, 3, False),
                               ("2026-02-S1", 10.0, 2, 2, 10.0, 2, False)]
    # Only the run with the late file wrote the first week again.
    written = spark.read.parquet(*[f"{run}/weeks" for run in refresh._committed(spark, f"{scratch}/steps")])
    assert {r.period_order: r["count"] for r in written.groupBy("period_order").count().collect()} == {
        2026011: 2, 2026012: 1, 2026021: 1}


def test_a_run_that_stopped_before_its_commit_does_not_count(spark, scratch):
    raw, manifest = _arrivals(spark)
    refresh.refresh(raw, manifest, scratch, until=dt.datetime(2026, 3, 1, 12))
    manifest.limit(3).select("source_path").write.parquet(f"{scratch}/runs/stopped/files")
    refresh.refresh(raw, manifest, scratch)
    company = RosterModel(build_inputs(spark, {**FILES, **LATE}, ROWS + LATE_ROWS)).get("company_weekly")
    columns = ["period_order", "volume", "stores", "points"]
    assert sorted(refresh.refreshed_weeks(spark, scratch).select(*columns).collect()) == sorted(
        company.select(*columns).collect())


def test_streamed_points_follow_late_files_and_late_registration(spark, sf001, scratch):
    rows, manifest = read_table(spark, sf001, "snapshot_rows"), read_table(spark, sf001, "file_manifest")
    early = F.col("period_month") != 6
    folder = f"{scratch}/rows"
    args = (spark, f"{folder}/*.parquet", f"{scratch}/sink", f"{scratch}/checkpoint")
    rows.filter("id % 3 > 0").repartition(3).write.mode("append").parquet(folder)
    points_stream.run_points_stream(*args, max_files_per_trigger=2)
    before = points_stream.read_stream_points(spark, f"{scratch}/sink", manifest.filter(early))
    assert before.filter("period_month = 6").isEmpty() and not before.isEmpty()
    rows.filter("id % 3 = 0").write.mode("append").parquet(folder)
    points_stream.run_points_stream(*args)
    after = points_stream.read_stream_points(spark, f"{scratch}/sink", manifest)
    expected = RosterModel.from_path(spark, sf001).get("points_weekly").select(*after.columns)
    assert sorted(map(str, after.collect())) == sorted(map(str, expected.collect()))
