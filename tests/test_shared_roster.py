"""One identity per week, the written table of cleaned rows, reports of a chosen week, exports."""

from __future__ import annotations

import os
import re
import shutil
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from rosterflow import jobs
from rosterflow.plans import export
from rosterflow.plans.model import RosterModel
from rosterflow.sources import sinks


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def delivered(spark, data_root, scratch):
    """Inputs whose roster rows lie in one file a month, and a function that writes the file of a month."""
    folder = f"{scratch}/inputs"
    os.makedirs(f"{folder}/snapshot_rows.parquet")
    for name in ("file_manifest", "load_issues"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), f"{folder}/{name}.parquet")
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "snapshot_rows.parquet"))
    labels = pc.utf8_slice_codeunits(pc.fill_null(rows["period_label"], "none"), 0, 7)

    def deliver(month, change=lambda part: part):
        pq.write_table(change(rows.filter(pc.equal(labels, month))), f"{folder}/snapshot_rows.parquet/{month}.parquet")

    months = sorted(set(labels.to_pylist()))
    for month in months[:-1]:
        deliver(month)
    return folder, months, deliver


def test_a_new_or_changed_file_writes_only_its_own_rows(spark, scratch, delivered):
    folder, months, deliver = delivered
    facts = f"{scratch}/facts"

    def state():
        """Rows of each run of the kept tables, and the results, which equal those without kept tables."""
        kept, plain = RosterModel.from_path(spark, folder, fact_dir=facts), RosterModel.from_path(spark, folder)
        for name in ("normalize_roster", "points_weekly", "chain_weekly", "quality_report", "service_snapshot"):
            assert_same_rows(kept.get(name).collect(), plain.get(name).collect(), plain.get(name).columns)
        runs = defaultdict(int)
        for table in ("cleaned_rows", "points_weekly"):
            for row in spark.read.option("basePath", facts).parquet(f"{facts}/*/{table}/*").groupBy("run").count().collect():
                runs[table, row["run"]] = row["count"]
        return runs

    def new(before, after, table):
        return sum(n for key, n in after.items() if key not in before and key[0] == table)

    first = state()
    assert state() == first
    deliver(months[-1])
    second = state()
    month_rows = pq.read_metadata(f"{folder}/snapshot_rows.parquet/{months[-1]}.parquet").num_rows
    assert new(first, second, "cleaned_rows") == month_rows
    assert 0 < new(first, second, "points_weekly") <= month_rows
    deliver(months[0], lambda part: part.slice(3))
    third = state()
    month_rows = pq.read_metadata(f"{folder}/snapshot_rows.parquet/{months[0]}.parquet").num_rows
    assert new(second, third, "cleaned_rows") == month_rows
    assert 0 < new(second, third, "points_weekly") <= month_rows


def scanned(df):
    """The folders that a plan's scans read."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Location: InMemoryFileIndex\(\d+ paths?\)\[([^\],]*)", plan)


def test_reports_read_kept_tables_instead_of_roster_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("quality_report", "service_snapshot", "operational_facts", "report_chains", "report_regions"):
        RosterModel.from_path(spark, folder, fact_dir=f"{scratch}/facts").get(name)
        tables = scanned(RosterModel.from_path(spark, folder, fact_dir=f"{scratch}/facts").get(name))
        assert tables and not any("cleaned_rows" in t or "snapshot_rows" in t for t in tables), (name, tables)


def test_a_large_week_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(60_000).select(F.lit(1).alias("period_order"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
        sinks.write_by_period(rows.repartition(8), f"{scratch}/weeks")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(f"{scratch}/weeks").inputFiles()) > 1


def test_reports_show_the_week_they_are_asked_for(spark, sf001):
    weeks = [r.period_label for r in jobs.report_periods(spark, sf001).collect()]
    for report in (jobs.report_chains, jobs.report_clients, jobs.report_quality, jobs.route_pressure):
        assert report(spark, sf001, "2031-01-S1").count() == report(spark, sf001, "no week").count() == 0
    assert jobs.report_chains(spark, sf001, weeks[0]).collect() == jobs.report_chains(spark, sf001).collect()
    assert jobs.report_chains(spark, sf001, weeks[3]).agg(F.sum("volume")).first()[0] == jobs.company_weekly(
        spark, sf001).filter(F.col("period_label") == weeks[3]).first()["volume"]


def test_exported_text_survives_the_round_trip(spark, scratch):
    values = ["plain", " lead", "trail\t", 'quo"te', "semi;colon", "line\nbreak", "back\\slash"]
    rows = spark.createDataFrame([(v, "x") for v in values], "value string, other string").coalesce(1)
    export.csv_ready(rows).write.options(**export.CSV_OPTIONS).csv(f"{scratch}/csv")
    back = spark.read.options(**export.CSV_OPTIONS).csv(f"{scratch}/csv").collect()
    assert sorted(r.value for r in back) == sorted(values)


def test_region_capacity_counts_routes_and_people_of_each_kind(spark, sf001):
    model = RosterModel.from_path(spark, sf001)
    week = model.get("period_calendar").filter("is_latest_period = 1").first()["period_order"]
    rows = model.get("dated_roster").filter((F.col("period_order") == week) & (F.col("row_type") == "PERSONA")).collect()
    routes, flexible = defaultdict(set), defaultdict(set)
    for r in rows:
        region = (r.region or "").strip() or "SIN REGIÓN"
        if r.modality in ("MULTIMARCA", "BREDEN") and r.route:
            routes[region].add(r.route)
        if r.modality in ("PITUTO", "PROPAL") and r.person:
            flexible[region].add(r.person)
    found = model.get("region_capacity").filter(F.col("period_order") == week).collect()
    assert found
    for r in found:
        assert (r.structural_routes, r.flexible_people) == (len(routes[r.region]), len(flexible[r.region]))
        assert r.load_per_route == (round(r.structural_load / r.structural_routes, 4) if r.structural_routes else None)
    assert abs(sum(r.route_presence_pct for r in found) - 100) < 0.01
