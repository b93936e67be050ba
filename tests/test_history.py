"""Versions of points, corrections, route workload and the report files against loops over the weekly grains."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterflow import RosterModel, jobs
from rosterflow.plans import export, history
from rosterflow.sources.readers import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(spark, folder):
    return RosterModel.from_path(spark, folder)


@pytest.fixture(scope="module")
def points(model):
    by_week = defaultdict(dict)
    for p in model.get("points_weekly").filter("period_order IS NOT NULL").collect():
        by_week[p.period_order][p.chain, p.store_code, p.client] = (p.frequency, p.routes, p.people, p.modalities)
    return by_week


def test_history_gives_back_every_week(spark, folder, model, points, scratch):
    weeks = sorted({w.period_order for w in model.get("period_calendar").collect()})
    expected = []
    for key in {key for week in weeks for key in points[week]}:
        own = [points[week].get(key) for week in weeks]
        start = None
        for i, values in enumerate([*own, None]):
            if start is not None and values != own[start]:
                expected.append((*key, weeks[start], weeks[i - 1], i - start, *own[start], i == len(own)))
                start = None
            if start is None and values is not None:
                start = i
    found = jobs.point_history(spark, folder, target=scratch)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    restored = {tuple(r)[:3]: tuple(r)[3:] for r in history.points_of_week(found, weeks[3]).collect()}
    assert restored == points[weeks[3]]
    client = expected[0][2]
    assert jobs.point_history(spark, folder, client, scratch).count() == sum(e[2] == client for e in expected)


def test_correction_by_week_and_client(spark, folder, points, scratch):
    clean = RosterModel.from_path(spark, folder, roster="clean")
    weeks = {w.period_order for w in clean.get("period_calendar").collect()}
    after = defaultdict(dict)
    for p in clean.get("points_weekly").collect():
        after[p.period_order][p.chain, p.store_code, p.client] = p.frequency
    expected, changed = defaultdict(lambda: [0, 0, 0.0, 0.0, 0, 0, 0]), 0
    for week in weeks:
        for key in points[week].keys() | after[week].keys():
            old, new = points[week].get(key, [None])[0], after[week].get(key)
            row = expected[week, key[2]]
            for i, value in enumerate((old, new)):
                row[i] += value is not None
                row[2 + i] += value or 0
            row[4 if old is None else 5 if new is None else 6] += old is None or new is None or abs(new - old) > 1e-9
            changed += old != new
    found = jobs.roster_correction(spark, folder, scratch).collect()
    assert {(r.period_order, r.client): list(r)[2:] for r in found} == expected
    assert spark.read.parquet(f"{scratch}/*").count() == changed


def test_route_workload(spark, folder, model, points):
    days = {r.id: r for r in read_inputs(spark, folder).raw.select(
        "id", "lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo").collect()}
    regions = {(p.period_order, p.chain, p.store_code, p.client): (p.region or "").strip() or "SIN REGIÓN"
               for p in model.get("points_weekly").collect()}
    routes = defaultdict(list)
    for r in model.get("normalize_roster").collect():
        if (r.row_type == "PERSONA" and r.modality in ("MULTIMARCA", "BREDEN")
                and None not in (r.period_order, r.chain, r.store_code, r.client, r.frequency)):
            routes[r.period_order, r.route].append(r)
    found = {(r.period_order, r.route): tuple(r)[3:] for r in jobs.route_workload(spark, folder).collect()}
    assert found.keys() == routes.keys()
    for (week, route), rows in routes.items():
        loads, by_region, visited = {}, defaultdict(float), defaultdict(set)
        for r in rows:
            key = r.chain, r.store_code, r.client
            loads[key] = max(loads.get(key, r.frequency), r.frequency)
            for day, value in enumerate(days[r.id][1:]):
                if (value or 0) > 0:
                    visited[day].add(key[:2])
        for key, load in loads.items():
            by_region[regions[week, *key]] += load
        main = min(by_region, key=lambda name: (-by_region[name], name))
        assert found[week, route] == (
            sum(loads.values()), len({k[:2] for k in loads}), len(loads), len({k[2] for k in loads}),
            len({r.person for r in rows} - {None}), len(by_region), main, by_region[main],
            max(map(len, visited.values()), default=0))


def test_report_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    target = f"{scratch}/model"
    jobs.model_rebuild(spark, folder, target, roster="clean")
    found = {r.report: r for r in jobs.report_pack(spark, folder, target=target, folder=f"{scratch}/pack").collect()}
    assert len(found) == 13
    run, = os.listdir(f"{scratch}/pack")
    for name, row in found.items():
        back = spark.read.options(**export.CSV_OPTIONS).csv(f"{scratch}/pack/{run}/{name}")
        assert back.count() == row.row_count
        if name in ("chains", "clients", "regions"):
            assert back.agg(F.sum(F.col("volume").cast("double"))).first()[0] == row.load == found["chains"].load > 0
    unknown = {r.report: r for r in jobs.report_pack(spark, folder, "2031-01-S1", target, f"{scratch}/pack").collect()}
    assert (unknown["chains"].row_count, unknown["chains"].load, unknown["quality"].load) == (0, 0, None)
    assert unknown["periods"].row_count == found["periods"].row_count
