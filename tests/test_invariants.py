"""Invariants of the model on the shared tables: every plan stays on built-in expressions with
no all-pairs join, shares total 100, parts add up to the company, bridges balance, and results
do not depend on the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows
from rosterflow import DATASETS, RosterModel

PYTHON_OR_ALL_PAIRS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                       "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark, data_root):
    return RosterModel.from_path(spark, os.path.join(data_root, request.param))


def test_no_python_or_all_pairs_join_in_any_plan(spark, data_root):
    model = RosterModel.from_path(spark, os.path.join(data_root, "sf0.001"))
    for name in sorted(DATASETS):
        plan = model.get(name)._jdf.queryExecution().executedPlan().toString()
        found = [op for op in PYTHON_OR_ALL_PAIRS if op in plan]
        assert not found, f"{name}: {found}"


@pytest.mark.parametrize("dataset,share", [
    ("chain_weekly", "share_pct"), ("client_weekly", "share_pct"),
    ("region_weekly", "share_pct"), ("service_weekly", "share_pct"),
])
def test_shares_total_100_per_period(model, dataset, share):
    totals = model.get(dataset).groupBy("period_order").sum(share).collect()
    assert totals
    for _, total in totals:
        if total is not None:
            assert abs(total - 100) <= 0.05, (dataset, total)


@pytest.mark.parametrize("dataset", ["chain_weekly", "client_weekly", "region_weekly"])
def test_parts_add_up_to_company_volume(model, dataset):
    parts = {r[0]: r[1] for r in model.get(dataset).groupBy("period_order").sum("volume").collect()}
    whole = {r.period_order: r.volume for r in model.get("company_weekly").collect()}
    assert parts.keys() == whole.keys()
    for period, volume in whole.items():
        assert abs(parts[period] - volume) <= 1e-6


def test_bridges_balance_after_the_first_period(model):
    rows = model.get("growth_bridge").orderBy("period_order").collect()
    assert rows[0].balanced == 0
    for r in rows[1:]:
        assert r.balanced == 1, r.period_label
        assert abs(r.net_effect - r.delta_volume) <= 1e-6


@pytest.mark.parametrize("name", ["points_weekly", "company_weekly", "store_registry",
                                  "point_movements"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        df = RosterModel.from_path(spark, folder).get(name)
        three = df.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = RosterModel.from_path(spark, folder).get(name).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(three, seventeen, df.columns)
