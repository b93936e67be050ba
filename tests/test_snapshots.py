"""Latest-week snapshots, headline facts and the field-by-field comparison, checked against a
brute-force recomputation in pandas from datasets that have their own reference SQL."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import types as T

from rosterflow import RosterModel
from rosterflow.plans import reports


def _pct(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)) or b == 0:
        return None
    return round(100 * a / b, 4)


def _close(x, y, tol=1.5e-4):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and abs(float(x) - float(y)) <= tol


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark, data_root):
    return RosterModel.from_path(spark, os.path.join(data_root, request.param))


@pytest.fixture(scope="module")
def latest(model):
    cal = model.get("period_calendar").toPandas()
    return int(cal.loc[cal["is_latest_period"] == 1, "period_order"].iloc[0])


def _at(model, name, period):
    df = model.get(name).toPandas()
    return df[df["period_order"] == period]


def test_executive_snapshot_equals_brute_force(model, latest):
    snap = model.get("executive_snapshot").toPandas()
    company = _at(model, "company_weekly", latest)
    assert len(snap) == len(company) == 1
    row = snap.iloc[0]
    for c in company.columns:
        assert _close(row[c], company.iloc[0][c]) if isinstance(row[c], float) \
            else row[c] == company.iloc[0][c], c
    for name, prefix in (("chain_weekly", "chain"), ("region_weekly", "region")):
        ranked = _at(model, name, latest)
        assert _close(row[f"top1_{prefix}_pct"], ranked.loc[ranked["rank"] == 1, "share_pct"].sum())
        assert _close(row[f"top2_{prefix}_pct"], ranked.loc[ranked["rank"] <= 2, "share_pct"].sum())
    mods = _at(model, "modality_weekly", latest).set_index("modality")["load"]
    assigned = mods.sum()
    mm, pi = mods.get("MULTIMARCA"), mods.get("PITUTO")
    assert _close(row["assigned_load"], assigned)
    assert _close(row["mm_load"], mm) and _close(row["pi_load"], pi)
    assert _close(row["mm_pct"], _pct(mm, assigned))
    assert _close(row["pi_pct"], _pct(pi, assigned))


def test_service_snapshot_equals_brute_force(model, latest):
    snap = model.get("service_snapshot").toPandas()
    assert len(snap) == 1
    row = snap.iloc[0]
    svc = _at(model, "service_weekly", latest).set_index("service")
    for service, prefix in (("CORE SERVICE", "core"), ("BREDEN MASTER", "breden"),
                            ("PROPAL", "propal")):
        assert _close(row[f"{prefix}_load"], svc.loc[service, "countable_load"])
        assert row[f"{prefix}_people"] == svc.loc[service, "people"]
        assert _close(row[f"{prefix}_share_pct"], svc.loc[service, "share_pct"])
    assert row["breden_routes"] == svc.loc["BREDEN MASTER", "br_routes"]
    assert _close(row["service_load_total"], svc["period_load"].max())
    mods = _at(model, "modality_weekly", latest).set_index("modality")["load"]
    mm, pi = mods.get("MULTIMARCA"), mods.get("PITUTO")
    assert _close(row["core_mm_pct"], _pct(mm, mm + pi))
    assert _close(row["core_pi_pct"], _pct(pi, mm + pi))
    executive = model.get("executive_snapshot").toPandas().iloc[0]
    for c in executive.index:
        assert _close(row[c], executive[c]) if isinstance(row[c], float) else row[c] == executive[c]


def test_report_snapshot_only_for_the_latest_period(model):
    label = model.get("service_snapshot").first()["period_label"]
    for period, rows in ((None, 1), (label, 1), ("1999-01-S1", 0), ("no week", 0)):
        assert RosterModel(model.inputs, period=period).get("report_snapshot").count() == rows


def test_number_of_top_regions_can_be_set(model):
    regions = model.get("region_weekly")
    assert reports.top_n_with_others(regions, model.latest_week, n=2).count() == min(
        3, regions.filter(f"period_order = {model.latest_week}").count())


def test_operational_facts_equal_their_sources(model, latest):
    facts = model.get("operational_facts").toPandas()
    got = {(r.topic, r.subject, r.metric): r.value for r in facts.itertuples()}
    assert len(got) == len(facts), "a (topic, subject, metric) occurs twice"

    chains = _at(model, "chain_weekly", latest)
    top = chains[chains["rank"] == 1].iloc[0]
    snap = model.get("executive_snapshot").toPandas().iloc[0]
    assert _close(got[("top_chain", top["chain"], "share_pct")], top["share_pct"])
    assert _close(got[("top_chain", top["chain"], "top2_share_pct")], snap["top2_chain_pct"])

    change = model.get("first_to_last_change").toPandas().iloc[0]
    span = f"{change['first_month']} → {change['last_month']}"
    for metric in ("stores_change_pct", "points_change_pct", "volume_change_pct"):
        assert _close(got[("expansion", span, metric)], change[metric])

    svc = _at(model, "service_weekly", latest).set_index("service")
    mods = _at(model, "modality_weekly", latest).set_index("modality")["people"]
    assert got[("core_staffing", "CORE SERVICE", "people")] == svc.loc["CORE SERVICE", "people"]
    assert got[("core_staffing", "CORE SERVICE", "mm_people")] == mods.get("MULTIMARCA")
    assert got[("core_staffing", "CORE SERVICE", "pi_people")] == mods.get("PITUTO")
    assert got[("core_staffing", "CORE SERVICE", "mm_people_change")] == \
        change["mm_people_change"]
    for service in ("BREDEN MASTER", "PROPAL"):
        assert got[("independent_services", service, "people")] == svc.loc[service, "people"]
        assert got[("independent_services", service, "routes")] == svc.loc[service, "routes"]

    regions = _at(model, "region_weekly", latest)
    top_region = regions[regions["rank"] == 1].iloc[0]
    assert _close(got[("top_region", top_region["region"], "share_pct")],
                  top_region["share_pct"])

    pressure = model.get("route_pressure").toPandas()
    head = pressure[pressure["position"] == 1].iloc[0]
    assert _close(got[("route_pressure", head["region"], "mm_load_per_route")],
                  head["mm_load_per_route"])
    assert {t for t, _, _ in got} == {"top_chain", "expansion", "core_staffing",
                                      "independent_services", "top_region", "route_pressure"}


def test_check_expected_query_passes_on_consistent_month_close(spark, data_root):
    from rosterflow import jobs
    assert jobs.check_expected(spark, os.path.join(data_root, "sf0.01")).count() == 0


def test_top_n_with_others_folds_the_rest(model, latest):
    regions = _at(model, "region_weekly", latest).sort_values("rank")
    out = model.get("top_n_with_others").toPandas()
    n = 8
    kept = regions[regions["rank"] <= n]
    rest = regions[regions["rank"] > n]
    assert len(out) == len(kept) + (1 if len(rest) else 0)
    if len(rest):
        other = out[out["region"] == "OTRAS REGIONES"].iloc[0]
        assert _close(other["volume"], rest["volume"].sum())
        assert other["clients"] == rest["clients"].max()
    assert _close(out["volume"].sum(), regions["volume"].sum())


def test_first_to_last_change_brute_force(model):
    cap = model.get("capacity_monthly").toPandas().sort_values(["period_year", "period_month"])
    change = model.get("first_to_last_change").toPandas().iloc[0]
    first, last = cap.iloc[0], cap.iloc[-1]
    assert change["first_month"] == first["month_label"]
    assert change["last_month"] == last["month_label"]
    expected = (None if not first["close_volume"]
                else 100 * (last["close_volume"] - first["close_volume"]) / first["close_volume"])
    assert _close(change["volume_change_pct"], expected, 1e-9)
    assert change["mm_people_change"] == last["mm_people"] - first["mm_people"] or \
        pd.isna(first["mm_people"])
