"""The model on a five-file roster whose results were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roster_fixture import FILES, ROWS, by_label, fixture_model

S1, S2, FEB = "2026-01-S1", "2026-01-S2", "2026-02-S1"


@pytest.fixture(scope="module")
def model(spark):
    return fixture_model(spark)


def test_admission_rejects_backup_and_error_files(model):
    admitted = {r["source_path"] for r in model.get("valid_sources").collect()}
    assert admitted == {"/data/f1.xlsx", "/data/f2.xlsx", "/data/f3.xlsx"}
    cal = model.get("period_calendar").orderBy("period_order").collect()
    assert [r["period_label"] for r in cal] == [S1, S2, FEB]
    assert [r["is_last_week_month"] for r in cal] == [0, 1, 1]
    assert cal[1]["previous_period_label"] == S1 and cal[2]["previous_period_label"] == S2
    assert [r["is_latest_period"] for r in cal] == [0, 0, 1]


def test_company_volume_stores_points_people(model):
    got = by_label(model.get("company_weekly"), "volume", "stores", "points", "people")
    assert got[S1] == {"volume": 8.0, "stores": 2, "points": 3, "people": 3}
    assert got[S2] == {"volume": 8.0, "stores": 2, "points": 3, "people": 1}
    assert got[FEB] == {"volume": 10.0, "stores": 2, "points": 2, "people": 3}


def test_company_trend(model):
    got = by_label(model.get("company_trend"), "delta_volume", "index_volume", "volume_mean_4")
    assert got[S1]["delta_volume"] is None
    assert got[S2]["delta_volume"] == 0.0
    assert got[FEB]["delta_volume"] == 2.0
    assert [got[p]["index_volume"] for p in (S1, S2, FEB)] == [100.0, 100.0, 125.0]
    assert got[S1]["volume_mean_4"] == 8.0
    assert got[FEB]["volume_mean_4"] == pytest.approx(26 / 3, abs=1e-4)


def test_total_assigned_load(model):
    loads = (model.get("point_modality_weekly").groupBy("period_label")
             .agg(F.sum("load").alias("load")))
    got = {r["period_label"]: r["load"] for r in loads.collect()}
    assert got == {S1: 10.0, S2: 3.0, FEB: 10.0}


def test_core_service_loads(model):
    core = model.get("service_weekly").filter(F.col("service") == "CORE SERVICE")
    got = by_label(core, "countable_load", "assigned_load")
    assert got[S1] == {"countable_load": 4.0, "assigned_load": 6.0}
    assert got[S2] == {"countable_load": 3.0, "assigned_load": 3.0}
    assert got[FEB] == {"countable_load": 4.0, "assigned_load": 4.0}


def test_growth_bridge_effects_and_balance(model):
    got = by_label(model.get("growth_bridge"), "effect_new", "effect_removed", "effect_up",
                   "effect_down", "balanced")
    assert got[S1] == {"effect_new": 0.0, "effect_removed": 0.0, "effect_up": 0.0,
                       "effect_down": 0.0, "balanced": 0}
    assert got[S2] == {"effect_new": 5.0, "effect_removed": -4.0, "effect_up": 0.0,
                       "effect_down": -1.0, "balanced": 1}
    assert got[FEB] == {"effect_new": 6.0, "effect_removed": -6.0, "effect_up": 2.0,
                        "effect_down": 0.0, "balanced": 1}


def test_point_diff_and_chain_diff_use_different_predecessors(model):
    moves = model.get("point_movements").filter(
        (F.col("period_label") == FEB) & (F.col("chain") == "B")).collect()
    assert [(r["store_code"], r["client"], r["movement"]) for r in moves] == \
        [("1", "X", "NUEVO")]
    chain_b = model.get("chain_weekly").filter(
        (F.col("period_label") == FEB) & (F.col("chain") == "B")).first()
    assert chain_b["previous_period_label"] == S1
    assert chain_b["delta_volume"] == 2.0


def test_missing_keys_per_period(model):
    got = by_label(model.get("qa_missing_keys"), "affected_count", "severity")
    assert {p: v["affected_count"] for p, v in got.items()} == {S1: 0, S2: 0, FEB: 1}
    assert {v["severity"] for v in got.values()} == {"ERROR"}


def test_january_close_has_only_chain_a(model):
    jan = model.get("chain_monthly").filter(F.col("period_month") == 1).collect()
    assert [(r["chain"], r["close_volume"], r["mean_volume"]) for r in jan] == [("A", 8.0, 6.0)]
    assert jan[0]["closing_period_label"] == S2


def test_store_registry_situations(model):
    reg = {(r["period_label"], r["chain"], r["store_code"]): r
           for r in model.get("store_registry").collect()}
    closed = reg[(S2, "A", "2")]
    assert closed["situation"] == "ESTADO_SIN_ASIGNACIÓN" and closed["volume"] == 5.0
    unassigned = reg[(FEB, "B", "2")]
    assert unassigned["situation"] == "ACTIVO" and unassigned["volume"] == 0.0


def test_validation_fails_on_row_without_client(model):
    gate = model.get("model_validation").first()
    assert gate["error_checks"] >= 1
    assert gate["passed"] is False


def test_validation_passes_without_the_bad_row(spark):
    rows = [r for r in ROWS if not (r[0] == "f3" and r[3] is None)]
    gate = fixture_model(spark, rows=rows).get("model_validation").first()
    assert gate["passed"] is True, gate.asDict()


def test_shuffled_rows_give_the_same_points(spark, model):
    shuffled = list(reversed(ROWS))
    other = fixture_model(spark, rows=shuffled).get("points_weekly")
    cols = ["period_label", "chain", "store_code", "client", "frequency", "source_rows"]
    assert sorted(other.select(cols).collect()) == \
        sorted(model.get("points_weekly").select(cols).collect())


def test_null_route_is_unclassified_person_row(spark):
    rows = [("f1", "A", "1", "X", "2", None, "p1", "N")]
    roster = fixture_model(spark, files={"f1": FILES["f1"]}, rows=rows).get("normalize_roster")
    row = roster.first()
    assert row["modality"] == "N/A" and row["route"] is None
    assert row["frequency"] == 2.0
