"""Tenure, retention, moves between modalities and turnover against loops over the weekly grains."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rosterflow import RosterModel


@pytest.fixture(scope="module")
def model(spark, sf001):
    return RosterModel.from_path(spark, sf001)


@pytest.fixture(scope="module")
def calendar(model):
    return sorted(model.get("period_calendar").collect(), key=lambda w: w.period_order)


@pytest.fixture(scope="module")
def points(model):
    by_week = defaultdict(dict)
    for p in model.get("points_weekly").collect():
        by_week[p.period_order][p.chain, p.store_code, p.client] = p
    return by_week


def test_client_tenure(model, calendar, points):
    weeks = [w for w in calendar if points[w.period_order]]
    expected = {}
    for client in {key[2] for week in weeks for key in points[week.period_order]}:
        present = [any(key[2] == client for key in points[w.period_order]) for w in weeks]
        first = present.index(True)
        runs = "".join("x" if p else " " for p in present).split()
        returns = len(runs) - 1
        status = "ESTABLE" if all(present[first:]) else "RECURRENTE" if returns else "TRANSITORIO"
        labels = [w.period_label for w, p in zip(weeks, present) if p]
        expected[client] = (labels[0], labels[-1], sum(present), len(weeks) - first, max(map(len, runs)), returns, status)
    assert {r[0]: tuple(r[1:]) for r in model.get("client_tenure").collect()} == expected


def test_store_retention(model, calendar, points):
    months = [(w.month_label, set(points[w.period_order])) for w in calendar
              if w.is_last_week_month and points[w.period_order]]
    first = {}
    for month, keys in months:
        for key in keys:
            first.setdefault(key, month)
    expected = {}
    for (chain, _, client), cohort in first.items():
        stores = {k for k, m in first.items() if (k[0], k[2], m) == (chain, client, cohort)}
        for month, keys in months:
            if month >= cohort:
                expected[chain, client, cohort, month] = (len(stores), len(stores & keys))
    found = model.get("store_retention").collect()
    assert {tuple(r[:4]): tuple(r[4:6]) for r in found} == expected and len(found) == len(expected)
    assert all(r.kept_pct == round(100 * r.kept / r.stores, 4) for r in found)


def test_modality_migration(model, calendar, points):
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for before, week in zip(calendar, calendar[1:]):
        old, new = points[before.period_order], points[week.period_order]
        for key in old.keys() & new.keys():
            if old[key].modalities != new[key].modalities:
                move = expected[week.period_order, key[2], "+".join(old[key].modalities), "+".join(new[key].modalities)]
                move[0] += 1
                move[1] += new[key].frequency
                move[2] += new[key].frequency - old[key].frequency
    assert {tuple(r[1:5]): list(r[5:]) for r in model.get("modality_migration").collect()} == expected


def test_assignment_turnover(model, calendar):
    loads = defaultdict(dict)
    for a in model.get("assignments_weekly").collect():
        loads[a.period_order][a.modality, a.person, a.route, a.chain, a.store_code, a.client] = a.load
    expected = {}
    for before, week in zip(calendar, calendar[1:]):
        old, new = loads[before.period_order], loads[week.period_order]
        for modality in {key[0] for key in old.keys() | new.keys()}:
            was, now = ({k for k in side if k[0] == modality} for side in (old, new))
            expected[week.period_order, modality] = (
                len(was & now), len(now - was), len(was - now), sum(new[k] for k in now - was),
                sum(old[k] for k in was - now), round(100 * len(was - now) / len(was), 4) if was else None)
    assert {(r.period_order, r.modality): tuple(r[4:]) for r in model.get("assignment_turnover").collect()} == expected
