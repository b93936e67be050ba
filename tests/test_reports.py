"""Values of the client ranking, the regions' month close and the model's summary, worked out by loops
over the weekly points and the inputs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rosterflow import RosterModel


@pytest.fixture(scope="module")
def model(spark, sf001, tmp_path_factory):
    return RosterModel.from_path(spark, sf001, fact_dir=str(tmp_path_factory.mktemp("facts")))


@pytest.fixture(scope="module")
def calendar(model):
    return sorted(model.get("period_calendar").collect(), key=lambda w: w.period_order)


@pytest.fixture(scope="module")
def points(model):
    return model.get("points_weekly").select("period_order", "chain", "store_code", "client", "frequency",
                                             "region").collect()


def test_client_ranking(model, calendar, points):
    volume = defaultdict(lambda: defaultdict(float))
    latest = calendar[-1].period_order
    stores, chains, count = defaultdict(set), defaultdict(set), defaultdict(int)
    for p in points:
        volume[p.client][p.period_order] += p.frequency
        if p.period_order == latest:
            stores[p.client].add((p.chain, p.store_code))
            chains[p.client].add(p.chain)
            count[p.client] += 1
    people = defaultdict(set)
    for r in model.get("normalize_roster").filter(f"period_order = {latest} AND row_type = 'PERSONA'").collect():
        if r.person is not None:
            people[r.client].add(r.person)
    ranked = sorted((c for c in volume if latest in volume[c]), key=lambda c: (-volume[c][latest], c))
    total, running, expected = sum(volume[c][latest] for c in ranked), 0.0, []
    for rank, c in enumerate(ranked, 1):
        now = volume[c][latest]
        running += now
        before = max((w for w in volume[c] if w < latest), default=None)
        expected.append((c, rank, now, pytest.approx(100 * now / total, abs=1e-4),
                         pytest.approx(100 * running / total, abs=1e-4), len(stores[c]), count[c], len(chains[c]),
                         len(people[c]), None if before is None else now - volume[c][before]))
    assert [tuple(r) for r in model.get("report_clients").collect()] == expected


def test_month_close_of_regions(model, calendar, points):
    weeks = {w.period_order: w for w in calendar}
    volume, stores = defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for p in points:
        if p.period_order in weeks:
            region = (p.region or "").strip() or "SIN REGIÓN"
            volume[weeks[p.period_order].month_label, region][p.period_order] += p.frequency
            stores[p.period_order, region].add((p.chain, p.store_code))
    closing = {w.month_label: w.period_order for w in calendar if w.is_last_week_month}
    expected = {}
    for (month, region), by_week in volume.items():
        last = closing[month]
        if last in by_week:
            rivals = sorted((-v[last], r) for (m, r), v in volume.items() if m == month and last in v)
            counts = [len(stores[w, region]) for w in by_week]
            expected[month, region] = (
                last, len(by_week), rivals.index((-by_week[last], region)) + 1, by_week[last],
                pytest.approx(sum(by_week.values()) / len(by_week), abs=1e-4), len(stores[last, region]),
                pytest.approx(sum(counts) / len(counts), abs=1e-4))
    found = model.get("report_monthly_regions").collect()
    assert {(r.month_label, r.region): (r.closing_period_order, r.weeks_available, r.close_rank, r.close_volume,
                                        r.mean_volume, r.close_stores, r.mean_stores) for r in found} == expected
    assert [(r.month_label, r.close_rank) for r in found] == sorted((r.month_label, r.close_rank) for r in found)


def test_summary_of_the_model(model, calendar):
    files = model.get("valid_sources").collect()
    checks = [r.severity for r in model.get("quality_report").collect() if r.affected_count > 0]
    assert [tuple(r) for r in model.get("report_metadata").collect()] == [(
        calendar[-1].period_label, calendar[-2].period_label, calendar[0].period_label, calendar[-1].period_label,
        len(files), model.inputs.manifest.count(), max(f.loaded_at for f in files),
        *(checks.count(s) for s in ("ERROR", "WARN", "INFO")))]
