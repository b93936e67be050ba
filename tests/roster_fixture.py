"""A small hand-built roster with five weekly files, used to check the model against values
worked out by hand. The names, paths and codes are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rosterflow import RosterModel
from rosterflow.sources.readers import RosterInputs
from rosterflow.sources.schemas import ISSUES_SCHEMA, MANIFEST_SCHEMA, SNAPSHOT_SCHEMA

LOADED = dt.datetime(2026, 3, 1, 8, 0, 0)

# file -> (relative path, year, month, week, status, error_count)
FILES = {
    "f1": ("01 - ENERO/a.xlsx", 2026, 1, 1, "OK", 0),
    "f2": ("01 - ENERO\\b.xlsx", 2026, 1, 2, "OK", None),
    "f3": ("02 - FEBRERO/a.xlsx", 2026, 2, 1, "OK", 0),
    "f4": ("backup/b.xlsx", 2026, 2, 2, "OK", 0),
    "f5": ("01 - ENERO/c.xlsx", 2026, 1, 3, "ERROR", 0),
}

# file, chain, store, client, frequency, route, person, region
ROWS = [
    ("f1", "A", "1", "X", "2", "RMU1", "p1", "N"),
    ("f1", "A", "1", "X", "3", "PITUTO", "p2", "N"),
    ("f1", "A", "1", "Y", "1", "RMU1", "p1", "N"),
    ("f1", "B", "1", "X", "4", "BR1", "p3", "S"),
    ("f2", "A", "1", "X", "2", "RMU1", "p1", "N"),
    ("f2", "A", "1", "Y", "1", "RMU1", "p1", "N"),
    ("f2", "A", "2", "X", "5", "CIERRE", None, None),
    ("f3", "A", "1", "X", "4", "RMU1", "p1", "N"),
    ("f3", "B", "1", "X", "6", "PROPAL", "p4", "S"),
    ("f3", "B", "2", None, "1", "ZZ", "p5", "S"),
    ("f4", "A", "1", "X", "9", "RMU1", "p1", "N"),
]


def label(year: int, month: int, week: int) -> str:
    return f"{year:04d}-{month:02d}-S{week}"


def manifest_row(name, rel, year, month, week, status, errors, rows=0):
    values = {f.name: None for f in MANIFEST_SCHEMA.fields}
    values.update(
        source_path=f"/data/{name}.xlsx", relative_path=rel, file_name=f"{name}.xlsx",
        period_year=year, period_month=month, period_week=week,
        period_label=label(year, month, week), row_count=rows, required_columns_ok=1,
        status=status, error_count=errors, info_count=0, warning_count=0, loaded_at=LOADED,
    )
    return tuple(values[f.name] for f in MANIFEST_SCHEMA.fields)


def snapshot_row(row_id, sheet_row, name, year, month, week, chain, store, client, freq,
                 route, person, region, **extra):
    values = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
    values.update(
        id=row_id, source_row_excel=sheet_row, source_path=f"/data/{name}.xlsx",
        period_year=year, period_month=month, period_week=week,
        period_label=label(year, month, week), cadena=chain, cod_kpi_one=store, cliente=client,
        region=region, veces_por_semana=freq, rutero=route, reponedor=person,
        local=None if store is None else f"Store {chain}{store}", lunes=1.0, loaded_at=LOADED,
    )
    values.update(extra)
    return tuple(values[f.name] for f in SNAPSHOT_SCHEMA.fields)


def build_inputs(spark: SparkSession, files=None, rows=None, issues=()) -> RosterInputs:
    files = FILES if files is None else files
    rows = ROWS if rows is None else rows
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    manifest = [manifest_row(n, *spec, rows=counts.get(n, 0)) for n, spec in files.items()]
    raw = []
    sheet_rows = {}
    for i, (name, chain, store, client, freq, route, person, region) in enumerate(rows, 1):
        _, year, month, week, _, _ = files[name]
        sheet_rows[name] = sheet_rows.get(name, 1) + 1
        raw.append(snapshot_row(i, sheet_rows[name], name, year, month, week, chain, store,
                                client, freq, route, person, region))
    return RosterInputs(
        manifest=spark.createDataFrame(manifest, MANIFEST_SCHEMA),
        raw=spark.createDataFrame(raw, SNAPSHOT_SCHEMA),
        issues=spark.createDataFrame(list(issues), ISSUES_SCHEMA),
    )


def fixture_model(spark: SparkSession, **kwargs) -> RosterModel:
    return RosterModel(build_inputs(spark, **kwargs))


def by_label(df, *columns):
    """Rows keyed by period_label, as dicts of the requested columns."""
    return {r["period_label"]: {c: r[c] for c in columns} for r in df.collect()}
