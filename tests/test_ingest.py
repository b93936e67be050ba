"""Loading of weekly sheets. All sheets here are made up for the tests."""

import csv
import json
import os
from urllib.parse import quote

from rosterflow import RosterModel
from rosterflow.sources import ingest

JUNE = "E:/rosters/2025/06 - JUNIO/{}/PLANILLA.xlsx"
ODD = ' two "quoted"; lines\r\nand\ra\nhalf \\" '


def write_sheet(folder, path, header, lines):
    home = os.path.join(folder, "source_path=" + quote(path, safe=" -."))
    os.makedirs(home, exist_ok=True)
    with open(os.path.join(home, "sheet.csv"), "w", encoding="utf-8", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator="\n").writerows([header, *lines])


def state(spark, target):
    tables = ingest.loaded_tables(spark, target)
    return {r.source_path[-15]: tuple(r)[1:] for r in ingest.load_summary(tables).collect()}, tables


def test_sheets_of_different_columns_load_once_and_are_replaced_when_changed(spark, scratch):
    sheets, target = f"{scratch}/sheets", f"{scratch}/roster"
    first, second, third = (JUNE.format(week) for week in ("S1", "S2", "S3"))
    names = ["source_row_excel", "cadena", "cod_kpi_one", "cliente", "veces_por_semana", "rutero", "lunes"]
    write_sheet(sheets, first, names, [[2, "A", "1", "X", "3", "R1", "1.0"], [3, "A", "2", "  ", "often", ODD, "x"],
                                       [4, "A", "3", "Y", "  ", "", ""]])
    write_sheet(sheets, second, ["cliente", "zona", "cadena", "source_row_excel", "cod_kpi_one", ""],
                [["X", "norte", "A", 2, "1", "note"]])
    write_sheet(sheets, third, names, [])
    assert ingest.load_sheets(spark, sheets, target).count() == 3
    found, tables = state(spark, target)
    assert found == {"1": (3, 1, 1, 1, "WARN"), "2": (1, 0, 0, 0, "ERROR"), "3": (0, 1, 0, 0, "OK")}
    rows = {(r.source_path, r.source_row_excel): r for r in tables.raw.collect()}
    odd, other = rows[first, 3], rows[second, 2]
    assert (odd.rutero, odd.cliente, odd.veces_por_semana, odd.lunes) == (ODD, "  ", "often", None)
    assert (other.cadena, other.cliente, other.veces_por_semana) == ("A", "X", None)
    assert json.loads(other.extra_json) == {"zona": "norte", "column_6": "note"}
    assert (odd.period_label, odd.relative_path) == ("2025-06-S1", "06 - JUNIO/S1/PLANILLA.xlsx")
    assert len({r.id for r in rows.values()}) == 4
    assert {(r.issue_type, r.severity, r.affected_rows) for r in tables.issues.collect()} == {
        ("COLUMNA_REQUERIDA_FALTANTE", "ERROR", 1), ("CLIENTE_VACIO", "WARN", 1), ("FRECUENCIA_NO_NUMERICA", "WARN", 1)}

    files = sorted(os.walk(f"{target}/snapshot_rows"))
    assert ingest.load_sheets(spark, sheets, target).count() == 0
    assert sorted(os.walk(f"{target}/snapshot_rows")) == files

    write_sheet(sheets, first, names, [[2, "A", "1", "X", "4", "R1", "1.0"]])
    assert [r.source_path for r in ingest.load_sheets(spark, sheets, target).collect()] == [first]
    found, tables = state(spark, target)
    assert found["1"] == (1, 1, 0, 0, "OK") and found["2"][0] == 1
    points = RosterModel(tables).get("points_weekly").collect()
    assert [(p.period_label, p.chain, p.client) for p in points] == [("2025-06-S1", "A", "X")]
