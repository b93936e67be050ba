"""File audit, defective rows and name variants on rows made up for the test."""

from __future__ import annotations

from roster_fixture import FILES, ROWS, build_inputs, snapshot_row
from rosterflow.plans import admission, audits
from rosterflow.sources.schemas import ISSUES_SCHEMA, SNAPSHOT_SCHEMA


def test_audit_names_every_rule_that_a_file_breaks(spark):
    files = {**FILES, "bad": ("copies/bad.xlsx", 2026, 13, 1, None, 2)}
    issues = [("/data/f1.xlsx", "X", "ERROR", "", 1), ("/data/f1.xlsx", "X", "WARN", "", None),
              ("/data/~tmp.xlsx", "X", "INFO", "", None)]
    inputs = build_inputs(spark, files, ROWS, issues)
    extra = spark.createDataFrame([snapshot_row(99, 2, "f1", 2026, 1, 1, "A", "1", "X", "2", None, None, None)],
                                  SNAPSHOT_SCHEMA)
    audit = {r.source_path[6:-5]: r for r in audits.file_audit(
        inputs.manifest.union(inputs.manifest.filter("file_name = 'f2.xlsx'")), inputs.raw.union(extra),
        inputs.issues).collect()}
    assert {name: r.reasons for name, r in audit.items()} == {
        "f1": [], "f2": [], "f3": [], "f4": ["folder"], "f5": ["status"],
        "bad": ["errors", "folder", "period", "status"], "~tmp": ["unregistered"]}
    assert [n for n, r in sorted(audit.items()) if r.admitted] == ["f1", "f2", "f3"]
    f1, tmp = audit["f1"], audit["~tmp"]
    assert (f1.found_rows, f1.sheet_rows, f1.rows_match, f1.findings, f1.error_findings) == (5, 4, True, 2, 1)
    assert audit["f2"].manifest_rows == 2
    assert (tmp.manifest_rows, tmp.declared_rows, tmp.found_rows, tmp.rows_match, tmp.findings) == (0, None, 0, False, 1)


def test_defects_keep_delivered_values_and_all_their_checks(spark):
    values = [(1, 2, "A", "1", "X", " 3 "), (2, 3, " ", "1", "X", "tres"), (3, 2, "A", "1", "X", " 3 "),
              (4, 4, "A", "1", "X", "-1"), (5, 5, "A", None, "X", "0")]
    raw = spark.createDataFrame([snapshot_row(i, row, "f1", 2026, 1, 1, chain, store, client, freq, None, None, None)
                                 for i, row, chain, store, client, freq in values]
                                + [snapshot_row(6, 1, "f5", 2026, 1, 3, None, None, None, None, None, None, None)],
                                SNAPSHOT_SCHEMA)
    sources = admission.valid_sources(build_inputs(spark).manifest)
    found = {r.id: r for r in audits.row_defects(raw, sources.union(sources)).collect()}
    assert {i: r.checks for i, r in found.items()} == {
        2: ["CLAVES_REQUERIDAS_VACIAS", "FRECUENCIA_NULA_O_NEGATIVA"], 3: ["DUPLICADO_TECNICO_ARCHIVO_FILA"],
        4: ["FRECUENCIA_NULA_O_NEGATIVA"], 5: ["CLAVES_REQUERIDAS_VACIAS"]}
    assert (found[2].cadena, found[2].veces_por_semana) == (" ", "tres")


def test_variants_fold_case_composition_and_spaces_but_not_accents(spark):
    people = ["José Ríos", "JOSÉ RÍOS ", "JOSÉ RÍOS ", "JOSE RIOS", " ", None]
    rows = [(p, "N", "C", None, "R1") for p in people]
    found = audits.name_variants(spark.createDataFrame(
        rows, "person string, region string, client string, chain string, route string")).collect()
    assert [tuple(r) for r in found] == [
        ("person", "JOSÉ RÍOS ", ["JOSÉ RÍOS ", "José Ríos"], 3)]


def test_no_findings_in_empty_tables(spark):
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    inputs = build_inputs(spark)
    assert audits.row_defects(empty, admission.valid_sources(inputs.manifest)).isEmpty()
    audit = audits.file_audit(inputs.manifest.limit(0), empty, spark.createDataFrame([], ISSUES_SCHEMA))
    assert audit.isEmpty()
