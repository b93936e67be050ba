"""Declared schemas of the three inputs. Reading with a declared schema avoids schema inference
over thousands of files and fails fast when a loader changes a column type."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(spec):
    return StructType([StructField(name, kind(), True) for name, kind in spec])


MANIFEST_SCHEMA = _fields([
    ("source_path", StringType),
    ("relative_path", StringType),
    ("file_name", StringType),
    ("file_hash", StringType),
    ("sheet_name", StringType),
    ("file_size_bytes", LongType),
    ("row_count", LongType),
    ("header_row_excel", IntegerType),
    ("column_count", IntegerType),
    ("period_year", IntegerType),
    ("period_month", IntegerType),
    ("period_week", IntegerType),
    ("period_label", StringType),
    ("required_columns_ok", IntegerType),
    ("status", StringType),
    ("info_count", IntegerType),
    ("warning_count", IntegerType),
    ("error_count", IntegerType),
    ("modified_at", TimestampNTZType),
    ("loaded_at", TimestampNTZType),
])

DAY_COLUMNS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]

SNAPSHOT_SCHEMA = _fields(
    [
        ("id", LongType),
        ("source_row_excel", LongType),
        ("source_path", StringType),
        ("relative_path", StringType),
        ("file_hash", StringType),
        ("period_year", IntegerType),
        ("period_month", IntegerType),
        ("period_week", IntegerType),
        ("period_label", StringType),
        ("cadena", StringType),
        ("cod_kpi_one", StringType),
        ("cliente", StringType),
        ("formato", StringType),
        ("region", StringType),
        ("comuna", StringType),
        ("cod_b2b", StringType),
        ("local", StringType),
        ("direccion", StringType),
        ("veces_por_semana", StringType),
        ("rutero", StringType),
        ("reponedor", StringType),
    ]
    + [(d, DoubleType) for d in DAY_COLUMNS]
    + [
        ("jefe_operaciones", StringType),
        ("gestores", StringType),
        ("supervisor", StringType),
        ("obs", StringType),
        ("aux", StringType),
        ("gg", StringType),
        ("visita_mensual", DoubleType),
        ("dif", DoubleType),
        ("extra_json", StringType),
        ("loaded_at", TimestampNTZType),
    ]
)

ISSUES_SCHEMA = _fields([
    ("source_path", StringType),
    ("issue_type", StringType),
    ("severity", StringType),
    ("detail", StringType),
    ("affected_rows", LongType),
])

INPUT_SCHEMAS = {
    "file_manifest": MANIFEST_SCHEMA,
    "snapshot_rows": SNAPSHOT_SCHEMA,
    "load_issues": ISSUES_SCHEMA,
    "clean_manifest": MANIFEST_SCHEMA,
    "clean_rows": SNAPSHOT_SCHEMA,
}
