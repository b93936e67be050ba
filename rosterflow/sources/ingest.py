"""Loading of weekly sheets into the roster tables.

A delivery is a folder with one delimited text file per sheet, each in a folder named
``source_path=<path of the workbook>``, as Spark writes it with ``partitionBy``. Its first line names the
columns, which may differ between sheets and stand in any order.

Rows and findings of a load are written first, its manifest entries last. Only what the manifest names is
read, so a stopped load leaves no trace and is simply repeated. A sheet is known by its path and a hash of
its lines: given again unchanged, it adds nothing; given again with changes, it takes the place of the old one."""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterflow.functions.columns import clean_text, parse_number
from rosterflow.sources.readers import RosterInputs
from rosterflow.sources.schemas import ISSUES_SCHEMA, MANIFEST_SCHEMA, SNAPSHOT_SCHEMA
from rosterflow.sources.sinks import new_run_id

#: Column of a sheet that numbers its lines, and the columns that hold the roster.
LINE = "source_row_excel"
SHEET_COLUMNS = SNAPSHOT_SCHEMA.names[SNAPSHOT_SCHEMA.names.index("cadena"):SNAPSHOT_SCHEMA.names.index("dif") + 1]
REQUIRED = ("cadena", "cod_kpi_one", "cliente", "veces_por_semana")
#: How sheets are delimited; cells may hold quotes, delimiters and line breaks.
FORMAT = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_SCHEMAS = {"file_manifest": MANIFEST_SCHEMA, "snapshot_rows": SNAPSHOT_SCHEMA, "load_issues": ISSUES_SCHEMA}
# Year, month and week folders of a workbook's path, such as 2025/02 - FEBRERO/S2.
_WEEK = r"(\d{4})[/\\](\d{2}) - [^/\\]*[/\\]S(\d)[/\\]"


def load_sheets(spark: SparkSession, delivery: str, target: str) -> DataFrame:
    """Load all sheets of a delivery into the tables below ``target``; returns the manifest entries added.

    A sheet without one of the ``REQUIRED`` columns is loaded too, as an ERROR that keeps it out of the
    model. Columns that the roster does not know are kept in extra_json. Numbers that cannot be read
    become NULL, except the frequency, which stays as it was delivered."""
    headers = _headers(spark, delivery)
    if not headers:
        return _table(spark, target, "file_manifest").limit(0)
    run = new_run_id()
    lines = _lines(spark, delivery, headers)
    sheets = spark.createDataFrame(
        [(path, len(names), int(set(REQUIRED) <= set(names))) for path, names in headers.items()],
        "source_path string, column_count int, required_columns_ok int")
    counted = lines.groupBy("source_path").agg(
        F.count("*").alias("row_count"), F.count_if(clean_text("cliente").isNull()).alias("missing_client"),
        F.count_if(clean_text("veces_por_semana").isNotNull() & parse_number("veces_por_semana").isNull())
        .alias("bad_frequency"), *(F.sum(h.cast("decimal(38,0)")).alias(f"hash_{i}") for i, h in enumerate(_hashes(lines))))
    counted = sheets.join(counted, "source_path", "left").fillna(0, ["row_count", "missing_client", "bad_frequency"])
    stated = counted.withColumn("file_hash", F.md5(F.concat_ws("|", "column_count", "required_columns_ok", "row_count",
                                                               "hash_0", "hash_1")))
    loaded = loaded_tables(spark, target).manifest.select("source_path", "file_hash")
    home = f"{target.rstrip('/')}/new_sheets/run={run}"
    stated.join(loaded, ["source_path", "file_hash"], "left_anti").write.parquet(home)
    new = spark.read.schema(stated.schema).parquet(home)
    if new.isEmpty():
        return _table(spark, target, "file_manifest").limit(0)
    now = F.current_timestamp().cast("timestamp_ntz")
    first_id = _table(spark, target, "snapshot_rows").agg(F.coalesce(F.max("id") + 1, F.lit(1))).first()[0]
    # The sheets are few, so that their names go to the lines, which are never shuffled.
    rows = lines.join(F.broadcast(new.select("source_path", "file_hash")), "source_path").withColumns(
        {"id": F.monotonically_increasing_id() + first_id, **_origin(), "loaded_at": now})
    _append(rows, target, "snapshot_rows", run)
    issues = new.select("source_path", F.inline(F.array(
        _finding("COLUMNA_REQUERIDA_FALTANTE", "ERROR", "Falta una columna requerida",
                 F.when(F.col("required_columns_ok") == 0, F.col("row_count"))),
        _finding("CLIENTE_VACIO", "WARN", "Fila sin cliente", F.nullif("missing_client", F.lit(0))),
        _finding("FRECUENCIA_NO_NUMERICA", "WARN", "Valor no numerico en VECES POR SEMANA",
                 F.nullif("bad_frequency", F.lit(0)))))).filter("affected_rows IS NOT NULL")
    _append(issues, target, "load_issues", run)
    errors = 1 - F.col("required_columns_ok")
    warnings = (F.col("missing_client") > 0).cast("int") + (F.col("bad_frequency") > 0).cast("int")
    manifest = new.withColumns({
        **_origin(), "file_name": F.regexp_extract("source_path", r"([^/\\]*)$", 1), "header_row_excel": F.lit(1),
        "status": F.when(errors > 0, "ERROR").when(warnings > 0, "WARN").otherwise("OK"),
        "info_count": F.lit(0), "warning_count": warnings, "error_count": errors, "loaded_at": now})
    _append(manifest, target, "file_manifest", run)
    return _table(spark, target, "file_manifest").filter(F.col("run") == run).drop("run")


def loaded_tables(spark: SparkSession, target: str) -> RosterInputs:
    """The roster tables as they stand: the last load of each sheet, ready for ``RosterModel``."""
    entries = _table(spark, target, "file_manifest")
    last = entries.groupBy("source_path").agg(F.max("run").alias("run"))
    return RosterInputs(*(_table(spark, target, name).join(last, ["source_path", "run"], "left_semi")
                          .select(*_SCHEMAS[name].names) for name in ("file_manifest", "snapshot_rows", "load_issues")))


def load_summary(tables: RosterInputs) -> DataFrame:
    """One row per loaded sheet: its lines, what is wrong with them and its status."""
    def affected(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("issue_type") == kind, F.col("affected_rows"))), F.lit(0))

    found = tables.issues.groupBy("source_path").agg(
        affected("CLIENTE_VACIO").alias("missing_client"), affected("FRECUENCIA_NO_NUMERICA").alias("bad_frequency"))
    return (tables.manifest.join(found, "source_path", "left").fillna(0, ["missing_client", "bad_frequency"])
            .select("source_path", "row_count", "required_columns_ok", "missing_client", "bad_frequency", "status"))


def _headers(spark: SparkSession, delivery: str) -> dict[str, tuple[str, ...]]:
    """Column names of each sheet, from the first line of its file."""
    text = spark.read.schema("value string, source_path string").text(delivery)
    first = (text.filter(F.col("_metadata.file_block_start") == 0)
             .groupBy("source_path").agg(F.first("value").alias("header")))
    return {row["source_path"]: tuple(next(csv.reader([row["header"]], delimiter=FORMAT["sep"]), ()))
            for row in first.collect()}


def _lines(spark: SparkSession, delivery: str, headers: dict[str, tuple[str, ...]]) -> DataFrame:
    """The lines of all sheets in the columns of the roster. Sheets with equal headers are read together."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, names in headers.items():
        layouts.setdefault(names, []).append(path)
    lines = None
    for names, paths in layouts.items():
        # Cells are read by place, so that names may be repeated, blank or those of other columns.
        cells = ", ".join(f"cell_{i} string" for i in range(len(names)))
        read = (spark.read.schema(f"{cells}, source_path string").options(**FORMAT, multiLine="true")
                .csv(delivery).filter(F.col("source_path").isin(paths)))
        at = {name: F.col(f"cell_{i}") for i, name in reversed(list(enumerate(names)))}
        others = [F.col(f"cell_{i}").alias(name or f"column_{i + 1}") for i, name in enumerate(names)
                  if name not in (LINE, *SHEET_COLUMNS)]
        part = read.select(
            "source_path", *(at.get(name, F.lit(None)).try_cast(SNAPSHOT_SCHEMA[name].dataType).alias(name)
                             for name in (LINE, *SHEET_COLUMNS)),
            (F.to_json(F.struct(*others)) if others else F.lit(None).cast("string")).alias("extra_json"))
        lines = part if lines is None else lines.unionByName(part)
    return lines


def _hashes(lines: DataFrame) -> tuple[Column, Column]:
    """Two hashes of a line; their sums over a sheet do not depend on the order of its lines."""
    # A NULL leaves a hash as it is, so the places of the NULLs are part of it.
    cells = F.to_json(F.struct(*lines.columns), {"ignoreNullFields": "false"})
    return F.xxhash64(cells), F.xxhash64(F.lit(1), cells)


def _origin() -> dict[str, Column]:
    """What the path of a workbook tells: its place below the year's folder and its week."""
    year, month, week = (F.regexp_extract("source_path", _WEEK, i).try_cast("int") for i in (1, 2, 3))
    return {"relative_path": F.regexp_extract("source_path", r"(?:^|[/\\]\d{4}[/\\])(\d{2} - .*)$", 1),
            "period_year": year, "period_month": month, "period_week": week,
            "period_label": F.when(week.isNotNull(), F.format_string("%04d-%02d-S%d", year, month, week))}


def _finding(kind: str, severity: str, detail: str, affected: Column) -> Column:
    return F.struct(F.lit(kind).alias("issue_type"), F.lit(severity).alias("severity"), F.lit(detail).alias("detail"),
                    affected.cast("long").alias("affected_rows"))


def _append(rows: DataFrame, target: str, name: str, run: str) -> None:
    """Write one load's part of a table, with all columns of that table."""
    rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in _SCHEMAS[name])).write.parquet(f"{target.rstrip('/')}/{name}/run={run}")


def _table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """All loads of a table with their ``run``; empty before the first one."""
    schema = StructType([*_SCHEMAS[name], StructField("run", StringType())])
    try:
        return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{name}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
