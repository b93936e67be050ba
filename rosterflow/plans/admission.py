"""Admission of weekly files, cleaning of roster rows and the calendar of available weeks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.config import PERSON_ROW, STATE_ROW, UNCLASSIFIED, ModelConfig
from rosterflow.functions.columns import (
    PERIOD,
    clean_text,
    month_label,
    month_name,
    parse_number,
    period_order,
)
from rosterflow.sources.schemas import DAY_COLUMNS

VALID_SOURCE_COLUMNS = [
    "source_path", "relative_path", "file_name", "period_folder", "period_year", "period_month",
    "period_week", "period_label", "period_order", "row_count", "status", "loaded_at",
]

# Roster text columns: output name and the sheet column it is cleaned from.
ROSTER_TEXT = {
    "chain": "cadena",
    "store_code": "cod_kpi_one",
    "client": "cliente",
    "store_name": "local",
    "format": "formato",
    "region": "region",
    "commune": "comuna",
    "address": "direccion",
    "b2b_code": "cod_b2b",
}


def admission_rules(config: ModelConfig = ModelConfig()) -> dict[str, Column]:
    """What an admitted file fulfils, by rule: all required columns, no errors, a status other than
    ERROR, a plausible period, and a month folder such as ``06 - JUNIO``. Each is true or false."""
    folder = F.substring_index(F.translate("relative_path", "\\", "/"), "/", 1)
    rules = {
        "columns": F.col("required_columns_ok") == 1,
        "errors": F.coalesce("error_count", F.lit(0)) == 0,
        "status": F.col("status") != "ERROR",
        "period": F.col("period_year").isNotNull() & F.col("period_month").between(1, 12)
        & F.col("period_week").between(1, 6),
        "folder": folder.rlike(config.period_folder_pattern),
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def valid_sources(manifest: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Admitted weekly files with their period order and period folder.

    A file is admitted when it fulfils every one of the ``admission_rules``. A file registered twice
    stays twice.
    """
    path = F.translate(F.col("relative_path"), "\\", "/")
    folder = F.substring_index(path, "/", 1)
    return (
        manifest
        .withColumn("period_folder", folder)
        .filter(reduce(and_, admission_rules(config).values()))
        .withColumn("period_order", period_order("period_year", "period_month", "period_week"))
        .select(*VALID_SOURCE_COLUMNS)
    )


def dated_roster(roster: DataFrame) -> DataFrame:
    """Cleaned rows under one identity of their week: year, month and week of the row, and the
    order and label (``YYYY-MM-SW``) that follow from them.

    A row with a blank label thus joins its week. Rows that lack year, month or week form one
    group without a period: the grains and row checks keep them, trends and comparisons between
    weeks leave them out."""
    known = F.col("period_order").isNotNull()
    label = F.format_string("%04d-%02d-S%d", "period_year", "period_month", "period_week")
    return roster.withColumns({
        "period_label": F.when(known, label),
        **{c: F.when(known, F.col(c)) for c in ("period_year", "period_month", "period_week")},
    })


def classify_modality(route_upper, config: ModelConfig = ModelConfig()):
    """Modality of an upper-cased route: the first matching rule wins, otherwise N/A."""
    expr = None
    for test, arg, label in config.route_rules:
        if test == "equals":
            cond = route_upper == arg
        elif test == "prefix":
            cond = route_upper.startswith(arg)
        elif test == "chars_2_3":
            cond = F.substring(route_upper, 2, 2) == arg
        else:
            raise ValueError(f"unknown route rule {test!r}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNCLASSIFIED)


def classify_store_state(route_upper, config: ModelConfig = ModelConfig()):
    """Canonical store state of a route that records one, else NULL."""
    expr = None
    for alias, state in config.state_aliases.items():
        cond = route_upper == alias
        expr = F.when(cond, state) if expr is None else expr.when(cond, state)
    return expr


ROSTER_COLUMNS = ["id", "source_path", "source_row_excel", "period_year", "period_month", "period_week", "period_label",
                  "period_order", *ROSTER_TEXT, "frequency", "route", "person", "day_total", "modality", "row_type",
                  "store_state", "loaded_at"]


def normalize_roster(cleaned: DataFrame, sources: DataFrame, *extra: str) -> DataFrame:
    """The ``cleaned_rows`` of admitted files.

    Rows are matched to admitted manifest rows by ``source_path``, so a file registered twice
    doubles its rows (the duplicate check reports it). Period columns come from the row itself.
    The files are few, so their paths go to the rows: these are never shuffled by file.
    """
    return cleaned.join(F.broadcast(sources.select("source_path")), "source_path").select(*ROSTER_COLUMNS, *extra)


def cleaned_rows(raw: DataFrame, config: ModelConfig = ModelConfig(), extra: tuple[str, ...] = ()) -> DataFrame:
    """Roster rows with trimmed text, typed frequency, modality, row type and store state, of
    admitted files and others alike. ``visit_days`` has a bit for each day with a visit, Monday lowest.
    ``extra`` columns are carried along."""
    day_total = sum((F.coalesce(F.col(d), F.lit(0.0)) for d in DAY_COLUMNS), F.lit(0.0))
    visit_days = sum((F.when(F.col(d) > 0, 1 << i).otherwise(0) for i, d in enumerate(DAY_COLUMNS)), F.lit(0))
    rows = raw.select(
        "id", "source_path", "source_row_excel",
        "period_year", "period_month", "period_week", "period_label",
        *[clean_text(src).alias(dst) for dst, src in ROSTER_TEXT.items()],
        parse_number("veces_por_semana").alias("frequency"),
        clean_text("rutero").alias("route"),
        clean_text("reponedor").alias("person"),
        day_total.alias("day_total"), visit_days.alias("visit_days"),
        "loaded_at", *extra,
    )
    route_upper = F.upper(F.col("route"))
    state = classify_store_state(route_upper, config)
    return rows.select(
        "id", "source_path", "source_row_excel",
        "period_year", "period_month", "period_week", "period_label",
        period_order("period_year", "period_month", "period_week").alias("period_order"),
        *ROSTER_TEXT.keys(),
        "frequency", "route", "person", "day_total", "visit_days",
        classify_modality(route_upper, config).alias("modality"),
        F.when(state.isNotNull(), STATE_ROW).otherwise(PERSON_ROW).alias("row_type"),
        state.alias("store_state"),
        "loaded_at", *extra,
    )


def period_calendar(sources: DataFrame) -> DataFrame:
    """One row per available weekly period, with neighbours and month-boundary flags.

    The windows are unpartitioned on purpose: they run over one row per week (a few hundred
    rows after years of history), never over roster rows.
    """
    periods = sources.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("source_files"),
        F.sum("row_count").alias("manifest_rows"),
        F.max("loaded_at").alias("loaded_at"),
    )
    by_order = Window.orderBy("period_order")
    by_month = Window.partitionBy("period_year", "period_month")
    whole = Window.partitionBy()
    return periods.select(
        *PERIOD,
        "source_files",
        "manifest_rows",
        "loaded_at",
        month_name("period_month").alias("month_name"),
        month_label("period_year", "period_month").alias("month_label"),
        F.concat(month_name("period_month"), F.lit(" · S"),
                 F.col("period_week").cast("string")).alias("period_display"),
        F.lag("period_label").over(by_order).alias("previous_period_label"),
        F.lag("period_order").over(by_order).alias("previous_period_order"),
        F.lead("period_label").over(by_order).alias("next_period_label"),
        (F.col("period_order") == F.min("period_order").over(by_month)).cast("int")
        .alias("is_first_week_month"),
        (F.col("period_order") == F.max("period_order").over(by_month)).cast("int")
        .alias("is_last_week_month"),
        (F.col("period_order") == F.max("period_order").over(whole)).cast("int")
        .alias("is_latest_period"),
    )
