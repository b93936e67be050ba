"""Consolidation of cleaned roster rows to weekly grains: point, point x modality, assignment,
and point x service.

Every grain takes the maximum frequency of its rows as its load. The aggregates are partial
(map-side) aggregations keyed by period and point, so a hot client or chain is spread over many
keys and never lands in one task; the sorted sets are per point and stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.config import PERSON_ROW, ModelConfig
from rosterflow.functions.columns import PERIOD, POINT, region_or_default, sorted_set


def points_weekly(roster: DataFrame) -> DataFrame:
    """One row per period and point (chain, store code, client) with the countable frequency.

    Rows need the three keys and a frequency; state and unclassified rows count too.
    """
    rows = roster.filter(
        F.col("chain").isNotNull() & F.col("store_code").isNotNull()
        & F.col("client").isNotNull() & F.col("frequency").isNotNull()
    )
    return (
        rows.groupBy(*PERIOD, *POINT)
        .agg(
            F.max("frequency").alias("frequency"),
            F.min("frequency").alias("min_frequency"),
            F.max("frequency").alias("max_frequency"),
            F.count(F.lit(1)).alias("source_rows"),
            F.max("day_total").alias("day_total_max"),
            F.sum("day_total").alias("day_total_sum"),
            F.max("store_name").alias("store_name"),
            F.max("format").alias("format"),
            F.max("region").alias("region"),
            F.max("commune").alias("commune"),
            F.max("address").alias("address"),
            F.max("b2b_code").alias("b2b_code"),
            sorted_set("route").alias("routes"),
            sorted_set("person").alias("people"),
            sorted_set("modality").alias("modalities"),
            F.collect_set("store_name").alias("_store_names"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .withColumn("n_routes", F.size("routes").cast("long"))
        .withColumn("n_people", F.size("people").cast("long"))
        .withColumn("n_modalities", F.size("modalities").cast("long"))
        .withColumn("n_store_names", F.size("_store_names").cast("long"))
        .select(
            *PERIOD, *POINT, "frequency", "min_frequency", "max_frequency", "source_rows",
            "day_total_max", "day_total_sum", "store_name", "format", "region", "commune",
            "address", "b2b_code", "routes", "people", "modalities", "n_routes", "n_people",
            "n_modalities", "n_store_names", "loaded_at",
        )
    )


def point_values(points: DataFrame) -> DataFrame:
    """What totals, checks and the growth bridge need of each of the ``points_weekly``. Without the texts and lists,
    the points take a fraction of the time and space."""
    return points.select(*PERIOD, *POINT, "frequency", "min_frequency", "max_frequency", "source_rows", "day_total_max",
                         "day_total_sum", "region")


def _keyed_person_rows(roster: DataFrame) -> DataFrame:
    return roster.filter(
        (F.col("row_type") == PERSON_ROW)
        & F.col("chain").isNotNull() & F.col("store_code").isNotNull()
        & F.col("client").isNotNull() & F.col("frequency").isNotNull()
    )


def point_modality_weekly(roster: DataFrame) -> DataFrame:
    """Assigned load per period, point and modality (N/A kept; a person is not required)."""
    return (
        _keyed_person_rows(roster)
        .groupBy(*PERIOD, *POINT, "modality")
        .agg(
            F.max("frequency").alias("load"),
            F.max("store_name").alias("store_name"),
            F.max("format").alias("format"),
            F.max("region").alias("region"),
            F.max("commune").alias("commune"),
            F.count(F.lit(1)).alias("source_rows"),
            sorted_set("route").alias("routes"),
            sorted_set("person").alias("people"),
        )
        .withColumn("n_routes", F.size("routes").cast("long"))
        .withColumn("n_people", F.size("people").cast("long"))
    )


def assignments_weekly(roster: DataFrame) -> DataFrame:
    """Person load per period, modality, person, route and point. A NULL route is its own group."""
    return (
        _keyed_person_rows(roster)
        .filter(F.col("person").isNotNull())
        # Few rows are alike, so they are dealt out before they are grouped: no task holds the groups of a whole
        # file, and what is later counted or compared by person needs no further shuffle.
        .repartition("period_order", "modality", "person")
        .groupBy(*PERIOD, "modality", "person", "route", *POINT)
        .agg(
            F.max("frequency").alias("load"),
            F.max("store_name").alias("store_name"),
            F.max("region").alias("region"),
            F.max("commune").alias("commune"),
            F.count(F.lit(1)).alias("source_rows"),
        )
    )


def service_of(modality, config: ModelConfig = ModelConfig()):
    """Operating service of a modality, NULL when it belongs to none."""
    expr = None
    for mod, service in config.service_map.items():
        cond = modality == mod
        expr = F.when(cond, service) if expr is None else expr.when(cond, service)
    return expr


def service_points(point_modality: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Per period, service and point: countable load (max over the service's modalities) and
    assigned load (their sum)."""
    return (
        point_modality
        .withColumn("service", service_of(F.col("modality"), config))
        .filter(F.col("service").isNotNull())
        .groupBy(*PERIOD, "service", *POINT)
        .agg(
            F.max("load").alias("countable_load"),
            F.sum("load").alias("assigned_load"),
            sorted_set("modality").alias("modalities"),
            F.max("store_name").alias("store_name"),
            F.max("format").alias("format"),
            F.max("commune").alias("commune"),
            F.max("region").alias("_region"),
        )
        .withColumn("n_modalities", F.size("modalities").cast("long"))
        .withColumn("region", region_or_default("_region"))
        .select(*PERIOD, "service", *POINT, "countable_load", "assigned_load", "modalities",
                "n_modalities", "store_name", "format", "commune", "region")
    )
