"""Weekly store registry: every store seen, its coverage, staffing, states and situation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow import config as C
from rosterflow.functions.columns import PERIOD, STORE, sorted_set, zero_fill
from rosterflow.operators.compare import compare_previous

_STORE_ATTRS = ["store_name", "format", "region", "commune", "address"]


def _has_state(state: str):
    return F.array_contains("states", state).cast("int")


def store_states(roster: DataFrame) -> DataFrame:
    """Distinct store states per period from state rows; a store can hold several."""
    rows = roster.filter((F.col("row_type") == C.STATE_ROW)
                         & F.col("chain").isNotNull() & F.col("store_code").isNotNull())
    return rows.groupBy(*PERIOD, *STORE, "store_state").agg(
        F.max("store_name").alias("_name")
    ).withColumn(
        "store_name", F.max("_name").over(Window.partitionBy("period_order", *STORE))
    ).select(*PERIOD, *STORE, "store_state", "store_name")


def store_registry(roster: DataFrame, points: DataFrame) -> DataFrame:
    """One row per period and store seen in the cleaned rows, even without points."""
    person = F.col("row_type") == C.PERSON_ROW
    seen = (
        roster.filter(F.col("chain").isNotNull() & F.col("store_code").isNotNull())
        .groupBy(*PERIOD, *STORE)
        .agg(
            *[F.max(a).alias(f"_row_{a}") for a in _STORE_ATTRS],
            # The staff of a store in a week is small, and sets need no copy of the rows for each count.
            F.size(F.collect_set(F.when(person, F.col("person")))).cast("long").alias("people"),
            F.size(F.collect_set(F.when(person, F.col("route")))).cast("long").alias("routes"),
            F.array_sort(F.collect_set(F.when(person, F.col("modality")))).alias("modalities"),
            F.array_sort(F.collect_set("store_state")).alias("states"),
        )
    )
    cov = points.groupBy("period_order", *STORE).agg(
        *[F.max(a).alias(f"_pt_{a}") for a in _STORE_ATTRS],
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("client").alias("clients"),
        F.sum("frequency").alias("volume"),
    )
    # Rows without a period form one group of their own, which an equality would not match.
    week = F.coalesce("period_order", F.lit(-1)).alias("_week")
    seen, cov = seen.select("*", week), cov.select("*", week).drop("period_order")
    out = zero_fill(seen.join(cov, ["_week", *STORE], "left"), ["points", "clients"])
    out = out.fillna(0.0, subset=["volume"])
    staffed = F.col("people") > 0
    stated = F.size("states") > 0
    situation = (
        F.when(staffed & ~stated, C.ACTIVE)
        .when(staffed & stated, C.STATE_WITH_STAFF)
        .when(stated, C.STATE_WITHOUT_STAFF)
        .otherwise(C.UNSTAFFED)
    )
    return out.select(
        *PERIOD, *STORE,
        *[F.coalesce(F.col(f"_pt_{a}"), F.col(f"_row_{a}")).alias(a) for a in _STORE_ATTRS],
        "points", "clients", "volume", "people", "routes", "modalities", "states",
        _has_state(C.CLOSED).alias("is_closed"), _has_state(C.REMODEL).alias("is_remodel"),
        _has_state(C.OPENING).alias("is_opening"), situation.alias("situation"),
    )


def store_changes(registry: DataFrame) -> DataFrame:
    """Each store's registry row against its previous appearance; the first change that
    applies wins."""
    out = compare_previous(registry, STORE, ["period_order"],
                           deltas=["volume", "points", "people"], keep_previous=["states"])
    change = (
        F.when(F.col("previous_period_label").isNull(), C.FIRST_RECORD)
        .when(F.col("states") != F.col("states_prev"), C.STATE_CHANGED)
        .when(F.col("delta_volume") != 0, C.VOLUME_CHANGED)
        .when(F.col("delta_points") != 0, C.PORTFOLIO_CHANGED)
        .when(F.col("delta_people") != 0, C.STAFF_CHANGED)
        .otherwise(C.NO_CHANGE)
    )
    return out.select(
        "period_label", "period_order", *STORE, "previous_period_label", "states",
        "states_prev", "delta_volume", "delta_points", "delta_people", change.alias("change"),
    )


def store_state_summary(registry: DataFrame) -> DataFrame:
    """Stores per state and period in long form: always three rows per period, zeros included."""
    wide = registry.groupBy("period_label", "period_order").agg(
        F.sum("is_closed").cast("long").alias(C.CLOSED),
        F.sum("is_remodel").cast("long").alias(C.REMODEL),
        F.sum("is_opening").cast("long").alias(C.OPENING),
    )
    return wide.unpivot(["period_label", "period_order"], list(C.STORE_STATES),
                        "store_state", "stores")
