"""The weekly points as versions: one row for as long as a point stays the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.columns import POINT

VALUES = ["frequency", "routes", "people", "modalities"]


def point_history(points: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per version of a point: a longest run of successive calendar weeks with the same frequency,
    routes, people and modalities. A week without the point ends its version.

    A window holds the weeks of a single point, and the calendar has one row a week."""
    orders = calendar.select("period_order").distinct()
    weeks = orders.select("period_order", F.row_number().over(Window.orderBy("period_order")).alias("week"),
                          (F.col("period_order") == F.max("period_order").over(Window.partitionBy())).alias("is_latest"))
    in_time = Window.partitionBy(*POINT).orderBy("week")
    values = F.struct("week", *VALUES)
    follows = F.lag(values).over(in_time).eqNullSafe(F.struct((F.col("week") - 1).alias("week"), *VALUES))
    versions = (points.join(weeks, "period_order").select("period_order", *POINT, *VALUES, "week", "is_latest")
                .withColumn("starts", (~follows).cast("int"))
                .withColumn("version", F.sum("starts").over(in_time)))
    return versions.groupBy(*POINT, "version").agg(
        F.min("period_order").alias("valid_from"), F.max("period_order").alias("valid_to"), F.count("*").alias("weeks"),
        *(F.any_value(c).alias(c) for c in VALUES), F.bool_or("is_latest").alias("is_current")).drop("version")


def points_of_week(history: DataFrame, week: int) -> DataFrame:
    """The points that a calendar week (``period_order``) had, restored from the history."""
    return history.filter((F.col("valid_from") <= week) & (F.col("valid_to") >= week)).select(*POINT, *VALUES)
