"""What a corrected delivery changed in the weekly points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.columns import POINT

ADDED, REMOVED, CHANGED, SAME = "added", "removed", "changed", "same"


def point_changes(before: DataFrame, after: DataFrame, calendar: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every point of either delivery in the weeks of ``calendar``, with both frequencies and its ``change``.

    Names are compared exactly, so that a name spelled anew removes one point and adds another."""
    weeks = calendar.select("period_order").distinct()
    key = ["period_order", *POINT]

    def side(points: DataFrame, name: str) -> DataFrame:
        return points.join(weeks, "period_order", "left_semi").select(*key, F.col("frequency").alias(name))

    old, new = F.col("frequency_before"), F.col("frequency_after")
    change = (F.when(old.isNull(), ADDED).when(new.isNull(), REMOVED)
              .when(F.abs(new - old) > tolerance, CHANGED).otherwise(SAME))
    return (side(before, "frequency_before").join(side(after, "frequency_after"), key, "full_outer")
            .withColumn("change", change))


def roster_correction(changes: DataFrame) -> DataFrame:
    """Points and volume per week and client before and after, and how many points changed in which way."""
    def count(change: str):
        return F.count_if(F.col("change") == change).alias(change)

    return changes.groupBy("period_order", "client").agg(
        F.count("frequency_before").alias("points_before"), F.count("frequency_after").alias("points_after"),
        F.coalesce(F.sum("frequency_before"), F.lit(0.0)).alias("volume_before"),
        F.coalesce(F.sum("frequency_after"), F.lit(0.0)).alias("volume_after"),
        count(ADDED), count(REMOVED), count(CHANGED))
