"""Putting one-row results side by side without a join."""


from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame, require: str | None = None) -> DataFrame:
    """Put the columns of frames that hold at most one row each (global aggregates) in one row.

    The frames are stacked with ``unionByName`` (a frame's missing columns are NULL) and
    collapsed by one global aggregate that keeps each column's non-NULL value, so no join is
    planned. An empty frame leaves its columns NULL; when ``require`` is given, the result has
    no row unless that column is non-NULL.
    """
    columns = [c for df in frames for c in df.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    row = stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
    return row.filter(F.col(require).isNotNull()) if require else row
