"""Comparison of an entity's row with its previous appearance in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.columns import pct


def compare_previous(df: DataFrame, entity: Sequence[str], order: Sequence[str],
                     deltas: Sequence[str] = (), delta_pcts: Sequence[str] = (),
                     previous: Sequence[str] = (), label: str | None = "period_label",
                     previous_label: str = "previous_period_label",
                     keep_previous: Sequence[str] = ()) -> DataFrame:
    """Lag each entity over ``order`` and add previous values and deltas.

    "Previous" is the entity's last earlier row however old; the first row gets NULLs. Columns:
    ``<x>_prev`` for ``keep_previous``, ``delta_<x>`` for ``deltas``, and
    ``delta_pct_<x> = round(100·delta/prev, 4)`` (NULL on a zero base) for ``delta_pcts``.
    Run it on aggregated rows: the window is partitioned by the entity (or by nothing for a
    one-row-per-period table).
    """
    w = Window.partitionBy(*entity).orderBy(*order)
    out = df
    lagged = set(deltas) | set(delta_pcts) | set(keep_previous) | set(previous)
    for c in lagged:
        out = out.withColumn(f"_{c}_prev", F.lag(c).over(w))
    if label:
        out = out.withColumn(previous_label, F.lag(label).over(w))
    for c in deltas:
        out = out.withColumn(f"delta_{c}", F.col(c) - F.col(f"_{c}_prev"))
    for c in delta_pcts:
        out = out.withColumn(f"delta_pct_{c}", pct(F.col(c) - F.col(f"_{c}_prev"), f"_{c}_prev"))
    for c in keep_previous:
        out = out.withColumn(f"{c}_prev", F.col(f"_{c}_prev"))
    for c in previous:
        out = out.withColumn(f"{c}_prev", F.col(f"_{c}_prev"))
    return out.drop(*[f"_{c}_prev" for c in lagged])
