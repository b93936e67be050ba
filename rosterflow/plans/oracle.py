"""Reference SQL of the model's datasets, written independently for DuckDB.

Each ``<name>.sql`` file beside the builders states what one dataset returns in plain SQL over
the three inputs (``file_manifest``, ``snapshot_rows``, ``load_issues``). The shared steps
(admission, cleaning, calendar and the point grains) live in ``roster_base.sql`` as common
table expressions; a dataset's file is a SELECT that may use them. The tests run these
statements with DuckDB on the same Parquet files and compare them with the Spark results.
"""

from __future__ import annotations

from importlib import resources

# Grains keep the rows that lack a period, as one group; all else is by week.
_GRAINS = {"points_weekly", "point_modality_weekly", "assignments_weekly", "service_points", "store_states",
           "store_registry"}


def _read(name: str) -> str:
    return resources.files("rosterflow.plans").joinpath(name).read_text(encoding="utf-8")
