"""Readers of the three roster inputs from any Spark file source or catalog table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class RosterInputs:
    """``raw_path`` is where the files of ``raw`` lie; None if it is not read from files."""

    manifest: DataFrame
    raw: DataFrame
    issues: DataFrame
    raw_path: str | None = None


# Roster name -> its manifest and its rows; the loader's findings serve both. ``clean`` is the
# corrected delivery of the same files.
ROSTERS = {"given": ("file_manifest", "snapshot_rows"), "clean": ("clean_manifest", "clean_rows")}


def input_path(location: str, name: str, fmt: str = "parquet") -> str:
    location = location.rstrip("/")
    return f"{location}/{name}.{fmt}" if fmt == "parquet" else f"{location}/{name}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input with its declared schema. ``location`` is a folder holding
    ``<name>.parquet`` (or ``<name>`` for other formats)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).format(fmt).load(input_path(location, name, fmt))


def read_inputs(spark: SparkSession, location: str, fmt: str = "parquet",
                roster: str = "given") -> RosterInputs:
    """Scan the manifest and rows of ``roster`` and the loader findings under ``location``."""
    manifest, rows = ROSTERS[roster]
    return RosterInputs(
        manifest=read_table(spark, location, manifest, fmt),
        raw=read_table(spark, location, rows, fmt),
        issues=read_table(spark, location, "load_issues", fmt),
        raw_path=input_path(location, rows, fmt),
    )


def read_catalog_inputs(spark: SparkSession, database: str | None = None) -> RosterInputs:
    """Read the three inputs from catalog tables of the same names."""
    prefix = f"{database}." if database else ""
    return RosterInputs(*(spark.table(prefix + name) for name in (*ROSTERS["given"], "load_issues")))
