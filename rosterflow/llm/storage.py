"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterflow.sources.sinks import new_run_id, shared_work_dir


def new_folder(spark, name: str) -> str:
    """Path of a folder of its own for this run, below the shared work folder."""
    return f"{shared_work_dir(spark)}/llm/{name}-{new_run_id()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet in the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
