"""Weekly points consolidated incrementally while roster rows arrive as a stream.

Snapshot rows are read with Structured Streaming. A stateful aggregation keyed by file, period and
point keeps the running maximum frequency and row count, so rows of a file loaded weeks late update
their own period, never a later one. Which files count is decided when the result is read, by the
manifest of that moment: a file may be registered, or rejected, long after its rows arrived. There is
deliberately no watermark: a late file may arrive at any time and must still count (the state grows
with the number of points per file, like points_weekly).

Each micro-batch writes the points it changed to its own folder ``batch_id=<n>/attempt=<id>``
and then appends ``(batch_id, attempt)`` to a commit log. Readers take, for every batch, its
committed attempt and, for every point, the row of the newest batch. A batch replayed after a
failure writes a new attempt; the half-written one is never committed, so nothing is counted
twice or lost, and the checkpoint lets a restart resume where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rosterflow.config import ModelConfig
from rosterflow.functions.columns import PERIOD, POINT
from rosterflow.plans.admission import cleaned_rows, dated_roster, valid_sources
from rosterflow.sources.schemas import SNAPSHOT_SCHEMA

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType(), False),
                            StructField("attempt", StringType(), False)])

STREAM_COLUMNS = ["source_path", *PERIOD, *POINT, "frequency", "source_rows"]


def streaming_points(raw_stream: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Streaming aggregation of cleaned rows to (file, period, point): max frequency, row count."""
    roster = dated_roster(cleaned_rows(raw_stream, config))
    keyed = roster.filter(
        F.col("chain").isNotNull() & F.col("store_code").isNotNull()
        & F.col("client").isNotNull() & F.col("frequency").isNotNull()
    )
    return keyed.groupBy("source_path", *PERIOD, *POINT).agg(
        F.max("frequency").alias("frequency"), F.count(F.lit(1)).alias("source_rows"))


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        (batch.select(*STREAM_COLUMNS)
         .write.mode("errorifexists")
         .parquet(f"{sink}/data/batch_id={batch_id}/attempt={attempt}"))
        spark = batch.sparkSession
        (spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{sink}/_commits"))
    return write


def run_points_stream(spark: SparkSession, raw_path: str, sink: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      config: ModelConfig = ModelConfig()) -> None:
    """Consume every snapshot file available under ``raw_path`` and stop (available-now
    trigger). Call it again later to pick up new files; progress lives in ``checkpoint``."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    points = streaming_points(reader.parquet(raw_path), config)
    query = (
        points.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink.rstrip("/")))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_points(spark: SparkSession, sink: str, manifest: DataFrame,
                       config: ModelConfig = ModelConfig()) -> DataFrame:
    """Current state of the consolidated points over the files that ``manifest`` admits.

    For each file and point the row of the newest committed batch counts. As in the weekly points, a
    file registered twice counts its rows twice."""
    sink = sink.rstrip("/")
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{sink}/_commits") \
        .groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    data = spark.read.parquet(f"{sink}/data")
    newest = (data.join(commits, ["batch_id", "attempt"], "left_semi")
              .groupBy("source_path", *PERIOD, *POINT)
              .agg(F.max_by(F.struct("frequency", "source_rows"), "batch_id").alias("state")))
    admitted = valid_sources(manifest, config).select("source_path")
    return (newest.join(admitted, "source_path").groupBy(*PERIOD, *POINT)
            .agg(F.max("state.frequency").alias("frequency"),
                 F.sum("state.source_rows").alias("source_rows")))
