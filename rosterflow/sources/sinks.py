"""Writers of the model's datasets and the publication log that makes a rebuild visible.

Datasets are written to a fresh folder per run and never overwritten in place. A run becomes
visible only when its rows are appended to the publication log, which is the last step of a
validated rebuild; readers resolve each dataset to the newest published run. A stopped or
failed run therefore leaves no trace in what readers see, and no earlier result is deleted.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

PUBLICATION_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("dataset", StringType(), False),
    StructField("path", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("published_at", TimestampNTZType(), True),
])


#: Roster rows take few bytes in files and shuffles, some 20 and 50, but several hundred in the hash tables and
#: sorts of a task. So tasks get fewer bytes than usual, about 400,000 rows or less, which fit in memory at any size.
ROW_GROUP = 8 << 20
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": str(ROW_GROUP),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
}
_settings = threading.RLock()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """What is written inside runs in small tasks. The session's own settings are back afterwards."""
    with _settings:
        before = {key: spark.conf.get(key, None) for key in SMALL_TASKS}
        try:
            for key, value in SMALL_TASKS.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the model")
    return path.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one write run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_by_period(df: DataFrame, path: str) -> None:
    """Write a large weekly dataset in folders by ``period_order``.

    Rows are dealt out by period first, so that a task writes few folders; a period beyond the
    size of a partition is spread over several tasks and files."""
    (df.hint("rebalance", "period_order").write.mode("errorifexists").partitionBy("period_order")
     .parquet(path))


def write_sorted_by_period(df: DataFrame, path: str) -> None:
    """Write a point-level dataset as plain Parquet, each file sorted by ``period_order``.

    Sorting within partitions needs no shuffle; the row-group statistics then let a filter on
    one period skip the rest of every file, without a folder per period and task."""
    df.sortWithinPartitions("period_order").write.mode("errorifexists").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a small aggregated dataset as plain Parquet."""
    df.write.mode("errorifexists").parquet(path)


def append_publication(spark: SparkSession, target: str, run_id: str,
                       entries: Sequence[tuple[str, str, int]]) -> None:
    """Publish a run: append one log row per dataset (name, path, row count)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, name, path, int(count), now) for name, path, count in entries]
    log = spark.createDataFrame(rows, PUBLICATION_SCHEMA).coalesce(1)
    log.write.mode("append").parquet(f"{target.rstrip('/')}/_publications")


def latest_publication(spark: SparkSession, target: str) -> DataFrame:
    """Log rows of the newest published run (empty when nothing was published)."""
    log = spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{target.rstrip('/')}/_publications")
    newest = log.agg(F.max("run_id").alias("run_id"))
    return log.join(newest, "run_id", "left_semi")


def published_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """Dataset name -> path of the newest publication (one small row per dataset)."""
    return {r["dataset"]: r["path"]
            for r in latest_publication(spark, target).select("dataset", "path").collect()}


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read one published dataset of the newest run."""
    return spark.read.parquet(published_paths(spark, target)[name])


def register_views(spark: SparkSession, target: str) -> list[str]:
    """Register every dataset of the newest publication as a temp view of the same name, for
    parameterized SQL such as ``spark.sql("... where period_label = :p", args={"p": ...})``."""
    names = []
    for name, path in published_paths(spark, target).items():
        spark.read.parquet(path).createOrReplaceTempView(name)
        names.append(name)
    return sorted(names)


def query_views(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run parameterized SQL over the registered datasets."""
    return spark.sql(sql, args=params or None)
