"""Weekly volumes kept up to date as files arrive, with the weeks that late files restated.

Each run takes the files that no earlier run took, in order of their load time. It writes, below a
folder of its own, the points of these files (by week), a new summary of each week they touch, and the
list of the files. One row in the commit log then makes all of it count; a run that stops before leaves
nothing behind that a reader or a later run sees. Weeks without new points are not written again."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.config import ModelConfig
from rosterflow.functions.columns import POINT
from rosterflow.plans.admission import cleaned_rows, dated_roster, normalize_roster, valid_sources
from rosterflow.sources import sinks

POINTS = f"period_order int, {', '.join(f'{c} string' for c in POINT)}, arrived_at timestamp_ntz, frequency double"
WEEKS = ("period_label string, period_order int, volume double, stores bigint, points bigint, "
         "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, first_volume double, first_points bigint, "
         "restated boolean")
FILES = "source_path string"


def _committed(spark: SparkSession, target: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    try:
        log = spark.read.schema("run string").parquet(f"{target}/commits").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [f"{target}/runs/{r.run}" for r in sorted(log)]


def _read(spark: SparkSession, runs: list[str], part: str, schema: str) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{run}/{part}" for run in runs])


def summarize(points: DataFrame) -> DataFrame:
    """Week totals from points by arrival time, and the totals that the week's first files gave alone.
    Files without a load time arrive last, together."""
    arrival = F.coalesce("arrived_at", F.lit("9999-12-31").cast("timestamp_ntz"))
    week = Window.partitionBy("period_order")
    # The first arrival is found on one row per week and arrival, not over the points.
    arrivals = (points.groupBy("period_order", arrival.alias("arrival")).agg(F.max("arrived_at").alias("arrived_at"))
                .select("period_order", "arrival", "arrived_at",
                        (F.col("arrival") == F.min("arrival").over(week)).alias("is_first")))
    spans = arrivals.groupBy("period_order").agg(
        F.min("arrived_at").alias("first_loaded_at"), F.max("arrived_at").alias("last_loaded_at"))
    merged = (points.withColumn("arrival", arrival).drop("arrived_at")
              .join(arrivals.drop("arrived_at"), ["period_order", "arrival"])
              .groupBy("period_order", *POINT).agg(
                  F.max("frequency").alias("frequency"),
                  F.max(F.when(F.col("is_first"), F.col("frequency"))).alias("first_frequency")))
    totals = merged.groupBy("period_order").agg(
        F.sum("frequency").alias("volume"), F.count_distinct("chain", "store_code").alias("stores"),
        F.count(F.lit(1)).alias("points"), F.sum("first_frequency").alias("first_volume"),
        F.count("first_frequency").alias("first_points"))
    order = F.col("period_order")
    label = F.format_string("%04d-%02d-S%d", F.floor(order / 1000), F.floor(order % 1000 / 10), order % 10)
    restated = ((F.abs(F.col("volume") - F.col("first_volume")) > 1e-9) | (F.col("points") != F.col("first_points")))
    return totals.join(spans, "period_order").select(
        label.alias("period_label"), "period_order", "volume", "stores", "points", "first_loaded_at",
        "last_loaded_at", "first_volume", "first_points", restated.alias("restated"))


def refresh(raw: DataFrame, manifest: DataFrame, target: str, until: dt.datetime | None = None,
            config: ModelConfig = ModelConfig()) -> bool:
    """Take the admitted files loaded up to ``until`` (all if None) that no earlier run took, and bring
    the weeks they touch up to date. Returns whether there were any; if not, nothing is written."""
    spark = raw.sparkSession
    runs = _committed(spark, target)
    files = valid_sources(manifest, config).groupBy("source_path").agg(F.min("loaded_at").alias("arrived_at"))
    if until is not None:
        files = files.filter(F.col("arrived_at") <= F.lit(until.isoformat()).cast("timestamp_ntz"))
    new = files.join(_read(spark, runs, "files", FILES), "source_path", "left_anti")
    run = sinks.new_run_id()
    path = f"{target}/runs/{run}"
    if new.isEmpty():
        return False
    new.write.parquet(f"{path}/files")
    new = spark.read.schema(f"{FILES}, arrived_at timestamp_ntz").parquet(f"{path}/files")
    rows = dated_roster(normalize_roster(cleaned_rows(raw, config), new)).filter("period_order IS NOT NULL")
    fit = rows.join(new, "source_path").dropna(subset=[*POINT, "frequency"])
    (fit.groupBy("period_order", *POINT, "arrived_at").agg(F.max("frequency").alias("frequency"))
     .sortWithinPartitions("period_order").write.parquet(f"{path}/points"))
    touched = _read(spark, [path], "points", POINTS).select("period_order").distinct()
    known = _read(spark, [*runs, path], "points", POINTS).join(touched, "period_order", "left_semi")
    summarize(known).withColumn("run", F.lit(run)).write.parquet(f"{path}/weeks")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{target}/commits")
    return True


def refreshed_weeks(spark: SparkSession, target: str) -> DataFrame:
    """The newest summary of every week."""
    weeks = _read(spark, _committed(spark, target), "weeks", f"{WEEKS}, run string")
    summary = F.struct(*[c for c in weeks.columns if c != "run"])
    return weeks.groupBy("period_order").agg(F.max_by(summary, "run").alias("week")).select("week.*")
