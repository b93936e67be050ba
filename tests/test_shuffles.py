"""What large tables cost: rows are shuffled and written no more than a result needs."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from rosterflow.plans import  points, rebuild
from rosterflow.plans.model import RosterModel
from rosterflow.sources import sinks
from rosterflow.sources.upkeep import KeptTables


def test_cleaned_rows_are_written_in_the_order_of_their_files(spark, data_root, scratch):
    model = RosterModel.from_path(spark, os.path.join(data_root, "sf0.001"), fact_dir=scratch)
    assert model.get("cleaned_rows").count() == model.inputs.raw.count()
    assert not any("period_order=" in file for file in model.get("cleaned_rows").inputFiles())


def test_a_check_of_keys_writes_no_points(spark, data_root, scratch):
    model = RosterModel.from_path(spark, os.path.join(data_root, "sf0.001"), fact_dir=scratch)
    model.get("check_unique").collect()
    assert glob.glob(f"{scratch}/*/region_weekly") and not glob.glob(f"{scratch}/*/points_weekly")


def test_a_rebuild_writes_cleaned_rows_without_shuffling_them(spark, data_root, scratch):
    model = RosterModel.from_path(spark, os.path.join(data_root, "sf0.001"))
    rebuild.build_datasets(model, scratch, ["valid_sources", "normalize_roster"])
    assert not any("period_order=" in file for file in model.get("normalize_roster").inputFiles())


def test_kept_rows_are_read_in_small_tasks(spark, scratch):
    tables, own = KeptTables(spark, scratch), {key: spark.conf.get(key, None) for key in sinks.SMALL_TASKS}
    rows = spark.range(4_000_000, numPartitions=1).withColumn("input", F.lit("a"))
    kept = tables.table("rows", lambda: rows, "input", {"a": "1"}, None)
    tasks = tables.table("tasks", lambda: kept.groupBy(F.spark_partition_id().alias("task"), "input").count(), "input", {"a": "1"})
    assert tasks.agg(F.sum("count"), F.max("count") < 3_000_000).first()[:] == (4_000_000, True)
    assert own == {key: spark.conf.get(key, None) for key in sinks.SMALL_TASKS}


def test_rows_of_a_roster_are_not_shuffled_by_file(spark, data_root):
    given = RosterModel.from_path(spark, os.path.join(data_root, "sf0.001"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # as if there were very many files
        assert "Exchange hashpartitioning" not in given.get("normalize_roster")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_gate_writes_points_without_texts_and_lists(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    gate = RosterModel.from_path(spark, folder, fact_dir=scratch).get("model_validation").collect()
    assert glob.glob(f"{scratch}/*/point_values") and not glob.glob(f"{scratch}/*/points_weekly")
    assert gate == RosterModel.from_path(spark, folder).get("model_validation").collect()
