"""Full, idempotent rebuild of the roster model: build every dataset from the three inputs,
write it, validate the written model, and only then publish it.

Each dataset is written once to a fresh run folder and read back, so every later dataset reads
the durable copy: lineage stays short, an executor lost late in the run recomputes from the
written table and not from the raw rows, and no fact is computed twice. Nothing already
published is touched until the gate passes; publishing is one append to the publication log.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from rosterflow.plans.model import RosterModel
from rosterflow.plans.validation import require_passed
from rosterflow.sources import sinks

# Point-level datasets are written sorted by period so that reads of one period prune by row-group
# statistics. The cleaned rows stay in the order of their files, which hold one week each: that spares
# shuffling all of them.
PERIOD_SORTED = {
    "points_weekly", "point_modality_weekly", "assignments_weekly", "service_points",
    "point_movements", "assignment_movements", "store_registry", "store_changes",
    "person_weekly", "person_movements", "chain_client_weekly", "client_weekly",
}

# Published datasets in build stages: every dataset reads only datasets of earlier stages, so
# the datasets of one stage are independent Spark jobs that may run at the same time.
STAGES = [
    ["valid_sources"],
    ["normalize_roster", "period_calendar"],
    ["points_weekly", "point_modality_weekly", "assignments_weekly", "store_states"],
    ["service_points", "company_weekly", "chain_weekly", "client_weekly", "chain_client_weekly",
     "region_weekly", "region_modality_weekly", "person_weekly", "modality_weekly",
     "point_movements", "assignment_movements", "store_registry"],
    ["company_trend", "company_monthly", "region_capacity", "chain_monthly", "modality_trend",
     "modality_monthly", "person_movements", "growth_components", "store_changes",
     "store_state_summary", "service_weekly", "service_region_capacity",
     "executive_snapshot"],
    ["company_monthly_trend", "capacity_monthly", "region_monthly", "growth_bridge",
     "service_monthly"],
    ["service_mix_monthly", "service_snapshot"],
    ["quality_report"],
    ["model_metadata"]]
PUBLISHED = [name for stage in STAGES for name in stage]

RESULT_SCHEMA = StructType([StructField("dataset", StringType(), False),
                            StructField("row_count", LongType(), False)])
ROSTERS_SCHEMA = StructType([StructField("roster", StringType(), False), *RESULT_SCHEMA.fields,
                             StructField("published", BooleanType(), False)])


def _write_one(model: RosterModel, name: str, run_root: str) -> tuple[str, str, int]:
    path = f"{run_root}/{name}"
    df = model.get(name)
    if name in PERIOD_SORTED:
        sinks.write_sorted_by_period(df, path)
    else:
        sinks.write_table(df, path)
    copy = model.spark.read.schema(df.schema).parquet(path).select(*df.columns)
    model.replace(name, copy)
    return name, path, copy.count()


def build_datasets(model: RosterModel, run_root: str, names: list[str] | None = None,
                   parallel_jobs: int = 8) -> list[tuple[str, str, int]]:
    """Write each dataset under ``run_root`` and swap the model's copy for the written one.

    Stages run in order; the datasets inside a stage are submitted as concurrent Spark jobs
    (up to ``parallel_jobs``), which keeps the cluster busy while small jobs wait on their
    driver-side planning. Returns (name, path, row count) per dataset."""
    wanted = set(names or PUBLISHED)
    written = []
    for stage in STAGES:
        todo = [n for n in stage if n in wanted]
        if not todo:
            continue
        if parallel_jobs <= 1 or len(todo) == 1:
            written.extend(_write_one(model, n, run_root) for n in todo)
            continue
        with ThreadPoolExecutor(max_workers=min(parallel_jobs, len(todo))) as pool:
            written.extend(pool.map(lambda n: _write_one(model, n, run_root), todo))
    return written


def rebuild_and_validate(model: RosterModel, target: str) -> tuple[list[tuple[str, str, int]], dict]:
    """Write every dataset to a new run folder under ``target`` and publish the run if it passes
    the gate. Returns (name, path, row count) per dataset and the gate's counters."""
    run_id = sinks.new_run_id()
    written = build_datasets(model, f"{target.rstrip('/')}/runs/{run_id}")
    gate = model.get("model_validation").first().asDict()
    if gate["passed"]:
        sinks.append_publication(model.spark, target, run_id, written)
        sinks.register_views(model.spark, target)
    return written, gate


def model_rebuild(model: RosterModel, target: str) -> DataFrame:
    """Rebuild, validate and publish the model under ``target``.

    Raises :class:`rosterflow.plans.validation.ValidationError` (and publishes nothing) when
    the gate fails. Returns one row per published dataset with its row count.
    """
    written, gate = rebuild_and_validate(model, target)
    require_passed(gate)
    return model.spark.createDataFrame([(n, c) for n, _, c in written], RESULT_SCHEMA)


def rebuild_rosters(models: dict[str, RosterModel], target: str) -> DataFrame:
    """Rebuild several rosters one after another at one ``target``.

    A roster that fails the gate leaves the publication of an earlier one in place. Returns one row
    per roster and dataset: its row count and whether the roster was published."""
    rows = []
    for roster, model in models.items():
        written, gate = rebuild_and_validate(model, target)
        rows += [(roster, name, count, gate["passed"]) for name, _, count in written]
    spark = next(iter(models.values())).spark
    return spark.createDataFrame(rows, ROSTERS_SCHEMA)
