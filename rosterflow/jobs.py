"""Entry points: one function per dataset or job, each taking a Spark session and the folder
that holds the three inputs (``file_manifest``, ``snapshot_rows``, ``load_issues``).

Every function returns a DataFrame for the caller to collect, show or write. The first one that
needs the cleaned rows of some input files writes them to the shared folder named by
``spark.checkpoint.dir``; the others read that table. Reports default to the latest period.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans import audits, correction, export, history, pack, rebuild, refresh, reports, validation
from rosterflow.plans.model import RosterModel
from rosterflow.sources import sinks
from rosterflow.sources.readers import ROSTERS, read_inputs, read_table
from rosterflow.streaming import points_stream


def _model(spark: SparkSession, location: str, period: str | None = None, roster: str = "given") -> RosterModel:
    return RosterModel.from_path(spark, location, fact_dir=_work_folder(spark, "facts", location), period=period,
                                 roster=roster)


def _dataset(name: str):
    def run(spark: SparkSession, location: str) -> DataFrame:
        return _model(spark, location).get(name)
    run.__name__ = name
    run.__doc__ = f"The ``{name}`` dataset over the inputs under ``location``."
    return run


def _report(name: str):
    def run(spark: SparkSession, location: str, period: str | None = None) -> DataFrame:
        return _model(spark, location, period).get(name)
    run.__name__ = name
    run.__doc__ = f"The ``{name}`` of the week labelled ``period``, the latest by default."
    return run


def _work_folder(spark: SparkSession, kind: str, location: str) -> str:
    """A folder for ``kind`` under the shared work dir, distinct per input location."""
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{sinks.shared_work_dir(spark)}/rosterflow/{kind}/{tag}"


# Admission, consolidation and company KPIs.
valid_sources = _dataset("valid_sources")
normalize_roster = _dataset("normalize_roster")
period_calendar = _dataset("period_calendar")
points_weekly = _dataset("points_weekly")
company_weekly = _dataset("company_weekly")
company_trend = _dataset("company_trend")
company_monthly = _dataset("company_monthly")
company_monthly_trend = _dataset("company_monthly_trend")

# Chains, clients, regions.
chain_weekly = _dataset("chain_weekly")
client_weekly = _dataset("client_weekly")
chain_client_weekly = _dataset("chain_client_weekly")
region_weekly = _dataset("region_weekly")
region_modality_weekly = _dataset("region_modality_weekly")
region_capacity = _dataset("region_capacity")
chain_monthly = _dataset("chain_monthly")
region_monthly = _dataset("region_monthly")

# People and modalities.
point_modality_weekly = _dataset("point_modality_weekly")
assignments_weekly = _dataset("assignments_weekly")
person_weekly = _dataset("person_weekly")
modality_weekly = _dataset("modality_weekly")
modality_trend = _dataset("modality_trend")
modality_monthly = _dataset("modality_monthly")
capacity_monthly = _dataset("capacity_monthly")

# Snapshot diffs and growth.
point_movements = _dataset("point_movements")
growth_components = _dataset("growth_components")
growth_bridge = _dataset("growth_bridge")
person_movements = _dataset("person_movements")
assignment_movements = _dataset("assignment_movements")

# Store registry.
store_states = _dataset("store_states")
store_registry = _dataset("store_registry")
store_changes = _dataset("store_changes")
store_state_summary = _dataset("store_state_summary")

# Services and executive snapshots.
service_points = _dataset("service_points")
service_weekly = _dataset("service_weekly")
service_region_capacity = _dataset("service_region_capacity")
service_monthly = _dataset("service_monthly")
service_mix_monthly = _dataset("service_mix_monthly")
executive_snapshot = _dataset("executive_snapshot")
service_snapshot = _dataset("service_snapshot")

# Data quality.
qa_load_issues = _dataset("qa_load_issues")
qa_source_files = _dataset("qa_source_files")
qa_raw_rows = _dataset("qa_raw_rows")
qa_missing_keys = _dataset("qa_missing_keys")
qa_bad_frequency = _dataset("qa_bad_frequency")
qa_duplicate_rows = _dataset("qa_duplicate_rows")
qa_repeated_points = _dataset("qa_repeated_points")
qa_conflicting_frequency = _dataset("qa_conflicting_frequency")
qa_unclassified = _dataset("qa_unclassified")
qa_bridge_mismatch = _dataset("qa_bridge_mismatch")
quality_report = _dataset("quality_report")
model_metadata = _dataset("model_metadata")

# Reconciliation checks and the gate.
check_unique = _dataset("check_unique")
check_totals = _dataset("check_totals")
check_shares = _dataset("check_shares")
check_service_bound = _dataset("check_service_bound")
check_composition = _dataset("check_composition")


def model_validation(spark: SparkSession, location: str, require_valid: bool = False) -> DataFrame:
    """The quality gate's seven counters and ``passed`` for the given roster and the clean one. With
    ``require_valid``, reading the result fails if a roster fails the gate."""
    gates = [_model(spark, location, roster=roster).get("model_validation")
             .select(F.lit(roster).alias("roster"), "*") for roster in ROSTERS]
    rows = reduce(DataFrame.unionByName, gates)
    return validation.enforce(rows) if require_valid else rows


# Tenure, retention and turnover.
client_tenure = _dataset("client_tenure")
store_retention = _dataset("store_retention")
modality_migration = _dataset("modality_migration")
assignment_turnover = _dataset("assignment_turnover")

# Routes.
route_workload = _dataset("route_workload")


def _kept_copy(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new folder below ``folder`` and read back."""
    path = f"{folder}/{sinks.new_run_id()}"
    sinks.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def point_history(spark: SparkSession, location: str, client: str | None = None, target: str | None = None) -> DataFrame:
    """Versions of every point, or of one client's, written to a table (a new folder under ``target``) and
    read back. ``plans.history.points_of_week`` restores a week from it."""
    m = _model(spark, location)
    points = m.get("points_weekly").filter("period_order IS NOT NULL")
    if client is not None:
        points = points.filter(F.col("client") == client)
    versions = history.point_history(points, m.get("period_calendar"))
    return _kept_copy(versions.select("chain", "store_code", "client", "valid_from", "valid_to", "weeks", *history.VALUES,
                                      "is_current"), target or _work_folder(spark, "point_history", location))


def roster_correction(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Points and volume per week and client before and after the correction. The points that it added,
    removed or changed are written to a table of their own, a new folder under ``target``."""
    given, clean = (_model(spark, location, roster=roster) for roster in ("given", "clean"))
    changes = correction.point_changes(given.get("points_weekly"), clean.get("points_weekly"), clean.get("period_calendar"))
    _kept_copy(changes.filter(F.col("change") != correction.SAME), target or _work_folder(spark, "correction", location))
    return correction.roster_correction(changes)


# Audits of the delivered files.
file_audit = _dataset("file_audit")


def name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Chains, clients, regions, routes and people that occur in several spellings."""
    return audits.name_variants(_model(spark, location).get("normalize_roster"))


def row_defects(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Quarantine list of the rows behind ERROR checks, written to a table of its own (a new folder
    under ``target``) and read back."""
    m = RosterModel.from_path(spark, location)
    defects = audits.row_defects(m.inputs.raw, m.get("valid_sources"))
    return _kept_copy(defects, target or _work_folder(spark, "row_defects", location))


# Reports of the latest period.
report_periods = _dataset("report_periods")
report_chains = _report("report_chains")
report_clients = _report("report_clients")
report_metadata = _dataset("report_metadata")
report_services = _report("report_services")
report_regions = _report("report_regions")
report_service_regions = _report("report_service_regions")
report_region_capacity = _report("report_region_capacity")
report_monthly_capacity = _dataset("report_monthly_capacity")
report_monthly_services = _dataset("report_monthly_services")
report_monthly_mix = _dataset("report_monthly_mix")
report_monthly_modalities = _dataset("report_monthly_modalities")
report_monthly_chains = _dataset("report_monthly_chains")
report_monthly_regions = _dataset("report_monthly_regions")
report_modalities = _report("report_modalities")
report_service_mix = _report("report_service_mix")
report_quality = _report("report_quality")
report_snapshot = _report("report_snapshot")
first_to_last_change = _dataset("first_to_last_change")
operational_facts = _dataset("operational_facts")


def top_n_with_others(spark: SparkSession, location: str, period: str | None = None, n: int = 8) -> DataFrame:
    """The ``n`` largest regions of a week (the latest by default) and one row for the rest."""
    m = _model(spark, location, period)
    return reports.top_n_with_others(m.get("region_weekly"), m.shown_week, n)


def route_pressure(spark: SparkSession, location: str, period: str | None = None, min_routes: int = 2) -> DataFrame:
    """Regions of a week (the latest by default) by load per route, of those with ``min_routes`` routes or more."""
    m = _model(spark, location, period)
    return reports.route_pressure(m.get("service_region_capacity"), m.shown_week, min_routes)


def top_k(spark: SparkSession, location: str, dimension: str = "client",
          period: str | None = None, k: int = 20) -> DataFrame:
    """Leading chains or clients (``dimension``) of a period by rank."""
    m = _model(spark, location, period)
    return reports.top_k(m.get(f"{dimension}_totals"), m.shown_week, dimension, k)


def check_expected(spark: SparkSession, location: str,
                   expected: DataFrame | None = None) -> DataFrame:
    """Compare ``company_monthly`` field by field with expected rows: floats within 1e-4,
    other values exactly. By default the expected rows are the company_weekly values of each
    month's closing week, so every mismatch is a month close that disagrees with its week."""
    from rosterflow.operators.checks import check_expected as compare
    m = _model(spark, location)
    closes = ["volume", "stores", "points", "clients", "people", "routes"]
    actual = m.get("company_monthly").select(
        "period_year", "period_month", "closing_period_label",
        *[F.col(f"close_{c}").alias(c) for c in closes])
    if expected is None:
        expected = m.get("company_weekly").join(
            m.get("company_monthly").select(F.col("closing_period_order").alias("period_order")),
            "period_order", "left_semi",
        ).select("period_year", "period_month",
                 F.col("period_label").alias("closing_period_label"), *closes)
    return compare(actual, expected, ["period_year", "period_month"])


def model_rebuild(spark: SparkSession, location: str, target: str | None = None,
                  roster: str | None = None) -> DataFrame:
    """Rebuild, validate and publish the clean roster and then the given one at one target. A roster
    that fails the gate is not published; if ``roster`` names it alone, its failure is an error."""
    target = target or _work_folder(spark, "model", location)
    if roster:
        return rebuild.model_rebuild(RosterModel.from_path(spark, location, roster=roster), target)
    models = {name: RosterModel.from_path(spark, location, roster=name) for name in ("clean", "given")}
    return rebuild.rebuild_rosters(models, target)


def _published(spark: SparkSession, location: str, target: str | None) -> Callable[[str], DataFrame] | None:
    """A reader of the datasets published at ``target``; without one, of the clean roster, published first.
    None if that fails the gate."""
    if target is None:
        target = f"{_work_folder(spark, 'page', location)}/{sinks.new_run_id()}"
        _, gate = rebuild.rebuild_and_validate(RosterModel.from_path(spark, location, roster="clean"), target)
        if not gate["passed"]:
            return None
    paths = sinks.published_paths(spark, target)
    return lambda name: spark.read.parquet(paths[name])


def period_report(spark: SparkSession, location: str, period: str | None = None,
                  target: str | None = None) -> DataFrame:
    """The management page of one week, the latest by default, answered from the published model.

    The clean roster is rebuilt and published first, unless ``target`` names a published model. There
    are no rows for an unknown week or if nothing could be published."""
    read = _published(spark, location, target)
    if read is None:
        return reports.period_report(RosterModel.from_path(spark, location, roster="clean").get, period).limit(0)
    return reports.period_report(read, period)


def report_pack(spark: SparkSession, location: str, period: str | None = None, target: str | None = None,
                folder: str | None = None) -> DataFrame:
    """Every table of the management page of one week as a file below ``folder``: rows and load per report.

    Published and read as in ``period_report``. There are no rows and no files if nothing could be published."""
    read = _published(spark, location, target)
    if read is None:
        return spark.createDataFrame([], pack.RESULT)
    folder = folder or _work_folder(spark, "pack", location)
    return pack.report_pack(spark, read, period, f"{folder}/{sinks.new_run_id()}")


def model_refresh(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Weekly volumes brought up to date with the files that have arrived, and which weeks late files
    restated. The first half of the files by load time is taken in one run, the rest in another.

    Name a ``target`` to keep the model between calls: each then takes only files that are new since."""
    target = target or f"{_work_folder(spark, 'refresh', location)}/{sinks.new_run_id()}"
    inputs = read_inputs(spark, location)
    half = inputs.manifest.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    if half is not None:
        refresh.refresh(inputs.raw, inputs.manifest, target, until=half)
    refresh.refresh(inputs.raw, inputs.manifest, target)
    return refresh.refreshed_weeks(spark, target)


def detail_csv_export(spark: SparkSession, location: str, dataset: str = "point_movements",
                      period: str | None = None, target: str | None = None) -> DataFrame:
    """Export one period (latest by default) of a detail dataset as ';'-separated CSV."""
    target = target or _work_folder(spark, "exports", location)
    result, _ = export.detail_csv_export(_model(spark, location), dataset, period, target)
    return result


def snapshot_stream_points(spark: SparkSession, location: str,
                           sink: str | None = None) -> DataFrame:
    """Consolidate the snapshot rows as a stream into weekly points and return the current state.

    Name a ``sink`` to keep the state between calls: each then resumes from the checkpoint there,
    without counting any row twice."""
    root = sink or f"{_work_folder(spark, 'stream_points', location)}/{sinks.new_run_id()}"
    manifest = read_table(spark, location, "file_manifest")
    points_stream.run_points_stream(spark, f"{location.rstrip('/')}/snapshot_rows*.parquet",
                                    f"{root}/sink", f"{root}/checkpoint")
    return points_stream.read_stream_points(spark, f"{root}/sink", manifest)
