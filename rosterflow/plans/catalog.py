"""Wiring of every dataset of the roster model to its builder and its inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterflow.plans import (
    admission,
    audits,
    company,
    dimensions,
    history,
    loyalty,
    movements,
    people,
    points,
    quality,
    registry,
    reports,
    services,
    validation,
    workload,
)
from rosterflow.plans.model import RosterModel, dataset
from rosterflow.sources.upkeep import file_version


def _weeks(m: RosterModel, name: str):
    """A dataset without its group of rows that lack a period."""
    return m.get(name).filter(F.col("period_order").isNotNull())


def _week(m: RosterModel, name: str, week: int):
    """One week of a dataset."""
    return m.get(name).filter(F.col("period_order") == week)


@dataset("valid_sources")
def _valid_sources(m: RosterModel):
    return admission.valid_sources(m.inputs.manifest, m.config)


@dataset("cleaned_rows")
def _cleaned_rows(m: RosterModel):
    """Rows of all files, admitted or not, so that a changed manifest leaves them as they are."""
    return admission.cleaned_rows(m.inputs.raw.withColumn("input", file_version() if m.kept else F.lit("")), m.config, ("input",))


@dataset("normalize_roster")
def _normalize_roster(m: RosterModel):
    return admission.normalize_roster(m.get("cleaned_rows"), m.get("valid_sources"))


@dataset("dated_roster")
def _dated_roster(m: RosterModel):
    return admission.dated_roster(m.get("normalize_roster"))


@dataset("period_calendar")
def _period_calendar(m: RosterModel):
    return admission.period_calendar(m.get("valid_sources"))


@dataset("points_weekly")
def _points_weekly(m: RosterModel):
    return points.points_weekly(m.get("dated_roster"))


@dataset("point_values")
def _point_values(m: RosterModel):
    return points.point_values(points.points_weekly(m.get("dated_roster")))


@dataset("point_modality_weekly")
def _point_modality_weekly(m: RosterModel):
    return points.point_modality_weekly(m.get("dated_roster"))


@dataset("assignments_weekly")
def _assignments_weekly(m: RosterModel):
    return points.assignments_weekly(m.get("dated_roster"))


@dataset("service_points")
def _service_points(m: RosterModel):
    return points.service_points(m.get("point_modality_weekly"), m.config)


@dataset("company_weekly")
def _company_weekly(m: RosterModel):
    return company.company_weekly(_weeks(m, "points_weekly"), _weeks(m, "dated_roster"))


@dataset("company_trend")
def _company_trend(m: RosterModel):
    return company.company_trend(m.get("company_weekly"))


@dataset("company_monthly")
def _company_monthly(m: RosterModel):
    return company.company_monthly(m.get("company_weekly"), m.get("period_calendar"), m.config)


@dataset("company_monthly_trend")
def _company_monthly_trend(m: RosterModel):
    return company.company_monthly_trend(m.get("company_monthly"))


@dataset("chain_totals")
def _chain_totals(m: RosterModel):
    return dimensions.chain_totals(_weeks(m, "points_weekly"), _weeks(m, "dated_roster"))


@dataset("client_totals")
def _client_totals(m: RosterModel):
    return dimensions.client_totals(_weeks(m, "points_weekly"), _weeks(m, "dated_roster"))


@dataset("chain_weekly")
def _chain_weekly(m: RosterModel):
    return dimensions.chain_weekly(m.get("chain_totals"))


@dataset("client_weekly")
def _client_weekly(m: RosterModel):
    return dimensions.client_weekly(m.get("client_totals"))


@dataset("chain_client_weekly")
def _chain_client_weekly(m: RosterModel):
    return dimensions.chain_client_weekly(_weeks(m, "points_weekly"))


@dataset("region_weekly")
def _region_weekly(m: RosterModel):
    return dimensions.region_weekly(_weeks(m, "points_weekly"))


@dataset("region_modality_weekly")
def _region_modality_weekly(m: RosterModel):
    return dimensions.region_modality_weekly(_weeks(m, "point_modality_weekly"),
                                             _weeks(m, "dated_roster"))


@dataset("region_capacity")
def _region_capacity(m: RosterModel):
    return dimensions.region_capacity(m.get("region_weekly"), m.get("region_modality_weekly"),
                                      _weeks(m, "dated_roster"), m.config)


@dataset("chain_monthly")
def _chain_monthly(m: RosterModel):
    return dimensions.chain_monthly(m.get("chain_weekly"), m.get("period_calendar"), m.config)


@dataset("region_monthly")
def _region_monthly(m: RosterModel):
    return dimensions.region_monthly(m.get("region_capacity"), m.get("period_calendar"),
                                     m.config)


@dataset("person_weekly")
def _person_weekly(m: RosterModel):
    return people.person_weekly(_weeks(m, "assignments_weekly"))


@dataset("modality_weekly")
def _modality_weekly(m: RosterModel):
    return people.modality_weekly(_weeks(m, "point_modality_weekly"), _weeks(m, "dated_roster"))


@dataset("modality_trend")
def _modality_trend(m: RosterModel):
    return people.modality_trend(m.get("modality_weekly"))


@dataset("modality_monthly")
def _modality_monthly(m: RosterModel):
    return people.modality_monthly(m.get("modality_weekly"), m.get("period_calendar"), m.config)


@dataset("capacity_monthly")
def _capacity_monthly(m: RosterModel):
    return people.capacity_monthly(m.get("company_monthly"), m.get("modality_monthly"))


@dataset("point_movements")
def _point_movements(m: RosterModel):
    return movements.point_movements(_weeks(m, "points_weekly"), m.get("period_calendar"), m.config)


@dataset("volume_components")
def _volume_components(m: RosterModel):
    return movements.volume_components(_weeks(m, "points_weekly"), m.get("period_calendar"))


@dataset("growth_components")
def _growth_components(m: RosterModel):
    return movements.growth_components(m.get("point_movements"))


@dataset("growth_bridge")
def _growth_bridge(m: RosterModel):
    return movements.growth_bridge(m.get("company_trend"), m.get("growth_components"), m.config)


@dataset("person_movements")
def _person_movements(m: RosterModel):
    return movements.person_movements(m.get("person_weekly"), m.get("period_calendar"),
                                      m.config)


@dataset("assignment_movements")
def _assignment_movements(m: RosterModel):
    return movements.assignment_movements(_weeks(m, "assignments_weekly"), m.get("period_calendar"),
                                          m.config)


@dataset("store_states")
def _store_states(m: RosterModel):
    return registry.store_states(m.get("dated_roster"))


@dataset("store_registry")
def _store_registry(m: RosterModel):
    return registry.store_registry(m.get("dated_roster"), m.get("points_weekly"))


@dataset("store_changes")
def _store_changes(m: RosterModel):
    return registry.store_changes(_weeks(m, "store_registry"))


@dataset("store_state_summary")
def _store_state_summary(m: RosterModel):
    return registry.store_state_summary(_weeks(m, "store_registry"))


@dataset("service_weekly")
def _service_weekly(m: RosterModel):
    return services.service_weekly(_weeks(m, "service_points"), _weeks(m, "dated_roster"), m.config)


@dataset("service_region_capacity")
def _service_region_capacity(m: RosterModel):
    return services.service_region_capacity(_weeks(m, "service_points"),
                                            m.get("region_modality_weekly"),
                                            _weeks(m, "dated_roster"))


@dataset("service_monthly")
def _service_monthly(m: RosterModel):
    return services.service_monthly(m.get("service_weekly"), m.get("period_calendar"), m.config)


@dataset("service_mix_monthly")
def _service_mix_monthly(m: RosterModel):
    return services.service_mix_monthly(m.get("service_monthly"), m.get("modality_monthly"))


@dataset("executive_snapshot")
def _executive_snapshot(m: RosterModel):
    return services.executive_snapshot(*(_week(m, name, m.latest_week) for name in (
        "company_weekly", "chain_totals", "modality_weekly", "region_weekly")))


@dataset("service_snapshot")
def _service_snapshot(m: RosterModel):
    return services.service_snapshot(m.get("executive_snapshot"), _week(m, "service_weekly", m.latest_week))


# -- tenure, retention and turnover ----------------------------------------------------------

@dataset("client_tenure")
def _client_tenure(m: RosterModel):
    return loyalty.client_tenure(_weeks(m, "points_weekly"), m.get("period_calendar"))


@dataset("store_retention")
def _store_retention(m: RosterModel):
    return loyalty.store_retention(_weeks(m, "points_weekly"), m.get("period_calendar"))


@dataset("modality_migration")
def _modality_migration(m: RosterModel):
    return loyalty.modality_migration(m.get("point_movements"))


@dataset("assignment_turnover")
def _assignment_turnover(m: RosterModel):
    return loyalty.assignment_turnover(_weeks(m, "assignments_weekly"), m.get("period_calendar"))


@dataset("point_history")
def _point_history(m: RosterModel):
    return history.point_history(_weeks(m, "points_weekly"), m.get("period_calendar"))


@dataset("route_workload")
def _route_workload(m: RosterModel):
    rows = admission.normalize_roster(m.get("cleaned_rows"), m.get("valid_sources"), "visit_days")
    return workload.route_workload(admission.dated_roster(rows), _weeks(m, "points_weekly"), m.config)


# -- quality --------------------------------------------------------------------------------

@dataset("file_checks")
def _file_checks(m: RosterModel):
    return quality.file_checks(admission.dated_roster(m.get("cleaned_rows")), "input")


@dataset("admitted_checks")
def _admitted_checks(m: RosterModel):
    return m.get("file_checks").join(m.get("valid_sources").select("source_path"), "source_path")


@dataset("roster_check_counts")
def _roster_check_counts(m: RosterModel):
    return quality.roster_check_counts(m.get("admitted_checks"))


@dataset("point_check_counts")
def _point_check_counts(m: RosterModel):
    return quality.point_check_counts(_weeks(m, "points_weekly"))


@dataset("qa_load_issues")
def _qa_load_issues(m: RosterModel):
    return quality.qa_load_issues(m.inputs.issues, m.get("valid_sources"), m.config)


@dataset("qa_source_files")
def _qa_source_files(m: RosterModel):
    return quality.qa_source_files(m.get("period_calendar"))


@dataset("qa_raw_rows")
def _qa_raw_rows(m: RosterModel):
    return quality.qa_raw_rows(m.get("roster_check_counts"))


@dataset("qa_missing_keys")
def _qa_missing_keys(m: RosterModel):
    return quality.qa_missing_keys(m.get("roster_check_counts"))


@dataset("qa_bad_frequency")
def _qa_bad_frequency(m: RosterModel):
    return quality.qa_bad_frequency(m.get("roster_check_counts"))


@dataset("qa_duplicate_rows")
def _qa_duplicate_rows(m: RosterModel):
    return quality.qa_duplicate_rows(m.get("admitted_checks"))


@dataset("qa_repeated_points")
def _qa_repeated_points(m: RosterModel):
    return quality.qa_repeated_points(m.get("point_check_counts"))


@dataset("qa_conflicting_frequency")
def _qa_conflicting_frequency(m: RosterModel):
    return quality.qa_conflicting_frequency(m.get("point_check_counts"))


@dataset("qa_unclassified")
def _qa_unclassified(m: RosterModel):
    return quality.qa_unclassified(m.get("roster_check_counts"))


@dataset("qa_bridge_mismatch")
def _qa_bridge_mismatch(m: RosterModel):
    return quality.qa_bridge_mismatch(m.get("growth_bridge"))


@dataset("quality_report")
def _quality_report(m: RosterModel):
    return quality.quality_report(
        m.get("qa_load_issues"), m.get("qa_source_files"),
        quality.counted_checks(m.get("roster_check_counts"), quality.ROSTER_CHECKS),
        m.get("qa_duplicate_rows"),
        quality.counted_checks(m.get("point_check_counts"), quality.POINT_CHECKS),
        m.get("qa_bridge_mismatch"))


@dataset("file_audit")
def _file_audit(m: RosterModel):
    return audits.file_audit(m.inputs.manifest, m.inputs.raw, m.inputs.issues, m.config)


@dataset("model_metadata")
def _model_metadata(m: RosterModel):
    return quality.model_metadata(m.inputs.manifest, m.get("valid_sources"),
                                  m.get("period_calendar"), m.get("quality_report"))


# -- reconciliation -------------------------------------------------------------------------

@dataset("check_unique")
def _check_unique(m: RosterModel):
    # Only the keys of the points are needed, so that the other columns are neither shuffled nor written.
    return validation.unique_keys(_weeks(m.with_passing_points(), "points_weekly"), m.get("region_weekly"))


@dataset("check_totals")
def _check_totals(m: RosterModel):
    return validation.totals(m.get("region_weekly"), m.get("company_weekly"),
                             m.get("service_region_capacity"), m.get("service_weekly"),
                             m.config)


@dataset("check_shares")
def _check_shares(m: RosterModel):
    return validation.shares(m.get("region_weekly"), m.get("modality_monthly"), m.config)


@dataset("check_service_bound")
def _check_service_bound(m: RosterModel):
    return validation.service_bound(m.get("service_weekly"), m.get("modality_weekly"), m.config)


@dataset("check_composition")
def _check_composition(m: RosterModel):
    return validation.composition(m.get("service_mix_monthly"), m.config)


@dataset("model_validation")
def _model_validation(m: RosterModel):
    m = m.with_point_values()
    return validation.model_validation(
        m.get("quality_report"), m.get("growth_bridge"), m.get("period_calendar"),
        _weeks(m, "points_weekly"), m.get("region_weekly"), m.get("company_weekly"),
        m.get("modality_monthly"), m.get("capacity_monthly"), m.config)


# -- reports of one period, the latest unless the model names one -------------------------------------------------------

@dataset("report_periods")
def _report_periods(m: RosterModel):
    return reports.report_periods(m.get("period_calendar"))


@dataset("report_chains")
def _report_chains(m: RosterModel):
    return reports.report_chains(m.get("chain_weekly"), m.shown_week)


@dataset("report_clients")
def _report_clients(m: RosterModel):
    return reports.report_clients(m.get("client_weekly"), m.shown_week)


@dataset("report_modalities")
def _report_modalities(m: RosterModel):
    return reports.report_modalities(m.get("modality_weekly"), m.shown_week)


@dataset("report_service_mix")
def _report_service_mix(m: RosterModel):
    return reports.report_service_mix(m.get("modality_weekly"), m.shown_week)


@dataset("report_quality")
def _report_quality(m: RosterModel):
    return reports.report_quality(m.get("quality_report"), m.shown_week)


@dataset("report_snapshot")
def _report_snapshot(m: RosterModel):
    return reports.for_week(m.get("service_snapshot"), m.shown_week)


@dataset("report_metadata")
def _report_metadata(m: RosterModel):
    return reports.report_metadata(m.get("model_metadata"))


@dataset("report_services")
def _report_services(m: RosterModel):
    return reports.report_services(m.get("service_weekly"), m.shown_week)


@dataset("report_regions")
def _report_regions(m: RosterModel):
    return reports.report_regions(m.get("region_weekly"), m.shown_week)


@dataset("report_service_regions")
def _report_service_regions(m: RosterModel):
    return reports.report_service_regions(m.get("service_region_capacity"), m.shown_week)


@dataset("report_region_capacity")
def _report_region_capacity(m: RosterModel):
    return reports.report_region_capacity(m.get("region_capacity"), m.shown_week)


@dataset("report_monthly_capacity")
def _report_monthly_capacity(m: RosterModel):
    return reports.report_monthly(m.get("capacity_monthly"))


@dataset("report_monthly_services")
def _report_monthly_services(m: RosterModel):
    return reports.report_monthly(m.get("service_monthly"), F.col("close_load").desc(),
                                  "service")


@dataset("report_monthly_mix")
def _report_monthly_mix(m: RosterModel):
    return reports.report_monthly(m.get("service_mix_monthly"))


@dataset("report_monthly_modalities")
def _report_monthly_modalities(m: RosterModel):
    return reports.report_monthly(m.get("modality_monthly"), "modality")


@dataset("report_monthly_chains")
def _report_monthly_chains(m: RosterModel):
    return reports.report_monthly(m.get("chain_monthly"), "close_rank", "chain")


@dataset("report_monthly_regions")
def _report_monthly_regions(m: RosterModel):
    return reports.report_monthly(m.get("region_monthly"), "close_rank", "region")


@dataset("top_k")
def _top_k(m: RosterModel):
    return reports.top_k(m.get("client_weekly"), m.shown_week, "client", k=m.config.top_k)


@dataset("top_n_with_others")
def _top_n_with_others(m: RosterModel):
    return reports.top_n_with_others(m.get("region_weekly"), m.shown_week, n=m.config.top_regions)


@dataset("route_pressure")
def _route_pressure(m: RosterModel):
    return reports.route_pressure(m.get("service_region_capacity"), m.shown_week, min_routes=m.config.min_routes)


@dataset("first_to_last_change")
def _first_to_last_change(m: RosterModel):
    return reports.first_to_last_change(m.get("capacity_monthly"), m.get("service_mix_monthly"))


@dataset("operational_facts")
def _operational_facts(m: RosterModel):
    return reports.operational_facts(
        *(_week(m, name, m.latest_week) for name in ("chain_totals", "region_weekly", "service_weekly", "modality_weekly")),
        m.get("executive_snapshot"),
        reports.route_pressure(m.get("service_region_capacity"), m.latest_week, min_routes=m.config.min_routes),
        m.get("first_to_last_change"))
