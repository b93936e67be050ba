"""Report queries over the model's datasets: one period's view of a dataset, rankings, top-n
with an "others" row, route pressure and headline facts.

A report takes the ``period_order`` of its week, a plain filter that reaches the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow import config as C
from rosterflow.functions.columns import is_in, pct, period_number
from rosterflow.functions.joins import side_by_side


def _severity_order():
    return F.when(F.col("severity") == "ERROR", 0).when(F.col("severity") == "WARN", 1) \
        .otherwise(2)


def for_week(df: DataFrame, week: int) -> DataFrame:
    """Rows of one week, whatever label they carry."""
    return df.filter(F.col("period_order") == week)


def week_of(calendar: DataFrame, period: str | None) -> int:
    """``period_order`` of a label, or of the calendar's latest week when None; 0 if there is none."""
    return period_number(period) if period is not None else calendar.agg(F.max("period_order")).first()[0] or 0


def report_periods(calendar: DataFrame) -> DataFrame:
    """Available periods for selection, newest first."""
    return calendar.select("period_label", "period_order", "period_display", "month_label",
                           "is_latest_period").orderBy(F.col("period_order").desc())


def report_chains(chains: DataFrame, week: int) -> DataFrame:
    """Chain ranking of one period."""
    return for_week(chains, week).select(
        "chain", "rank", "volume", "share_pct", "cum_pct", "stores", "points", "people",
        "delta_volume").orderBy("rank", "chain")


def report_clients(clients: DataFrame, week: int) -> DataFrame:
    """Client ranking of one period."""
    return for_week(clients, week).select(
        "client", "rank", "volume", "share_pct", "cum_pct", "stores", "points", "chains",
        "people", "delta_volume").orderBy("rank", "client")


def _modality_share(modalities: DataFrame, week: int,
                    keep: tuple[str, ...]) -> DataFrame:
    rows = for_week(modalities, week).filter(is_in("modality", keep))
    total = F.sum("load").over(Window.partitionBy("period_order"))
    return rows.select(
        "period_label", "modality", "load", "people", "routes", "stores", "points",
        pct("load", total).alias("share_pct"),
    ).orderBy(F.col("load").desc(), "modality")


def report_modalities(modalities: DataFrame, week: int) -> DataFrame:
    """The four named modalities of one period with the share recomputed over them."""
    return _modality_share(modalities, week, C.NAMED_MODALITIES)


def report_service_mix(modalities: DataFrame, week: int) -> DataFrame:
    """Multibrand and pituto rows of one period with the share recomputed over the two."""
    return _modality_share(modalities, week, (C.MULTIMARCA, C.PITUTO))


def report_quality(report: DataFrame, week: int) -> DataFrame:
    """Quality report of one period: errors first, then warnings, then the rest."""
    return for_week(report, week).orderBy(
        _severity_order(), F.col("affected_count").desc(), "check_name"
    ).select("period_label", "severity", "check_name", "affected_count", "detail")


def period_report(read: Callable[[str], DataFrame], period: str | None = None) -> DataFrame:
    """The management page of one period: load, share and position by chain, client, region, service
    and core modality. ``read`` gives a published dataset by its name."""
    week = week_of(read("period_calendar"), period)
    parts = [for_week(read(f"{name}_weekly"), week).select(
        F.lit(name).alias("report"), F.col(name).alias("name"), F.col(load).alias("load"), "share_pct", "stores",
        "points") for name, load in (("chain", "volume"), ("client", "volume"), ("region", "volume"),
                                     ("service", "countable_load"))]
    core = report_service_mix(read("modality_weekly"), week).select(
        F.lit("core").alias("report"), F.col("modality").alias("name"), "load", "share_pct", "stores", "points")
    position = F.row_number().over(Window.partitionBy("report").orderBy(F.col("load").desc(), "name"))
    return reduce(DataFrame.unionByName, parts, core).select(
        "report", "name", position.alias("position"), "load", "share_pct", "stores", "points")


def top_k(ranked: DataFrame, week: int, name: str, k: int = 20) -> DataFrame:
    """Leading chains or clients of a period by rank. Ranks never tie, so at most k rows."""
    return for_week(ranked, week).filter(F.col("rank") <= k).select(
        F.col(name).alias("name"), "rank", "volume", "share_pct", "stores", "points",
    ).orderBy("rank")


def top_n_with_others(regions: DataFrame, week: int,
                      n: int = 8) -> DataFrame:
    """Top ``n`` regions of a period plus one OTRAS REGIONES row folding the rest: sums of
    volume, share, stores and points, and the maximum of their clients."""
    rows = for_week(regions, week)
    top = rows.filter(F.col("rank") <= n).select(
        "region", "volume", "share_pct", "stores", "points", "clients", "rank")
    rest = rows.filter(F.col("rank") > n).agg(
        F.lit(C.OTHER_REGIONS).alias("region"),
        F.sum("volume").alias("volume"),
        F.sum("share_pct").alias("share_pct"),
        F.sum("stores").cast("long").alias("stores"),
        F.sum("points").cast("long").alias("points"),
        F.max("clients").alias("clients"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0).drop("_n").withColumn("rank", F.lit(n + 1))
    return top.unionByName(rest).orderBy("rank").drop("rank")


def route_pressure(service_regions: DataFrame, week: int,
                   min_routes: int = 2) -> DataFrame:
    """Regions ordered by core-service multibrand load per route. Regions with at least
    ``min_routes`` routes are eligible; if none is, every region with a ratio is."""
    rows = for_week(service_regions, week)
    strong = (F.col("mm_routes") >= min_routes) & F.col("mm_load_per_route").isNotNull()
    period_w = Window.partitionBy("period_order")
    rows = rows.withColumn("_any_strong", F.max(strong.cast("int")).over(period_w))
    eligible = F.when(F.col("_any_strong") == 1, strong) \
        .otherwise(F.col("mm_load_per_route").isNotNull())
    ranked = rows.filter(eligible).withColumn(
        "position", F.row_number().over(
            period_w.orderBy(F.col("mm_load_per_route").desc(), F.col("region").asc())))
    return ranked.select("region", "mm_load_per_route", "mm_routes", "mm_load", "position") \
        .orderBy("position")


def first_to_last_change(capacity: DataFrame, mix: DataFrame) -> DataFrame:
    """First available month against the last: unrounded percent change of closing volume,
    stores and points, and the change in multibrand people."""
    month_key = F.col("period_year") * 100 + F.col("period_month")
    joined = capacity.join(mix.select("period_year", "period_month",
                                      F.col("mm_people").alias("_mix_mm_people")),
                           ["period_year", "period_month"], "left")
    ends = joined.agg(
        F.min_by("month_label", month_key).alias("first_month"),
        F.max_by("month_label", month_key).alias("last_month"),
        F.min_by("close_volume", month_key).alias("v0"),
        F.max_by("close_volume", month_key).alias("v1"),
        F.min_by("close_stores", month_key).alias("s0"),
        F.max_by("close_stores", month_key).alias("s1"),
        F.min_by("close_points", month_key).alias("p0"),
        F.max_by("close_points", month_key).alias("p1"),
        F.min_by("_mix_mm_people", month_key).alias("m0"),
        F.max_by("_mix_mm_people", month_key).alias("m1"),
        F.count(F.lit(1)).alias("_months"),
    ).filter(F.col("_months") > 0)

    def change(a: str, b: str):
        return F.when(F.col(a) != 0, (F.col(b) - F.col(a)) * 100.0 / F.col(a))

    return ends.select(
        "first_month", "last_month",
        change("v0", "v1").alias("volume_change_pct"),
        change("s0", "s1").alias("stores_change_pct"),
        change("p0", "p1").alias("points_change_pct"),
        (F.col("m1") - F.col("m0")).cast("long").alias("mm_people_change"),
    )


def _fact(df: DataFrame, topic: str, subject, metrics: dict) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(topic).alias("topic"), subject.cast("string").alias("subject"),
                 F.lit(name).alias("metric"), value.cast("double").alias("value"))
        for name, value in metrics.items()
    ])).alias("f")).select("f.*")


def operational_facts(chains: DataFrame, regions: DataFrame, services: DataFrame, modalities: DataFrame,
                      snapshot: DataFrame, pressure: DataFrame, change: DataFrame) -> DataFrame:
    """Six headline findings of one week as typed rows (topic, subject, metric, value): top chain,
    expansion, core-service staffing, the independent services, top region and the highest route
    pressure. All frames but ``change`` hold that week alone."""
    top_chain = chains.filter(F.col("rank") == 1).join(
        snapshot.select("period_order", "top2_chain_pct"), "period_order", "left")
    facts = [
        _fact(top_chain, "top_chain", F.col("chain"),
              {"share_pct": F.col("share_pct"), "top2_share_pct": F.col("top2_chain_pct")}),
        _fact(change, "expansion", F.concat_ws(" → ", "first_month", "last_month"),
              {"stores_change_pct": F.col("stores_change_pct"),
               "points_change_pct": F.col("points_change_pct"),
               "volume_change_pct": F.col("volume_change_pct")}),
    ]
    mod = F.col("modality")
    core_people = services.filter(F.col("service") == C.CORE_SERVICE).join(
        modalities.groupBy("period_order").agg(
            F.max(F.when(mod == C.MULTIMARCA, F.col("people"))).alias("_mm_people"),
            F.max(F.when(mod == C.PITUTO, F.col("people"))).alias("_pi_people")),
        "period_order", "left",
    ).select("service", "people", "_mm_people", "_pi_people")
    # One core-service row of the latest period beside the one-row first-to-last change.
    core = side_by_side(core_people, change.select("mm_people_change"), require="service")
    facts.append(_fact(core, "core_staffing", F.col("service"),
                       {"people": F.col("people"), "mm_people": F.col("_mm_people"),
                        "pi_people": F.col("_pi_people"),
                        "mm_people_change": F.col("mm_people_change")}))
    others = services.filter(is_in("service", [C.BREDEN_SERVICE, C.PROPAL_SERVICE]))
    facts.append(_fact(others, "independent_services", F.col("service"),
                       {"people": F.col("people"), "routes": F.col("routes")}))
    facts.append(_fact(regions.filter(F.col("rank") == 1), "top_region",
                       F.col("region"), {"share_pct": F.col("share_pct")}))
    facts.append(_fact(pressure.filter(F.col("position") == 1), "route_pressure",
                       F.col("region"), {"mm_load_per_route": F.col("mm_load_per_route"),
                                         "mm_routes": F.col("mm_routes")}))
    return reduce(lambda a, b: a.unionByName(b), facts)


def report_metadata(metadata: DataFrame) -> DataFrame:
    """The model's one-row summary, as it is."""
    return metadata


def report_services(services: DataFrame, week: int) -> DataFrame:
    """Operating services of one period, largest countable load first."""
    return for_week(services, week).select(
        "service", "countable_load", "assigned_load", "share_pct", "stores", "points",
        "clients", "people", "routes", "mm_routes", "pi_people", "br_routes", "pr_people",
        "load_per_person", "points_per_person",
    ).orderBy(F.col("countable_load").desc(), "service")


def report_regions(regions: DataFrame, week: int) -> DataFrame:
    """Region ranking of one period."""
    return for_week(regions, week).select(
        "rank", "region", "volume", "share_pct", "stores", "points", "clients",
        "mean_frequency", "points_per_store", "clients_per_store", "volume_per_store",
    ).orderBy("rank", "region")


def report_service_regions(service_regions: DataFrame, week: int) -> DataFrame:
    """Core-service capacity by region for one period, largest load first."""
    return for_week(service_regions, week).select(
        "region", "load", "share_pct", "stores", "points", "clients", "mm_load", "pi_load",
        "mm_routes", "mm_people", "pi_people", "people", "mm_load_per_route",
        "pi_load_per_person", "load_per_person", "points_per_person",
    ).orderBy(F.col("load").desc(), "region")


def report_region_capacity(capacity: DataFrame, week: int) -> DataFrame:
    """Structural and flexible capacity by region for one period, by rank."""
    return for_week(capacity, week).select(
        "rank", "region", "volume", "share_pct", "stores", "points", "clients",
        "structural_routes", "route_presence_pct", "structural_people", "flexible_people",
        "present_people", "structural_load", "flexible_load", "load_per_route",
        "flexible_load_per_person", "volume_per_person", "points_per_person",
    ).orderBy("rank", "region")


def report_monthly(monthly: DataFrame, *order) -> DataFrame:
    """A month-close dataset in month order, then by ``order`` within the month."""
    return monthly.orderBy("period_year", "period_month", *order)
