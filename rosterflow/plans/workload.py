"""Weekly workload of the physical routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.config import PERSON_ROW, ModelConfig
from rosterflow.functions.columns import POINT, STORE, is_in, region_or_default
from rosterflow.sources.schemas import DAY_COLUMNS


def route_workload(roster: DataFrame, points: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Load, coverage, staffing, main region and busiest weekday of every route with fixed stores, by week.

    ``roster`` needs ``visit_days``, the weekdays of a row as bits. A point's load is its highest frequency
    on the route, and its region that of the week's point. Points are summed up before they are counted, so
    that no route's rows are gathered in one place."""
    key = ["period_order", "route"]
    rows = roster.filter((F.col("row_type") == PERSON_ROW) & is_in("modality", config.structural)).dropna(
        subset=["period_order", *POINT, "frequency"])
    loads = rows.groupBy("period_label", *key, *POINT).agg(F.max("frequency").alias("load"),
                                                          F.bit_or("visit_days").alias("visit_days"))
    stores = loads.groupBy("period_label", *key, *STORE).agg(
        F.sum("load").alias("load"), F.count("*").alias("points"), F.bit_or("visit_days").alias("visit_days"))
    visited = [F.count_if(F.col("visit_days").bitwiseAND(1 << day) != 0) for day in range(len(DAY_COLUMNS))]
    coverage = stores.groupBy("period_label", *key).agg(
        F.sum("load").alias("load"), F.count("*").alias("stores"), F.sum("points").alias("points"),
        F.greatest(*visited).alias("busiest_day_stores"))
    staff = rows.groupBy(*key).agg(F.count_distinct("client").alias("clients"), F.count_distinct("person").alias("people"))
    regions = (loads.join(points.select("period_order", *POINT, region_or_default("region").alias("region")),
                          ["period_order", *POINT])
               .groupBy(*key, "region").agg(F.sum("load").alias("load"))
               .groupBy(*key).agg(F.count("*").alias("regions"),
                                  F.min(F.struct((-F.col("load")).alias("less"), "region")).alias("main")))
    return reduce(lambda a, b: a.join(b, key), (coverage, staff, regions)).select(
        "period_label", *key, "load", "stores", "points", "clients", "people", "regions",
        F.col("main.region").alias("main_region"), (-F.col("main.less")).alias("main_region_load"), "busiest_day_stores")
