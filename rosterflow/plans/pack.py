"""The management page of one week as files, from the published model."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterflow.plans.export import CSV_OPTIONS, csv_ready
from rosterflow.plans.reports import for_week, report_service_mix, week_of

#: Reports of one week: name, published dataset, and the column that adds up to the report's load.
OF_WEEK = (("chains", "chain_weekly", "volume"), ("clients", "client_weekly", "volume"), ("regions", "region_weekly", "volume"),
           ("services", "service_weekly", "countable_load"), ("core_regions", "service_region_capacity", "load"),
           ("quality", "quality_report", None), ("snapshot", "service_snapshot", None))
#: Reports of all weeks or months.
OF_ALL = (("periods", "period_calendar"), ("metadata", "model_metadata"), ("company_months", "capacity_monthly"),
          ("service_months", "service_monthly"), ("core_months", "service_mix_monthly"))
RESULT = "report string, row_count bigint, load double"


def report_pack(spark: SparkSession, read: Callable[[str], DataFrame], period: str | None, folder: str) -> DataFrame:
    """Write every report as semicolon-separated text with a header to ``folder``/<report>, which must be new.

    ``read`` gives a published dataset by its name. Returns rows written and load per report; a report
    without rows keeps its row."""
    week = week_of(read("period_calendar"), period)
    reports = [(name, for_week(read(dataset), week), load) for name, dataset, load in OF_WEEK]
    reports += [("core_mix", report_service_mix(read("modality_weekly"), week), "load")]
    reports += [(name, read(dataset), None) for name, dataset in OF_ALL]

    def write(report: tuple[str, DataFrame, str | None]) -> tuple[str, int, float | None]:
        name, rows, load = report
        seen = Observation()
        total = F.coalesce(F.sum(load), F.lit(0.0)) if load else F.lit(None).cast("double")
        (csv_ready(rows).observe(seen, F.count(F.lit(1)).alias("rows"), total.alias("load"))
         .coalesce(1).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}"))
        return name, seen.get["rows"], seen.get["load"]

    with ThreadPoolExecutor(4) as pool:
        return spark.createDataFrame(list(pool.map(write, reports)), RESULT)
