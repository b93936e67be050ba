"""Export of one period of a detail dataset as semicolon-separated UTF-8 text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rosterflow.functions.columns import period_number
from rosterflow.plans.model import RosterModel
from rosterflow.plans.reports import for_week
from rosterflow.sources.sinks import new_run_id

EXPORTABLE = ("point_movements", "store_registry", "person_weekly", "assignments_weekly",
              "region_weekly", "chain_weekly")

RESULT_SCHEMA = StructType([StructField("dataset", StringType(), False),
                            StructField("rows_written", LongType(), False)])

CSV_OPTIONS = {"sep": ";", "header": "true", "encoding": "UTF-8", "nullValue": "",
               "emptyValue": "", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become comma-joined text (NULL stays NULL); other columns are kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_path(target: str, dataset: str, period_label: str, export_id: str) -> str:
    return f"{target.rstrip('/')}/{dataset}/period_label={period_label}/export_id={export_id}"


def detail_csv_export(model: RosterModel, dataset: str, period: str | None,
                      target: str) -> tuple[DataFrame, str]:
    """Write the rows of ``period`` (latest when None) of a detail dataset as CSV under
    ``target`` and return (dataset, rows written) with the folder written.

    Each export goes to a new folder keyed by an export id; the newest export of a dataset
    and period supersedes the earlier ones, which are left in place."""
    if dataset not in EXPORTABLE:
        raise ValueError(f"{dataset!r} is not an exportable detail dataset")
    week = model.latest_week if period is None else period_number(period)
    rows = for_week(model.get(dataset), week)
    if period is None:
        period = f"{week // 1000:04d}-{week % 1000 // 10:02d}-S{week % 10}" if week else "none"
    path = export_path(target, dataset, period, new_run_id())
    written = Observation()
    (csv_ready(rows).observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").options(**CSV_OPTIONS).csv(path))
    result = model.spark.createDataFrame([(dataset, written.get["rows"])], RESULT_SCHEMA)
    return result, path


def read_export(spark, target: str, dataset: str, period_label: str) -> DataFrame:
    """The rows of the newest export of ``dataset`` for ``period_label`` under ``target``, as
    text columns. Earlier exports stay on disk and are superseded, never deleted."""
    folder = f"{target.rstrip('/')}/{dataset}/period_label={period_label}"
    exports = (spark.read.options(**CSV_OPTIONS).option("basePath", folder).csv(folder)
               .withColumn("export_id", F.col("export_id").cast("string")))
    newest = exports.agg(F.max("export_id").alias("export_id"))
    return exports.join(newest, "export_id", "left_semi").drop("export_id")
