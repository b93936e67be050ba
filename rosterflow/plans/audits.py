"""Audits of the delivered files: what is in the model, which rows need correcting at the source, and
which names are spelled in several ways."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterflow.config import ModelConfig
from rosterflow.functions.columns import clean_text, parse_number
from rosterflow.plans.admission import admission_rules

NAME_FIELDS = ("chain", "client", "region", "route", "person")


def file_audit(manifest: DataFrame, raw: DataFrame, issues: DataFrame,
               config: ModelConfig = ModelConfig()) -> DataFrame:
    """One row per path that the manifest, the rows or the loader's findings name: whether its file is
    admitted, every admission rule that it breaks, and whether its rows arrived as declared."""
    rules = admission_rules(config)
    registered = manifest.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("manifest_rows"),
        F.bool_or(reduce(lambda a, b: a & b, rules.values())).alias("admitted"),
        F.max("row_count").alias("declared_rows"),
        F.array_compact(F.array(*[F.when(F.bool_or(~rule), name) for name, rule in rules.items()]))
        .alias("reasons"))
    arrived = raw.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("found_rows"), F.count_distinct("source_row_excel").alias("sheet_rows"))
    found = issues.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("findings"), F.count_if(F.col("severity") == "ERROR").alias("error_findings"))
    counts = ["manifest_rows", "found_rows", "sheet_rows", "findings", "error_findings"]
    files = (registered.join(arrived, "source_path", "full_outer").join(found, "source_path", "full_outer")
             .fillna(0, subset=counts))
    return files.select(
        "source_path", "manifest_rows", F.coalesce("admitted", F.lit(False)).alias("admitted"),
        F.array_sort(F.coalesce("reasons", F.array(F.lit("unregistered")))).alias("reasons"),
        "declared_rows", "found_rows", "sheet_rows",
        F.coalesce(F.col("declared_rows") == F.col("sheet_rows"), F.lit(False)).alias("rows_match"),
        "findings", "error_findings")


def row_defects(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Admitted rows behind an ERROR check, with their values as delivered and the names of the checks:
    a missing key, a missing or negative frequency, or a sheet row that was loaded before."""
    sheet_row = Window.partitionBy("source_path", "source_row_excel", "period_year", "period_month", "period_week")
    keys = [clean_text(c).isNull() for c in ("cadena", "cod_kpi_one", "cliente")]
    frequency = parse_number("veces_por_semana")
    checks = {
        "CLAVES_REQUERIDAS_VACIAS": reduce(lambda a, b: a | b, keys),
        "DUPLICADO_TECNICO_ARCHIVO_FILA": F.col("id") > F.min("id").over(sheet_row),
        "FRECUENCIA_NULA_O_NEGATIVA": frequency.isNull() | (frequency < 0),
    }
    delivered = ["id", "source_path", "source_row_excel", "period_label", "cadena", "cod_kpi_one", "cliente",
                 "veces_por_semana"]
    return (raw.join(sources.select("source_path").distinct(), "source_path", "left_semi")
            .select(*delivered, F.array_compact(F.array(*[F.when(c, n) for n, c in checks.items()])).alias("checks"))
            .filter(F.size("checks") > 0))


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode and upper case, with single spaces and none at the ends."""
    return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).upper().split()), na_action="ignore")


def name_variants(roster: DataFrame) -> DataFrame:
    """Names that occur in several spellings, by field: the most frequent spelling, all of them, and
    their rows. Unicode composition needs Python; it sees each distinct spelling once."""
    counted = [roster.groupBy(F.lit(field).alias("field"), F.col(field).alias("spelling"))
               .agg(F.count(F.lit(1)).alias("n")) for field in NAME_FIELDS]
    spellings = reduce(DataFrame.unionAll, counted).filter("spelling IS NOT NULL")
    return (spellings.withColumn("folded", folded_name("spelling")).filter("folded != ''")
            .groupBy("field", "folded").agg(
                F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("name"),
                F.array_sort(F.collect_list("spelling")).alias("spellings"),
                F.sum("n").alias("rows"))
            .filter(F.size("spellings") > 1).select("field", "name", "spellings", "rows"))
