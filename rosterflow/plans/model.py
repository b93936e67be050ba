"""The roster model: every dataset as a lazily built, memoized DataFrame over the three inputs.

Each dataset is composed once from the builders in this package and reused by the datasets that
depend on it, so one Spark plan never rebuilds a shared fact twice by different paths. A full
rebuild (:mod:`rosterflow.plans.rebuild`) swaps each built dataset for its written copy, which
cuts lineage and lets later datasets read the durable table instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.config import ModelConfig
from rosterflow.functions.columns import period_number
from rosterflow.sources.readers import RosterInputs, read_inputs
from rosterflow.sources.upkeep import KeptTables, file_versions, part_key

#: Datasets kept by input file, and the folders that they are written in. Cleaned rows stay in the order of their
#: files: sheets hold one week each, so that a read of few weeks still skips most row groups.
BY_FILE = {"cleaned_rows": None, "file_checks": ()}
#: The points of each week, kept when they are asked for.
POINTS = ("points_weekly", "point_modality_weekly", "point_values")
#: Datasets of which a week depends on the roster rows of that week alone, kept by week.
BY_WEEK = {
    **dict.fromkeys(POINTS, ("period_order",)),
    "point_values": None,
    **dict.fromkeys(("company_weekly", "chain_totals", "client_totals", "region_weekly", "region_modality_weekly",
                     "region_capacity", "modality_weekly", "service_weekly", "service_region_capacity"), ()),
}


class RosterModel:
    """Datasets of the roster model, built on demand from the three inputs.

    With ``fact_dir`` set, the cleaned rows and the weekly datasets are kept there. A later model over the
    same inputs reads them; after a delivery, only the rows of new or changed files are cleaned, and only
    weeks that these touch are computed. ``period`` is the label that reports show, the latest if None."""

    def __init__(self, inputs: RosterInputs, config: ModelConfig | None = None,
                 fact_dir: str | None = None, period: str | None = None):
        self.inputs = inputs
        self.config = config or ModelConfig()
        self.spark: SparkSession = inputs.raw.sparkSession
        self.kept = KeptTables(self.spark, fact_dir, repr(self.config)) if fact_dir and inputs.raw_path else None
        self.period = period
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_path(cls, spark: SparkSession, location: str, fmt: str = "parquet",
                  config: ModelConfig | None = None,
                  fact_dir: str | None = None, period: str | None = None,
                  roster: str = "given") -> RosterModel:
        return cls(read_inputs(spark, location, fmt, roster), config, fact_dir, period)

    # -- dataset access ---------------------------------------------------------------------

    def get(self, name: str) -> DataFrame:
        """The dataset called ``name``, built once per model."""
        if name not in self._cache:
            def build() -> DataFrame:
                return DATASETS[name](self)

            if self.kept and name in BY_FILE:
                df = self.kept.table(name, build, "input", self._files, BY_FILE[name])
            elif self.kept and name in BY_WEEK:
                build_week = build if name in POINTS else lambda: DATASETS[name](self.with_passing_points())
                df = self.kept.table(name, build_week, "period_order", self._weeks, BY_WEEK[name])
            else:
                df = build()
            self._cache[name] = df
        return self._cache[name]

    def with_passing_points(self) -> RosterModel:
        """This model with points that are not written. Totals need few of their columns, and only those are shuffled."""
        model = copy(self)
        model._cache = {**{name: DATASETS[name](self) for name in POINTS if name not in self._cache}, **self._cache}
        return model

    def with_point_values(self) -> RosterModel:
        """This model with points that lack texts and lists. They are written once, for all that is made of them."""
        if not self.kept or "points_weekly" in self._cache:
            return self
        model = copy(self)
        model._cache = self._cache | {"points_weekly": self.get("point_values")}
        model._cache["growth_components"] = DATASETS["volume_components"](model)
        return model

    @cached_property
    def _files(self) -> dict[str, str]:
        return dict.fromkeys(file_versions(self.spark, self.inputs.raw_path), "")

    @cached_property
    def _weeks(self) -> dict[str, str]:
        """For each week, a hash of the input files and admitted sources that its rows come from."""
        origin = F.xxhash64("input", "source_path").cast("decimal(38,0)")
        weeks = self.get("admitted_checks").groupBy(part_key("period_order").alias("week")).agg(
            F.count("*").alias("n"), F.sum(origin).alias("hash"))
        return {row["week"]: f"{row['n']}_{row['hash']}" for row in weeks.collect()}

    @cached_property
    def latest_week(self) -> int:
        """``period_order`` of the latest week with an admitted file; 0 if there is none.

        Found first, it is a plain filter that prunes files and rows before any join or window."""
        return self.get("valid_sources").agg(F.max("period_order")).first()[0] or 0

    @property
    def shown_week(self) -> int:
        """``period_order`` of the week that reports show; 0 for a label that names none."""
        return self.latest_week if self.period is None else period_number(self.period)

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example a written copy) as the dataset ``name`` from now on."""
        self._cache[name] = df

    def __getattr__(self, name: str):
        if name in DATASETS:
            return lambda: self.get(name)
        raise AttributeError(name)


# Dataset name -> builder. Filled by rosterflow.plans.catalog, which imports every builder.
DATASETS: dict[str, Callable[[RosterModel], DataFrame]] = {}


def dataset(name: str):
    """Register a builder of the model under a dataset name."""
    def register(fn):
        DATASETS[name] = fn
        return fn
    return register
