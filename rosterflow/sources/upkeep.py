"""Tables that are kept up to date part by part.

A part is what changes as a whole: the rows of one input file, or one week. Each is known by a version,
such as the size and time of the file. Parts that are new or have another version are computed and written
in one run; all others stay as they are. A log, written last, says which run holds which version, so that
a stopped run leaves no trace in what is read."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterflow.sources import sinks

#: To be raised when a kept table means something else than before.
MEANING = 2
LOG = "run string, entry string, value string"
#: Stands for the part of rows that have none, such as rows without a week.
NO_PART = "none"


def file_version() -> Column:
    """A short name for the file of a row in its present state."""
    return F.left(F.sha1(F.concat_ws("|", "_metadata.file_path", "_metadata.file_size",
                                     F.unix_micros("_metadata.file_modification_time"))), F.lit(20))


def file_versions(spark: SparkSession, path: str) -> list[str]:
    """The names of all files of a table, from their listing alone; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return [row[0] for row in files.select(file_version()).collect()]


def part_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_PART))


class KeptTables:
    """Kept tables below ``root``. ``rules`` tells apart tables that were computed by other rules."""

    def __init__(self, spark: SparkSession, root: str, rules: str = "") -> None:
        self.spark, self.rules = spark, hashlib.sha1(f"{MEANING} {rules}".encode()).hexdigest()[:12]
        self.root = f"{root.rstrip('/')}/{self.rules}"

    @cached_property
    def _log(self) -> dict[str, str]:
        """The run that holds a version of a part, and the schema of each table."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {row["entry"]: row["value"] for row in log.orderBy("run").collect()}

    def table(self, name: str, build: Callable[[], DataFrame], part: str, versions: Mapping[str, str],
              folders: Sequence[str] | None = ()) -> DataFrame:
        """The parts of a table that ``versions`` names, read from where they were written.

        ``part`` is the column that tells a row's part. Only parts without an entry are computed: the filter
        on them reaches the scan of what ``build`` gives. If there are none, nothing is built at all. Large
        tables are written in ``folders``, others in few files. With None, each task writes its rows as they
        come, which spares shuffling and sorting them."""
        home, entries = f"{self.root}/{name}", {key: f"{name}/{key}@{version}" for key, version in versions.items()}
        missing = [key for key, entry in entries.items() if entry not in self._log]
        if missing or f"{name}/schema" not in self._log:
            rows, run = build(), sinks.new_run_id()
            new = rows.filter(part_key(part).isin(missing))
            if folders is not None:
                new = new.hint("rebalance", *folders) if folders else new.coalesce(1)
            # Row groups are as small as the tasks that are to read them.
            with sinks.small_tasks(self.spark):
                (new.write.mode("errorifexists").partitionBy(*folders or ())
                 .option("parquet.block.size", sinks.ROW_GROUP).parquet(f"{home}/run={run}"))
            added = dict.fromkeys((entries[key] for key in missing), run) | {f"{name}/schema": rows.schema.json()}
            (self.spark.createDataFrame([(run, *item) for item in added.items()], LOG).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/log"))
            self._log.update(added)
        schema = StructType.fromJson(json.loads(self._log[f"{name}/schema"]))
        chosen = {key: self._log[entry] for key, entry in entries.items()}
        if not chosen:
            return self.spark.createDataFrame([], schema)
        kept = (self.spark.read.schema(StructType([*schema, StructField("run", StringType())])).option("basePath", home)
                .parquet(*(f"{home}/run={run}" for run in sorted(set(chosen.values())))))
        return kept.filter(F.concat_ws("/", "run", part_key(part)).isin([f"{run}/{key}" for key, run in chosen.items()])
                           ).select(*schema.names)
