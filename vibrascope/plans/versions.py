"""Versions of stored tables that are switched together.

Every version is a folder of its own with one Parquet table per name. A log, itself a
Parquet table, gets one row when a version is complete; the last row names the version in
use. Appending that row is the only step that readers can notice: before it they see the
old version of all tables, after it the new one. A version that was never finished is
not in the log. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "step long, folder string"


class TableVersions:
    """Versioned tables rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("step").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _use(self, folder: str) -> None:
        log = self._log()
        row = [(log[-1]["step"] + 1 if log else 1, folder)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def commit(self, tables: dict[str, DataFrame]) -> None:
        """Write ``tables`` as a new version and, once all are complete, use it."""
        folder = f"{self.root}/version-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        self._use(folder)

    def read(self, name: str) -> DataFrame:
        """A table of the version in use."""
        log = self._log()
        if not log:
            raise ValueError(f"no complete version under {self.root}")
        return self.spark.read.parquet(f"{log[-1]['folder']}/{name}")

    def go_back(self) -> None:
        """Use the version again that was in use before the present one."""
        folders = [row["folder"] for row in self._log()]
        if len(set(folders)) < 2:
            raise ValueError("there is no earlier version")
        made = list(dict.fromkeys(folders))
        place = made.index(folders[-1])
        if place == 0:
            raise ValueError("the first version is in use")
        self._use(made[place - 1])


def stored_version(spark: SparkSession, root: str, ledger: DataFrame, windows: DataFrame) -> TableVersions:
    """New versioned tables that start with the given ledger and feature table."""
    versions = TableVersions(spark, root)
    versions.commit({"source_files": ledger, "signal_windows": windows})
    return versions


def newest_ids(windows: DataFrame) -> DataFrame:
    """The largest window_id of each (file_id, window_index)."""
    return windows.groupBy("file_id", "window_index").agg(F.max("window_id").alias("newest"))
