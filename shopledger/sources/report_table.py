"""A stored report kept current by upserts that leave unchanged rows in place.

The report lives in a folder with one sub-folder per version.  Version 0
holds the full report; each later version holds only the rows that changed.
Reading takes, for every key, the row of the highest version, so an upsert
writes only the changed customers and never rewrites the files of the
others.  ``compact`` folds all versions into a new base when the overlays
grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.session import numbered_folders, publish

VERSION = "version"
#: Folders that hold the whole report as of a version.
WHOLE = "whole"


class ReportTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def latest_version(self) -> int | None:
        """The newest stored version, or None for an empty report."""
        return self._latest_version()

    def _latest_version(self) -> int | None:
        return max(numbered_folders(self.spark, self.root, VERSION), default=None)

    def write_base(self, rows: DataFrame, version: int = 0) -> None:
        if self._latest_version() is not None:
            raise RuntimeError(f"{self.root} already holds a report")
        publish(self.spark, self.root, f"{VERSION}={version}", rows.write.parquet)

    def upsert(self, changed: DataFrame, version: int | None = None) -> int:
        """Store changed rows as a new version (default: the next number); returns it.

        A caller may number versions after something else, such as the
        commit of the source tables the report reflects; versions must rise.
        """
        latest = self._latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            raise RuntimeError(f"version {version} is not after {latest} in {self.root}")
        publish(self.spark, self.root, f"{VERSION}={version}", changed.write.parquet)
        return version

    def compact(self) -> None:
        """Store the current report whole, so that reads no longer need the versions up to now.

        Their folders stay, as a reader may still be using them.
        """
        latest = self._latest_version()
        if latest is not None and latest not in numbered_folders(self.spark, self.root, WHOLE):
            publish(self.spark, self.root, f"{WHOLE}={latest}", self.read().write.parquet)

    def read(self) -> DataFrame:
        """The current report: per key, the row of the newest version."""
        whole = max(numbered_folders(self.spark, self.root, WHOLE), default=None)
        folders = {v: f"{self.root}/{VERSION}={v}" for v in numbered_folders(self.spark, self.root, VERSION)
                   if whole is None or v > whole}
        if whole is not None:
            stored = self.spark.read.parquet(f"{self.root}/{WHOLE}={whole}").withColumn(VERSION, F.lit(whole))
            if not folders:
                return stored.drop(VERSION)
            stored = stored.unionByName(self.spark.read.option("basePath", self.root).parquet(*folders.values()))
        else:
            stored = self.spark.read.option("basePath", self.root).parquet(*folders.values())
        columns = [c for c in stored.columns if c != VERSION]
        latest = stored.groupBy(self.key).agg(
            F.max_by(F.struct(*[c for c in columns if c != self.key]), VERSION).alias("row"))
        return latest.select(self.key, "row.*").select(*columns)
