"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic (overflow is an error, not a
# wrapped value), adaptive execution with skew handling, wall-clock
# timestamps compared in UTC, and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove checkpoint files of datasets that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shopledger", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local-mode session without the setting gets a fresh private folder, so
    tests and single-machine runs work without configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="shopledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    A join with the result can be split where a key is skewed; adaptive
    execution can't do that if an aggregation stands between shuffle and join.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Paths always go through Hadoop's file systems: one without a scheme belongs
# to the cluster's default file system, not to this machine's disk.

def _located(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme."""
    fs, found = _located(spark, path)
    return fs.makeQualified(found).toString()


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of every file at or below a path, without hidden ones."""
    fs, found = _located(spark, path)
    files, listing = [], fs.listFiles(found, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(files)


def numbered_folders(spark: SparkSession, root: str, name: str) -> list[int]:
    """Ascending numbers of the folders ``<root>/<name>=<number>``."""
    fs, pattern = _located(spark, f"{root}/{name}=*")
    found = fs.globStatus(pattern)
    return sorted(int(status.getPath().getName().partition("=")[2]) for status in (found or []))


def publish(spark: SparkSession, root: str, name: str, write) -> None:
    """Let ``write(folder)`` fill a hidden folder, then rename it to ``<root>/<name>``.

    Readers see all of it or nothing.  What a stopped run leaves behind stays
    hidden and doesn't stand in the way of the next one.
    """
    hidden = f"{root}/_unfinished-{uuid.uuid4().hex}"
    write(hidden)
    fs, target = _located(spark, f"{root}/{name}")
    if fs.exists(target) or not fs.rename(_located(spark, hidden)[1], target):
        raise FileExistsError(f"{root}/{name} already exists")
