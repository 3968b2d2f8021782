"""Spark session and shared storage helpers."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "trafficscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution is on so shuffle partitions coalesce at run time and skewed join
    partitions are split; the session time zone is pinned to UTC so that date and hour
    functions called by users agree with the jobs, which compute calendar fields in UTC
    arithmetic regardless of the session zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep tables, models and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names none (a
    local run or a test) does this create a private folder and register it as the
    checkpoint directory, so later calls and ``DataFrame.checkpoint`` use it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)  # named as a setting, not yet registered
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="trafficscope-")
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # a core setting some deployments refuse to change at run time
            pass
    return root.rstrip("/")


def shuffle_width(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism if it is not a number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_root`."""
    return "/".join([shared_root(spark), "trafficscope", *parts])


def input_version(spark: SparkSession, path: str) -> str:
    """Short tag of a table's path and present content: file count, total size and time of change.

    Results stored under it are never taken for those of other data that replaced the table.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = files.getContentSummary(place)
    state = (summary.getFileCount(), summary.getLength(), files.getFileStatus(place).getModificationTime())
    return hashlib.sha1(f"{input_tag(path)}:{state}".encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether storage holds ``path``; a storage fault is raised, not taken for a missing path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def input_tag(path: str) -> str:
    """Short stable tag naming derived data by the input it came from."""
    normalized = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]
