"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidelog",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI.

    ``checkpoint_dir`` names the storage that all executors share, for
    checkpoints and written tables. Without it the cluster's own
    ``spark.checkpoint.dir`` holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables: the
    session's ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``. Without either, an error says so, since
    a machine-local folder would lose data on a cluster."""
    context = spark.sparkContext
    active = context._jsc.sc().getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or (active.get() if active.isDefined() else None)
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir, or pass checkpoint_dir to build_session, "
            "to storage that every executor can reach")
    if not active.isDefined():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(name)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)
