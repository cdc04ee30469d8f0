"""Session settings and the shared folder for lineage cuts and streaming state."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on. Timestamps in the export are UTC instants,
# so the session clock is pinned to UTC; adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object that repeats a key is valid; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Get or create a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def own_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with the settings the jobs expect; the caller's keeps its own."""
    return apply_session_conf(spark.newSession())


def _setting(spark: SparkSession, key: str) -> str | None:
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and every executor can reach.

    This is ``spark.checkpoint.dir``. Streaming checkpoints and stored
    intermediate tables live under it, so a lost executor or a restarted job
    finds them again. Only a session that runs in one process may leave it
    unset; it then uses a folder of the warehouse.
    """
    folder = _setting(spark, "spark.checkpoint.dir")
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
    return os.path.join(_setting(spark, "spark.sql.warehouse.dir"), "ledgerlens-work")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` where none is configured."""
    value = _setting(spark, "spark.checkpoint.dir")
    if not value:
        value = default
        spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder once and return it as read from there.

    Use it for an intermediate result that several later steps read, or whose
    rows must not be computed twice: a lost executor then costs a re-read, not
    a new run of everything before. The shuffle files that made it are freed
    at once, and Spark deletes the folder when the application ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    freed = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, freed)
    # A folder can be registered only once it exists.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
