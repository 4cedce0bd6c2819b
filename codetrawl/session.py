"""Session helpers: a sensible default session, the checkpoint folder and tables kept there."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "codetrawl", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it is the same in every
    session.  Only a local master may leave the setting out and gets a folder
    under its SQL warehouse: elsewhere the driver's own disk would be used,
    which executors cannot see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.conf.get("spark.master", "")
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """This session's folder for reliable checkpoints, below the shared one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it from there.

    Used for narrow tables that several later steps read: the costly scan
    behind them runs once, a lost executor only rereads files, and Spark knows
    the table's size when it chooses how to join.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/kept-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
