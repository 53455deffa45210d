"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a local session with the settings the jobs assume.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on a UTC session time zone and AQE being enabled.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparklens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local-mode session
    without the setting gets a fresh private folder, since every worker of a
    local session shares one file system.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="sparklens-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint folder; writers create it."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it from there.

    This cuts the lineage, survives lost executors, and tells Spark the size
    of the result before it plans what follows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """Ask for a broadcast of a stored table, unless it has more than ``rows`` rows."""
    return F.broadcast(table) if table.count() <= rows else table


def small_batches(spark: SparkSession, rows: int = 250) -> None:
    """Pass at most ``rows`` rows at once to Python in this session.

    Jobs over whole texts call this, as the usual 10,000 long texts would take
    hundreds of megabytes in every task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
