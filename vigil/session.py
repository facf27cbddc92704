"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Settings every job needs: UTC session time so event times and windows are
# epoch-aligned instants, ANSI arithmetic, and adaptive execution so skewed
# windows and small outputs are re-planned at run time. A JSON object that names
# a field twice keeps the last one.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library assumes to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "vigil", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """Build a local session for development, tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder for one run's tables, under the checkpoint folder that all executors share.

    Only a local session may go without one; it gets a temporary folder.
    """
    root = checkpoint_root(spark)
    if root:
        return f"{root.rstrip('/')}/runs/{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="vigil-")


def materialize(df):
    """Compute ``df`` once, into a Parquet table under the cluster's checkpoint folder.

    Used where one result feeds several branches of a plan; reading the table
    back also cuts the lineage. A written table is computed once, where an
    RDD checkpoint computes its input a second time to write it. Without a
    checkpoint folder the DataFrame is persisted instead.
    """
    root = checkpoint_root(df.sparkSession)
    if not root:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
