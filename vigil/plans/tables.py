"""Loading stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.session import configure
from vigil.sources.topics import read_topic_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Rebalance an input that would use fewer tasks than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks; decoding
    JSON is the costly step, so such an input is spread across the cores
    first. Inputs that already split into enough partitions, as any large
    table does, are left as they are and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored topic table with the broker reader's columns.

    The session gets the settings that decoding relies on.
    """
    configure(spark)
    return spread(read_topic_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet"))
