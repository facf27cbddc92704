"""Broker health queries over stored metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import metrics as M
from vigil.plans.tables import table


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "metric_samples")


def latest_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every series."""
    return M.latest_series_values(samples(spark, data_dir))


def lag_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.lag_by_group(samples(spark, data_dir))


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.message_rate(samples(spark, data_dir))


def health_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.health_status(samples(spark, data_dir))


def broker_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker overview over the whole time that samples were taken."""
    return M.broker_overview(samples(spark, data_dir).unionByName(table(spark, data_dir, "broker_samples")))
