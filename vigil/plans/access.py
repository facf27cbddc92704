"""Access-log replay: parsed lines, window statistics, alerts and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import reports as RP
from vigil.operators import web as W
from vigil.plans.tables import spread, table
from vigil.sources import access_log as L


def parsed_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_access_log(spread(table(spark, data_dir, "access_lines")))


def web_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web request records parsed from the access-log lines."""
    return L.parsed_lines(parsed_access_log(spark, data_dir))


def access_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.line_counts(parsed_access_log(spark, data_dir))


def access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One traffic statistics row per window of the replayed access log."""
    return W.web_window_stats(web_log_ingest(spark, data_dir))


def access_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.web_alerts(web_log_ingest(spark, data_dir))
