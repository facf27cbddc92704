"""Web traffic queries over the stored web-logs topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import lateness
from vigil.operators import reports as RP
from vigil.operators import web as W
from vigil.plans.tables import topic
from vigil.sources import records as R


def web_records(spark: SparkSession, data_dir: str, name: str = "weblog_topic") -> DataFrame:
    """Accepted web request records of a stored topic, redelivered copies included."""
    return R.accepted(R.decode_web(topic(spark, data_dir, name)))


def decode_web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web request records with event time; rejects are set aside."""
    return web_records(spark, data_dir).select(*R.WEB_RECORD_COLUMNS)


def rejected_web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web records that could not be decoded, with partition, offset and reason."""
    return R.rejected(R.decode_web(topic(spark, data_dir, "weblog_topic")))


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web records and windows that a stream would lose under each lateness allowance."""
    return lateness.lateness_report(web_records(spark, data_dir))


def flag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.flag_requests(web_records(spark, data_dir))


def web_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.web_window_totals(web_records(spark, data_dir))


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.status_class_counts(web_records(spark, data_dir))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.method_counts(web_records(spark, data_dir))


def top_paths_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_paths_per_window(web_records(spark, data_dir))


def suspicious_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.suspicious_ips_per_window(web_records(spark, data_dir))


def high_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.high_request_rate(web_records(spark, data_dir))


def high_5xx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.high_5xx_rate(web_records(spark, data_dir))


def high_5xx_rate_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.high_5xx_rate(web_records(spark, data_dir), per_ip=True)


def suspicious_path_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.suspicious_path_alerts(web_records(spark, data_dir))


def suspicious_path_alerts_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.suspicious_path_alerts(web_records(spark, data_dir), per_ip=True)


def malicious_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.malicious_user_agent(web_records(spark, data_dir))


def high_4xx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.high_4xx_rate(web_records(spark, data_dir))


def web_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One traffic statistics row per 10-second window."""
    return W.web_window_stats(web_records(spark, data_dir))


def web_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of the five web rules, per-IP mode off."""
    return W.web_alerts(web_records(spark, data_dir))


def web_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.web_summary(web_stats(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.status_share(web_stats(spark, data_dir))


def method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.method_share(web_stats(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.top_pages(web_stats(spark, data_dir))


def recent_web_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.recent_web_windows(web_stats(spark, data_dir))


def suspicious_ip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.suspicious_ip_list(web_stats(spark, data_dir))
