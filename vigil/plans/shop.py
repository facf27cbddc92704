"""Shop queries over the stored shop events topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil import run
from vigil.operators import shop as S
from vigil.plans.tables import topic
from vigil.session import configure, scratch_folder
from vigil.sources import records as R


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.accepted(R.decode_shop(topic(spark, data_dir, "shop_topic")))


def decode_shop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shop events with user id from the key; rejects are set aside."""
    return shop_events(spark, data_dir).drop("timestamp")


def shop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shop_sessions(shop_events(spark, data_dir))


def shop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statistics row per 10-second window of shop events."""
    return S.shop_window_stats(shop_events(spark, data_dir))


def shop_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shop_action_counts(shop_events(spark, data_dir))


def shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shop_summary(S.window_table(shop_stats(spark, data_dir)))


def action_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.action_share(S.action_counts_from_stats(shop_stats(spark, data_dir)))


def latest_shop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_shop_windows(S.window_table(shop_stats(spark, data_dir)))


def live_shop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers of the live window table saw after each hour of received records."""
    configure(spark)
    return run.live_shop_table(spark, f"{data_dir.rstrip('/')}/shop_topic.parquet", scratch_folder(spark))
