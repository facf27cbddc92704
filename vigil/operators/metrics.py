"""Broker health from metric samples: latest values, lag per consumer group,
message rates and dashboard thresholds.

A sample is (ts, metric, labels, value); a series is (metric, labels), with
labels as sorted text such as ``{consumergroup="db-monitor",partition="3"}``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_SECONDS = 15
LAG_LOOKBACK_SECONDS = 300

OFFSET_METRIC = "kafka_topic_partition_current_offset"
LAG_METRIC = "kafka_consumergroup_lag"
UNDER_REPLICATED_METRIC = "kafka_topic_partition_under_replicated_partition"

# Dashboard thresholds (orange, red) for consumer lag per group and in total.
LAG_STEPS = {"soc-analyst": (5, 20), "web-processor": (100, 500), "db-monitor": (50, 200)}
TOTAL_LAG_STEPS = (1000, 100000)


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop NaN values and exact repeated samples."""
    return samples.where(~F.isnan("value")).dropDuplicates(["metric", "labels", "ts", "value"])


def label(labels: Column, name: str) -> Column:
    """The value of one label in labels text, null when absent."""
    return F.when(
        labels.rlike(rf'[{{,]{name}="'),
        F.regexp_extract(labels, rf'[{{,]{name}="([^"]*)"', 1),
    )


def matches(labels: Column, wanted: Mapping[str, str]) -> Column:
    """True when every name = value pair is present in the labels text."""
    cond = F.lit(True)
    for name, value in wanted.items():
        cond = cond & (label(labels, name) == F.lit(value))
    return cond


def latest_series_values(
    samples: DataFrame,
    metric: str | None = None,
    labels: Mapping[str, str] | None = None,
    as_of: dt.datetime | None = None,
    scale: float = 1.0,
) -> DataFrame:
    """The latest sample of each matching series at or before ``as_of``, scaled."""
    s = clean_samples(samples)
    if metric is not None:
        s = s.where(F.col("metric") == metric)
    if labels:
        s = s.where(matches(F.col("labels"), labels))
    if as_of is not None:
        s = s.where(F.col("ts") <= F.lit(as_of))
    latest = s.groupBy("metric", "labels").agg(F.max_by(F.struct("ts", "value"), "ts").alias("l"))
    return latest.select("metric", "labels", F.col("l.ts").alias("ts"), (F.col("l.value") * F.lit(scale)).alias("value"))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def at_steps(samples: DataFrame, last_sample: dt.datetime) -> DataFrame:
    """The value of each series at every 15-second step up to ``last_sample``: (metric, labels, t, value).

    A sample is the latest of its series for the steps from its own time up to
    the next sample, at most 5 minutes on, so each sample expands to a bounded
    run of steps rather than being compared with every step. ``t`` is in
    microseconds.
    """
    series = Window.partitionBy("metric", "labels").orderBy("ts")
    step, lookback = STEP_SECONDS * 1_000_000, LAG_LOOKBACK_SECONDS * 1_000_000
    us = _micros(F.col("ts"))
    upper = F.least(F.coalesce(F.lead(us).over(series), us + lookback) - 1, us + lookback - 1, _micros(F.lit(last_sample)))
    spans = samples.select("metric", "labels", "value", (us + F.pmod(-us, F.lit(step))).alias("a"), (upper - F.pmod(upper, F.lit(step))).alias("b"))
    return spans.where("a <= b").select("metric", "labels", F.explode(F.sequence("a", "b", F.lit(step))).alias("t"), "value")


def lag_by_group(samples: DataFrame, last_sample: dt.datetime | None = None) -> DataFrame:
    """Consumer lag summed per group at each 15-second step.

    ``last_sample`` bounds the steps; by default it is the latest sample time of
    the input.
    """
    s = clean_samples(samples)
    if last_sample is None:
        last_sample = s.agg(F.max("ts")).first()[0]
    if last_sample is None:
        return s.sparkSession.createDataFrame([], "ts timestamp, consumergroup string, lag double, lag_total double")
    steps = at_steps(s.where(F.col("metric") == LAG_METRIC), last_sample)
    per_group = steps.groupBy("t", label(F.col("labels"), "consumergroup").alias("consumergroup")).agg(F.sum("value").alias("lag"))
    return per_group.select(
        F.timestamp_micros("t").alias("ts"),
        "consumergroup",
        "lag",
        F.sum("lag").over(Window.partitionBy("t")).alias("lag_total"),
    )


@dataclass(frozen=True)
class Panel:
    """How a metric is shown: times ``scale``, and in which colour."""

    scale: float = 1.0
    red_below: float | None = None
    orange_below: float | None = None
    red_from: float | None = None

    def status(self, value: Column) -> Column:
        red = F.lit(False)
        if self.red_below is not None:
            red = red | (value < self.red_below)
        if self.red_from is not None:
            red = red | (value >= self.red_from)
        orange = F.lit(False) if self.orange_below is None else value < self.orange_below
        return F.when(red, "red").when(orange, "orange").otherwise("green")


# Panels of the broker overview, by metric.
PANELS = {
    "kafka_brokers": Panel(red_below=1),
    "kafka_server_kafkaserver_brokerstate": Panel(red_below=3),
    "kafka_network_socketserver_networkprocessoravgidlepercent": Panel(scale=100, red_below=30, orange_below=70),
    "kafka_server_replicamanager_underreplicatedpartitions": Panel(red_from=1),
    "kafka_server_replicamanager_partitioncount": Panel(),
    "kafka_server_replicamanager_leadercount": Panel(),
    "kafka_server_metadataloader_currentcontrollerid": Panel(),
}
LOG_SIZE_PREFIX = "kafka_log_log_size_topic_"


def broker_overview(samples: DataFrame, panels: Mapping[str, Panel] = PANELS, log_sizes: str = LOG_SIZE_PREFIX) -> DataFrame:
    """Every panel's series at each 15-second step, with its colour.

    Metrics that start with ``log_sizes`` are panels of their own without limits.
    The panel ``messages`` adds up the offsets of a topic's partitions.
    """
    last_sample = samples.agg(F.max("ts")).first()[0]
    if last_sample is None:
        return samples.sparkSession.createDataFrame([], "ts timestamp, panel string, series string, value double, status string")
    metric = F.col("metric")
    shown = metric.isin(*panels, OFFSET_METRIC) | metric.startswith(log_sizes)
    steps = at_steps(clean_samples(samples.where(shown)), last_sample)
    ts = F.timestamp_micros("t").alias("ts")
    value, status = F.col("value"), F.lit("green")
    for name, panel in panels.items():
        status = F.when(metric == name, panel.status(F.col("value") * panel.scale)).otherwise(status)
        value = F.when(metric == name, F.col("value") * panel.scale).otherwise(value)
    single = steps.where(metric != OFFSET_METRIC).select(ts, metric.alias("panel"), F.col("labels").alias("series"), value.alias("value"), status.alias("status"))
    topics = steps.where(metric == OFFSET_METRIC).groupBy("t", label(F.col("labels"), "topic").alias("series")).agg(F.sum("value").alias("value"))
    return single.unionByName(topics.where("series is not null").select(ts, F.lit("messages").alias("panel"), "series", "value", F.lit("green").alias("status")))


def message_rate(samples: DataFrame, over_seconds: int = 60, metric: str = OFFSET_METRIC) -> DataFrame:
    """Messages per second per partition from its cumulative offset counter.

    At each sample time t, over the samples in (t - over, t]: the increase is
    the sum of consecutive differences, a drop counting as a reset to 0, and the
    rate divides it by the seconds between the first and last of them.
    """
    s = clean_samples(samples).where(F.col("metric") == metric)
    series = Window.partitionBy("metric", "labels").orderBy("ts")
    prev = F.lag("value").over(series)
    delta = F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    with_delta = s.select("labels", "metric", "ts", "value", delta.alias("delta"), _micros(F.col("ts")).alias("us"))
    frame = (
        Window.partitionBy("metric", "labels").orderBy("us").rangeBetween(-(over_seconds * 1_000_000 - 1), 0)
    )
    agg = with_delta.select(
        "labels",
        "ts",
        F.count(F.lit(1)).over(frame).alias("n"),
        F.sum(F.coalesce("delta", F.lit(0.0))).over(frame).alias("sum_delta"),
        F.first(F.coalesce("delta", F.lit(0.0))).over(frame).alias("first_delta"),
        F.first("us").over(frame).alias("first_us"),
        "us",
    )
    seconds = (F.col("us") - F.col("first_us")) / F.lit(1_000_000.0)
    rate = F.when(F.col("n") >= 2, (F.col("sum_delta") - F.col("first_delta")) / seconds)
    return agg.select("labels", "ts", rate.alias("rate"))


def grade(value: Column, orange: float, red: float) -> Column:
    """red when value >= red, orange when >= orange, else green."""
    return F.when(value >= red, F.lit("red")).when(value >= orange, F.lit("orange")).otherwise(F.lit("green"))


def health_status(
    samples: DataFrame,
    lag_steps: Mapping[str, Sequence[float]] = LAG_STEPS,
    total_steps: Sequence[float] = TOTAL_LAG_STEPS,
) -> DataFrame:
    """Grade the latest lag per group, total lag and under-replicated partitions."""
    latest = latest_series_values(samples)
    lag = latest.where(F.col("metric") == LAG_METRIC).select(
        label(F.col("labels"), "consumergroup").alias("group"), "value"
    )
    per_group = lag.groupBy("group").agg(F.sum("value").alias("value"))
    group_rows = per_group.where(F.col("group").isin(*lag_steps.keys()))
    orange = F.element_at(F.create_map(*[x for g, (a, _) in lag_steps.items() for x in (F.lit(g), F.lit(float(a)))]), F.col("group"))
    red = F.element_at(F.create_map(*[x for g, (_, b) in lag_steps.items() for x in (F.lit(g), F.lit(float(b)))]), F.col("group"))
    groups = group_rows.select(
        F.concat(F.lit("lag_"), F.col("group")).alias("panel"),
        F.col("value").cast("double").alias("value"),
        F.when(F.col("value") >= red, F.lit("red")).when(F.col("value") >= orange, F.lit("orange")).otherwise(F.lit("green")).alias("status"),
    )
    total = lag.agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0).select(
        F.lit("lag_total").alias("panel"),
        F.col("value").cast("double").alias("value"),
        grade(F.col("value"), total_steps[0], total_steps[1]).alias("status"),
    )
    under = latest.where(F.col("metric") == UNDER_REPLICATED_METRIC).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0).select(
        F.lit("under_replicated").alias("panel"),
        F.col("value").cast("double").alias("value"),
        F.when(F.col("value") >= 1, F.lit("red")).otherwise(F.lit("green")).alias("status"),
    )
    return groups.unionByName(total).unionByName(under)
