"""What an IP did on the website before it read a sensitive table in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.numbers import int_div
from vigil.operators import audit as A
from vigil.operators import web as W


def dump_backtrace(
    flagged: DataFrame, web: DataFrame, lookback_seconds: int = 300,
    sensitive: Sequence[str] = A.SENSITIVE_TABLES, probe_paths: Sequence[str] = W.SUSPICIOUS_PATHS,
) -> DataFrame:
    """Each full read of a sensitive table with the web requests of its IP in the ``lookback_seconds`` before.

    A read without requests keeps its row, as does one from an empty address. Requests
    are first added up per IP and instant, which shrinks a flood, and meet the
    reads by IP and stretch of time, so a busy IP is spread over its stretches.
    """
    span = lookback_seconds * 1_000_000
    at, probe = F.unix_micros("ts"), W.is_suspicious_path(F.col("path"), probe_paths)
    requests = web.where("ip <> ''").groupBy("ip", at.alias("at")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
        F.count_if(probe).alias("probes"),
        F.collect_set(F.when(probe, F.col("path"))).alias("paths"),
    )
    requests = requests.withColumn("stretch", int_div(F.col("at"), F.lit(span)))
    dump = ["partition", "offset", "ts", "user_db", "ip", "tables"]
    dumps = A.full_reads(flagged, sensitive).select(
        "partition", "offset", "ts", "user_db", F.col("ip_source").alias("ip"), F.col("hit_tables").alias("tables"), at.alias("end")
    )
    last = int_div(F.col("end"), F.lit(span))
    found = (
        dumps.withColumn("stretch", F.explode(F.array(last - 1, last)))
        .join(requests, ["ip", "stretch"])
        .where((F.col("at") >= F.col("end") - span) & (F.col("at") < F.col("end")))
        .groupBy("partition", "offset")
        .agg(
            *(F.sum(name).alias(name) for name in ("requests", "errors", "probes")),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("paths")))).alias("paths"),
            F.timestamp_micros(F.min(F.when(F.col("probes") > 0, F.col("at")))).alias("first_probe_ts"),
        )
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("requests", "errors", "probes")]
    paths = F.coalesce("paths", F.array().cast("array<string>")).alias("paths")
    return dumps.join(found, ["partition", "offset"], "left").select(*dump, *counts, paths, "first_probe_ts")
