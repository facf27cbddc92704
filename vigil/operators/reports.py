"""Traffic reports over stored web statistics rows, one row per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.numbers import int_div
from vigil.functions.ranking import global_rank, top_n


def web_summary(stats: DataFrame) -> DataFrame:
    """Windows, requests, megabytes served and distinct suspicious IPs; zeros on empty input.

    Window rows and exploded suspicious IPs are unioned into one aggregation,
    so the distinct count is a shuffle on the IP, not a set held in one row.
    """
    nothing = F.lit(None)
    windows = stats.select(
        nothing.cast("string").alias("ip"), F.lit(1).alias("w"), "requests_total", "bytes_total"
    )
    flagged = stats.select(
        F.explode("suspicious_ips").alias("ip"), F.lit(0).alias("w"),
        nothing.cast("long").alias("requests_total"), nothing.cast("long").alias("bytes_total"),
    )
    return windows.unionByName(flagged).agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("windows"),
        F.coalesce(F.sum("requests_total"), F.lit(0)).cast("long").alias("requests"),
        (F.coalesce(F.sum(F.col("bytes_total").cast("decimal(20,0)")), F.lit(0)).cast("double") / F.lit(1024.0 * 1024.0)).alias("megabytes"),
        F.count_distinct("ip").alias("suspicious_ips"),
    )


def status_share(stats: DataFrame) -> DataFrame:
    """Requests and percentage per status class over all windows, ordered by class."""
    totals = stats.select(F.explode("status_classes").alias("status_class", "count")).groupBy("status_class").agg(
        F.sum("count").cast("long").alias("count")
    )
    grand = F.sum("count").over(Window.partitionBy())
    denominator = F.when(grand == 0, F.lit(1)).otherwise(grand)
    return totals.select(
        F.row_number().over(Window.orderBy("status_class")).cast("int").alias("rank"),
        "status_class",
        "count",
        (F.lit(100.0) * F.col("count") / denominator).alias("pct"),
    )


def method_share(stats: DataFrame) -> DataFrame:
    """Requests and percentage per method over all windows, largest first.

    The percentage divides by the sum of all status class counts, which is the
    request total. Both sums come from one small table of per-key totals.
    """
    entries = stats.select(F.lit("method").alias("kind"), F.explode("methods").alias("key", "count")).unionByName(
        stats.select(F.lit("class").alias("kind"), F.explode("status_classes").alias("key", "count"))
    )
    totals = entries.groupBy("kind", "key").agg(F.sum("count").cast("long").alias("count"))
    grand = F.coalesce(F.sum(F.when(F.col("kind") == "class", F.col("count"))).over(Window.partitionBy()), F.lit(0))
    denominator = F.when(grand == 0, F.lit(1)).otherwise(grand)
    shares = totals.select("kind", F.col("key").alias("method"), "count", (F.lit(100.0) * F.col("count") / denominator).alias("pct"))
    methods = shares.where(F.col("kind") == "method")
    return methods.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("method").asc())).cast("int").alias("rank"),
        "method",
        "count",
        "pct",
    )


def top_pages(stats: DataFrame, n: int = 10) -> DataFrame:
    """The n paths with the largest summed counts over the windows' stored top paths."""
    per_path = stats.select(F.explode("top_paths").alias("path", "count")).groupBy("path").agg(
        F.sum("count").cast("long").alias("count")
    )
    ranked = top_n(per_path, [F.col("count").desc(), F.col("path").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "path", "count")


def recent_web_windows(stats: DataFrame, n: int = 10) -> DataFrame:
    """The n latest windows, oldest first: requests, IPs, kilobytes, suspicious flag."""
    latest = stats.orderBy(F.col("window_start").desc()).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy("window_start")).cast("int").alias("rank"),
        "window_start",
        "requests_total",
        "unique_ips",
        int_div(F.col("bytes_total"), F.lit(1024)).alias("kilobytes"),
        (F.size("suspicious_ips") > 0).alias("suspicious"),
    )


def suspicious_ip_list(stats: DataFrame) -> DataFrame:
    """Every distinct IP flagged suspicious in any window, ranked as strings."""
    ips = stats.select(F.explode("suspicious_ips").alias("ip")).distinct()
    ranked = global_rank(ips, [F.col("ip").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "ip")
