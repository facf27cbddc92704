"""Shop events: per-window statistics and per-action counts, and their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.frames import shared
from vigil.functions.time import tumbling

WINDOW = "10 seconds"


def _cents(total: Column) -> Column:
    # Prices are summed as exact decimals and the total is rounded half-up to the cent.
    return F.round(total, 2).cast("double")


def shop_window_facts(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Per-window facts from one aggregation of decoded shop events.

    ``action`` facts count each action's events and sum their price;
    ``user`` facts list the window's distinct users. A price of 10^22 or more is
    no amount and adds nothing.
    """
    dims = F.array(
        F.struct(F.lit("action").alias("kind"), F.col("action").alias("key"), F.col("price").try_cast("decimal(28,6)").alias("p")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("key"), F.lit(0).cast("decimal(28,6)").alias("p")),
    )
    exploded = events.select(tumbling(F.col("ts"), size).alias("window"), F.explode(dims).alias("d"))
    facts = exploded.groupBy("window", F.col("d.kind").alias("kind"), F.col("d.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("d.p").alias("revenue")
    )
    return shared(
        facts.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "kind", "key", "n",
            "revenue",
        )
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Facts of the same windows, gathered from several lots of events, as if from one.

    ``since``, the lot that first brought the window, is the earliest.
    """
    return facts.groupBy("window_start", "window_end", "kind", "key").agg(
        F.sum("n").alias("n"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"), F.min("since").alias("since")
    )


def shop_stats_from_facts(facts: DataFrame) -> DataFrame:
    """One row per window: events_total, unique_users, revenue, by_action."""
    is_action = F.col("kind") == "action"
    entries = F.collect_list(F.when(is_action, F.struct(F.col("key"), F.col("n"))))
    return facts.groupBy("window_start", "window_end").agg(
        F.sum(F.when(is_action, F.col("n"))).cast("long").alias("events_total"),
        F.count_if(F.col("kind") == "user").alias("unique_users"),
        _cents(F.coalesce(F.sum(F.when(is_action, F.col("revenue"))), F.lit(0))).alias("revenue"),
        F.map_from_entries(F.array_sort(entries)).alias("by_action"),
    )


def shop_window_stats(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Event count, exact distinct users, revenue over all actions and count per action."""
    return shop_stats_from_facts(shop_window_facts(events, size))


def shop_action_counts(events: DataFrame, size: str = WINDOW) -> DataFrame:
    """Events per (window, action), action exactly as sent."""
    return (
        events.groupBy(tumbling(F.col("ts"), size).start.alias("window_start"), "action")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def action_counts_from_stats(stats: DataFrame) -> DataFrame:
    """The per-action table: by_action unnested to (window_start, action, count)."""
    return stats.select("window_start", F.explode("by_action").alias("action", "count"))


def window_table(stats: DataFrame) -> DataFrame:
    """The window table: statistics without the per-action map."""
    return stats.select("window_start", "window_end", "events_total", "unique_users", "revenue")


# ------------------------------------------------------------------ reports


def shop_summary(windows: DataFrame, *more: Column) -> DataFrame:
    """Stored windows, total events and total revenue, and ``more`` aggregates; zeros on empty input."""
    return windows.agg(
        F.count(F.lit(1)).alias("windows"),
        F.coalesce(F.sum("events_total"), F.lit(0)).cast("long").alias("events"),
        _cents(F.coalesce(F.sum(F.col("revenue").cast("decimal(36,2)")), F.lit(0))).alias("revenue"),
        *more,
    )


def action_share(action_counts: DataFrame) -> DataFrame:
    """Total and percentage of all counted events per action, largest first.

    The per-action totals are tiny (one row per distinct action), so the
    share and rank are window functions over that small result.
    """
    totals = action_counts.groupBy("action").agg(F.sum("count").cast("long").alias("total"))
    everything = Window.partitionBy()
    grand = F.sum("total").over(everything)
    denominator = F.when(grand == 0, F.lit(1)).otherwise(grand)
    ranked = totals.select(
        F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("action").asc())).cast("int").alias("rank"),
        "action",
        "total",
        (F.lit(100.0) * F.col("total") / denominator).alias("pct"),
    )
    return ranked


def latest_shop_windows(windows: DataFrame, n: int = 10) -> DataFrame:
    """The n newest windows, rank 1 for the newest."""
    latest = windows.orderBy(F.col("window_start").desc()).limit(n)
    return latest.select(
        F.row_number().over(Window.orderBy(F.col("window_start").desc())).cast("int").alias("rank"),
        "window_start",
        "events_total",
        "unique_users",
        "revenue",
    )


def shop_sessions(events: DataFrame) -> DataFrame:
    """One row per visit (user and session): duration, pages, cart additions, purchases, revenue.

    Records that share an event_id are deliveries of one event; the first to
    arrive counts. Records without one all count, each in a group of its own.
    """
    own = F.when(F.col("event_id").isNull(), F.struct("partition", "offset"))
    event = F.struct("user_id", "session_id", "page", "action", "price", "ts")
    first = F.min_by(event, F.struct("timestamp", "partition", "offset"))
    once = events.groupBy("event_id", own.alias("own")).agg(first.alias("e")).select("e.*")
    return once.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("page").alias("pages"),
        F.count_if(F.col("action") == "add_to_cart").alias("cart_adds"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
        _cents(F.coalesce(F.sum(F.col("price").try_cast("decimal(28,6)")), F.lit(0))).alias("revenue"),
    )
