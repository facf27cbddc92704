"""How evenly a topic's partitions are loaded, and which keys are to blame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hot_keys(records: DataFrame) -> DataFrame:
    """Records, share of the topic and most frequent key of each partition in each minute.

    Null, empty and undecodable keys count as records but are never the hot key.
    Of equally frequent keys the first in byte order is named. Records are added
    up per key before they meet, so a hot key moves one row per task.
    """
    key = F.col("key").cast("string")
    place = ["topic", "partition", F.date_trunc("minute", "timestamp").alias("minute")]
    named = F.when((key != "") & F.is_valid_utf8(key), key).alias("name")
    per_key = records.groupBy(*place, named).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("less"), "name")))
    loads = per_key.groupBy("topic", "partition", "minute").agg(F.sum("n").alias("records"), first.alias("hot"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic", "minute"))
    return loads.select(
        "topic", "partition", "minute", "records", share.alias("topic_share"), F.col("hot.name").alias("hot_key"),
        F.coalesce(-F.col("hot.less"), F.lit(0)).alias("hot_records"),
    )
