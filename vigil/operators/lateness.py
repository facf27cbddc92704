"""What a streaming job would lose to late records, by the lateness it allows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.time import tumbling
from vigil.session import materialize

ALLOWANCES = (0, 10, 60, 600, 3600, 21600)
ARRIVAL = ("timestamp", "partition", "offset")


def with_highest_before(rows: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the highest ``value`` of all rows before each one, null for the first.

    Rows are cut into ranges of the order. Each range starts from the highest value of
    all earlier ranges, found from one row a range, so no task reads more than its range.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(rows.repartitionByRange(tasks, *order).withColumn("_range", F.spark_partition_id()))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    highest = ranged.groupBy("_range").agg(F.max(value).alias("_highest"))
    carried = highest.select("_range", F.max("_highest").over(before(Window.orderBy("_range"))).alias("_carried"))
    own = F.max(value).over(before(Window.partitionBy("_range").orderBy(*order)))
    return ranged.withColumn("_own", own).join(F.broadcast(carried), "_range").withColumn(name, F.greatest("_own", "_carried")).drop("_range", "_own", "_carried")


def lateness_report(records: DataFrame, allowances: Sequence[int] = ALLOWANCES, size: str = "10 seconds") -> DataFrame:
    """Per allowance in seconds: records, late ones, and windows that would miss any.

    A record is late if one that arrived before it has an event time at or after the end
    of its window plus the allowance. Records arrive by broker time, partition and offset.
    """
    ordered = with_highest_before(records.select(*ARRIVAL, "ts"), ARRIVAL, "ts", "latest")
    end = tumbling(F.col("ts"), size).end
    behind = ordered.select(end.alias("end"), ((F.unix_micros("latest") - F.unix_micros(end)) / 1_000_000).alias("behind"))
    late: list[Column] = [F.count_if(F.col("behind") >= a).alias(f"late_{a}") for a in allowances]
    windows = behind.groupBy("end").agg(F.count("*").alias("records"), *late)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    sums = windows.agg(
        total("records").alias("records"),
        *(total(f"late_{a}").alias(f"late_{a}") for a in allowances),
        *(F.count_if(F.col(f"late_{a}") > 0).alias(f"hit_{a}") for a in allowances),
    )
    rows = [F.struct(F.lit(a).alias("allowance_s"), "records", F.col(f"late_{a}").alias("late"), F.col(f"hit_{a}").alias("windows_hit")) for a in allowances]
    return sums.select(F.inline(F.array(*rows)))
