"""Ranks and bounded top-n without pulling a group or a whole result into one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rn") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1 in ``name``.

    The filter on the row number is planned as a group limit that also runs
    before the shuffle, so a hot group sends at most ``n`` rows per input
    partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, ranked from 1.

    Planned as a per-partition top-n with a final merge; the rank is numbered
    over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row by ``order`` from 1, without one task ranking everything.

    Rows are range-partitioned by the order, numbered within their partition,
    and shifted by the row count of all earlier partitions (a table of one row
    per partition, broadcast). A row id breaks ties last, so many identical
    rows are spread over several ranges instead of one; their relative order
    is immaterial. The numbered rows are persisted and read for both the
    counts and the ranks: two computations would sample different ranges.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    full = list(order) + [F.col("_tie").asc()]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n, *full).withColumn("_pid", F.spark_partition_id())
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*full))).persist(StorageLevel.MEMORY_AND_DISK)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("long")).drop(
        "_pid", "_rn", "_off", "_tie"
    )


@contextmanager
def numbered(df: DataFrame, name: str, first: int = 1) -> Iterator[DataFrame]:
    """``df`` with a number of its own for every row, from ``first`` on and without gaps, in no set order.

    Rows are counted per partition and shifted by the earlier partitions' counts,
    so none moves. They are kept in the executors' storage while the block runs.
    """
    row = F.monotonically_increasing_id()
    placed = df.withColumn("_part", F.shiftright(row, 33)).withColumn("_row", row.bitwiseAND((1 << 33) - 1)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
        number = (F.col("_start") + F.col("_row") + first).cast("long").alias(name)
        yield placed.join(F.broadcast(starts), "_part").select(number, *df.columns)
    finally:
        placed.unpersist()
