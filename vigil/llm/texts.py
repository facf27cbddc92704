"""Python work on whole texts, a batch of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send texts to Python in batches of at most ``rows``; the default suits rows of a few numbers.

    This is a setting of the session. A lower one stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """What ``run`` makes of (doc_id, text) frames, as doc_id and ``columns``.

    Ids travel as strings: pandas would round large whole numbers beside nulls.
    """
    out = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, f"doc_id string, {columns}")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))
