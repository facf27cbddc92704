"""Topic records as a broker reader returns them.

A topic record has ``topic, key, value, partition, offset, timestamp``; the
value is bytes holding one JSON object. Stored topic tables (Parquet with the
same columns) and live Kafka topics give the same DataFrame, batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "topic STRING, key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
TOPIC_COLUMNS = ["topic", "key", "value", "partition", "offset", "timestamp"]


def read_topic_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Bounded, repeatable read of stored topic tables."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(*paths)


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic folder read as a stream, new files becoming new micro-batches.

    A path ending in ``.parquet`` may be one file or a folder of files. It is read
    as a pattern that matches only itself, since a stream takes a file no other way.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet"):
        return reader.parquet(stripped.removesuffix(".parquet") + "[.]parquet")
    return reader.parquet(path)


def read_topics(
    spark: SparkSession,
    topics: Sequence[str],
    bootstrap_servers: str,
    starting: str = "latest",
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics, from the latest or earliest offsets.

    A batch read (``streaming=False``) replays the topics from ``starting`` to
    the latest offsets and commits nothing. Needs the Kafka connector on the
    classpath.
    """
    source = spark.readStream if streaming else spark.read
    reader = (
        source.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    return reader.load().select(*TOPIC_COLUMNS)


def replay_topic(spark: SparkSession, topic: str, bootstrap_servers: str) -> DataFrame:
    """Bounded read of a whole Kafka topic, earliest to latest, committing no offset."""
    return read_topics(spark, [topic], bootstrap_servers, starting="earliest", streaming=False)


def keyed_json(df: DataFrame, key_col: str, value_cols: Sequence[str] | None = None) -> DataFrame:
    """Records ready to publish: ``key`` text and ``value`` one JSON object per row.

    Null fields are left out of the JSON, so a record carries only the fields
    its rule sets.
    """
    cols = list(value_cols) if value_cols else df.columns
    return df.select(
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct(*cols)).alias("value"),
    )


def messages(df: DataFrame, topic: str, key: Column) -> DataFrame:
    """One message (topic, key, value) per row; the value is the row as JSON, without its null columns."""
    return df.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def unpublished(wanted: DataFrame, published: DataFrame) -> DataFrame:
    """Messages that a topic lacks: of equal ones, as many as are missing."""
    columns = ["topic", "key", "value"]
    counted = wanted.groupBy(*columns).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("had"))
    had = published.groupBy(*columns).agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("had"))
    missing = counted.union(had).groupBy(*columns).agg((F.sum("n") - F.sum("had")).alias("missing")).where("missing > 0")
    return missing.select(*columns, F.explode(F.sequence(F.lit(1), "missing"))).select(*columns)


def write_topic(df: DataFrame, topic: str, key_col: str, bootstrap_servers: str) -> None:
    """Publish rows of a batch DataFrame to a Kafka topic as keyed JSON."""
    (
        keyed_json(df, key_col)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_keyed_files(df: DataFrame, path: str, key_col: str, mode: str = "append") -> None:
    """Publish rows as keyed JSON records to a Parquet folder with a topic's key and value."""
    keyed_json(df, key_col).write.mode(mode).parquet(path)
