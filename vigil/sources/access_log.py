"""Access-log lines in combined log format to typed web request records.

``ip - user [time] "METHOD path PROTOCOL" status size "referer" "agent"``,
matched from the start of the trimmed line; trailing text is allowed. Lines
that do not match, or whose time does not read, are set aside with their file
and line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.numbers import total
from vigil.functions.time import parse_apache_time

# Combined log format, anchored at the start: ip, ident, user, [time], "method path protocol",
# status, size, "referer", "agent".
COMBINED_LOG = r'^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+|-) "[^"]*" "([^"]*)"'

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored access-log lines: file_name, line_no, line."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all raw text files under a folder: file_name, block, row, line.

    A line ends at a line feed, a carriage return or both. Large files are read
    by many tasks, each a block; ``row`` numbers the lines of a block in order,
    with an unknown start. ``number_lines`` turns both into line numbers.
    """
    inside = folder.split(":", 1)[-1].rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring(path, F.instr(path, inside) + len(inside), F.length(path))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )


def number_lines(rows: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Replace block and row by line_no, from 1 in each file; ``all_rows`` are all lines, as stored."""
    blocks = all_rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(starts, ["file_name", "block"]).withColumn("line_no", F.col("row") + F.col("shift")).drop("block", "row", "shift")


def parse_access_log(lines: DataFrame, place: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Parse every line; ``reason`` is null for a parsed line, else why it was set aside.

    ``place`` names the columns that say where a line stands.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    # A one-element inline computes the match once per line; the optimizer does
    # not copy generator inputs into filters pushed below it.
    matched = lines.select(*place, trimmed.alias("_t")).select(
        F.inline(
            F.array(
                F.struct(
                    *map(F.col, place),
                    F.col("_t").rlike(COMBINED_LOG).alias("_ok"),
                    *[F.regexp_extract("_t", COMBINED_LOG, i).alias(f"_g{i}") for i in range(1, 8)],
                )
            )
        )
    )
    size = F.col("_g6")
    parsed = matched.select(
        *place,
        "_ok",
        F.when(F.col("_ok"), F.col("_g1")).alias("ip"),
        F.when(F.col("_ok"), parse_apache_time(F.col("_g2"))).alias("ts"),
        F.when(F.col("_ok"), F.col("_g3")).alias("method"),
        F.when(F.col("_ok"), F.col("_g4")).alias("path"),
        F.when(F.col("_ok"), F.col("_g5").try_cast("int")).alias("status"),
        F.when(F.col("_ok"), F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long"))).alias("bytes"),
        F.when(F.col("_ok"), F.col("_g7")).alias("ua"),
    )
    reason = (
        F.when(~F.col("_ok"), F.lit("line does not match the combined log format"))
        .when(F.col("ts").isNull(), F.lit("time does not read as dd/MMM/yyyy:HH:mm:ss Z"))
        .when(F.col("bytes").isNull(), F.lit("size out of range"))
    )
    return parsed.select(
        *place, "ip", "ts", "method", "path", "status", "bytes", "ua", reason.alias("reason")
    )


def parsed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: its lines, how many parsed and how many did not, bytes served, first and last time."""
    ok = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(ok).alias("parsed"),
        F.count_if(~ok).alias("rejected"),
        F.coalesce(total(F.when(ok, F.col("bytes"))), F.lit(0)).alias("bytes_total"),
        F.min(F.when(ok, F.col("ts"))).alias("first_ts"),
        F.max(F.when(ok, F.col("ts"))).alias("last_ts"),
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Parsed and rejected line counts; they add up to the number of lines."""
    ok = F.col("reason").isNull()
    return parsed.agg(F.count_if(ok).alias("parsed"), F.count_if(~ok).alias("rejected"))
