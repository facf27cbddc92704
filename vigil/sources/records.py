"""Decoders from topic records to typed rows.

Each decoder returns one row per input record with the typed fields and a
``reason`` column: null for an accepted record, else why it was set apart.
``accepted`` and ``rejected`` split that result, so a record is decoded once
and accepted plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.json import get_int, get_number, get_text, get_text_array, object_of
from vigil.functions.text import BLANK
from vigil.functions.time import parse_apache_time, parse_iso_time

NOT_JSON_OBJECT = "value is not a UTF-8 JSON object"


def _with_object(records: DataFrame) -> DataFrame:
    return records.select(
        "partition", "offset", "timestamp", "key", "value", object_of(F.col("value")).alias("_v")
    )


def _once(df: DataFrame, *cols: Column) -> DataFrame:
    """Evaluate ``cols`` exactly once per row.

    The columns are produced by a one-element ``inline``. A generator is a
    boundary the optimizer does not copy expressions across, so later filters
    on the decoded fields (such as ``reason IS NULL``) cannot be pushed down
    as repeated JSON parses.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows that decoded, without the reason column."""
    return decoded.where(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Set-aside records: partition, offset and why."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, text in checks:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def decode_web(records: DataFrame) -> DataFrame:
    """Web request records: ip, method, path and integer status are required.

    Event time is the value's ``ts`` (access-log format, converted to UTC),
    else the broker timestamp. ``bytes`` defaults to 0 and ``ua`` to empty.
    ``raw`` keeps the value text for the event table.
    """
    v = F.col("_v")
    df = _once(
        _with_object(records),
        F.col("partition"),
        F.col("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("timestamp"),
        v.isNull().alias("_bad"),
        parse_apache_time(get_text(v, "$.ts")).alias("_ts"),
        get_text(v, "$.ip").alias("ip"),
        get_text(v, "$.method").alias("method"),
        get_text(v, "$.path").alias("path"),
        get_int(v, "$.status").try_cast("int").alias("status"),
        F.coalesce(get_int(v, "$.bytes"), F.lit(0)).alias("bytes"),
        F.coalesce(get_text(v, "$.ua"), F.lit("")).alias("ua"),
        F.when(v.isNotNull(), F.col("value").cast("string")).alias("raw"),
    )
    reason = _first_reason(
        (F.col("_bad"), NOT_JSON_OBJECT),
        (F.col("ip").isNull(), "ip missing or not text"),
        (F.col("method").isNull(), "method missing or not text"),
        (F.col("path").isNull(), "path missing or not text"),
        (F.col("status").isNull(), "status missing or not an integer"),
    )
    return df.select(
        "partition",
        "offset",
        "key",
        F.coalesce("_ts", "timestamp").alias("ts"),
        "timestamp",
        F.col("_ts").isNull().alias("ts_from_record"),
        "ip",
        "method",
        "path",
        "status",
        "bytes",
        "ua",
        "raw",
        reason.alias("reason"),
    )


WEB_RECORD_COLUMNS = [
    "partition", "offset", "key", "ts", "ts_from_record", "ip", "method", "path", "status", "bytes", "ua",
]


def decode_shop(records: DataFrame) -> DataFrame:
    """Shop events: a text ``action`` is required; the user id comes from the key.

    A null or empty key gives user ``unknown``. ``price`` is a JSON number,
    else 0. Event time is the value's ISO 8601 ``ts``, else the broker
    timestamp.
    """
    v = F.col("_v")
    key = F.col("key").cast("string")
    df = _once(
        _with_object(records),
        F.col("partition"),
        F.col("offset"),
        F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key).alias("user_id"),
        get_text(v, "$.event_id").alias("event_id"),
        get_text(v, "$.session_id").alias("session_id"),
        get_text(v, "$.page").alias("page"),
        get_text(v, "$.action").alias("action"),
        F.coalesce(get_number(v, "$.price"), F.lit(0.0)).alias("price"),
        F.coalesce(parse_iso_time(get_text(v, "$.ts")), F.col("timestamp")).alias("ts"),
        F.col("timestamp"),
        v.isNull().alias("_bad"),
    )
    reason = _first_reason(
        (F.col("_bad"), NOT_JSON_OBJECT),
        (F.col("action").isNull(), "action missing or not text"),
    )
    return df.select(
        "partition", "offset", "user_id", "event_id", "session_id", "page", "action", "price", "ts",
        "timestamp", reason.alias("reason"),
    )


def decode_audit(records: DataFrame, labels: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Audited SQL statements, with defaults for absent fields.

    user_db ``unknown``, query_text and ip_source empty, rows_returned 0;
    query_type is the value's, else the upper-cased first word of the text,
    else empty. Event time is the value's ISO 8601 ``ts``, else the broker
    timestamp. ``labels`` names further text fields to keep, each with its default.
    """
    v = F.col("_v")
    df = _once(
        _with_object(records),
        *[F.coalesce(get_text(v, f"$.{name}"), F.lit(default)).alias(name) for name, default in labels.items()],
        F.col("partition"),
        F.col("offset"),
        F.coalesce(parse_iso_time(get_text(v, "$.ts")), F.col("timestamp")).alias("ts"),
        F.coalesce(get_text(v, "$.user_db"), F.lit("unknown")).alias("user_db"),
        F.coalesce(get_text(v, "$.ip_source"), F.lit("")).alias("ip_source"),
        F.coalesce(get_text(v, "$.query_text"), F.lit("")).alias("query_text"),
        get_text(v, "$.query_type").alias("_qt"),
        F.coalesce(get_int(v, "$.rows_returned"), F.lit(0)).alias("rows_returned"),
        get_int(v, "$.duration_ms").alias("duration_ms"),
        v.isNull().alias("_bad"),
    )
    first_word = F.upper(F.regexp_extract("query_text", f"^[{BLANK}]*([^{BLANK}]+)", 1))
    return df.select(
        "partition",
        "offset",
        "ts",
        "user_db",
        "ip_source",
        "query_text",
        F.coalesce("_qt", first_word).alias("query_type"),
        "rows_returned",
        "duration_ms",
        *labels,
        F.when(F.col("_bad"), F.lit(NOT_JSON_OBJECT)).alias("reason"),
    )


def decode_host_alerts(records: DataFrame) -> DataFrame:
    """Host intrusion alerts flattened to typed columns.

    Event time is the value's ``timestamp`` (ISO 8601 with offset), else the
    broker timestamp. ``raw`` keeps the value text.
    """
    v = F.col("_v")
    df = _once(
        _with_object(records),
        F.col("partition"),
        F.col("offset"),
        F.coalesce(parse_iso_time(get_text(v, "$.timestamp")), F.col("timestamp")).alias("ts"),
        get_text(v, "$.rule.id").alias("rule_id"),
        get_text(v, "$.rule.description").alias("rule_description"),
        get_int(v, "$.rule.level").alias("rule_level"),
        get_text_array(v, "$.rule.groups").alias("rule_groups"),
        get_text(v, "$.agent.name").alias("agent_name"),
        get_text(v, "$.agent.ip").alias("agent_ip"),
        get_text(v, "$.data.srcip").alias("srcip"),
        get_text(v, "$.data.dstuser").alias("dstuser"),
        F.when(v.isNotNull(), F.col("value").cast("string")).alias("raw"),
        F.when(v.isNull(), F.lit(NOT_JSON_OBJECT)).alias("reason"),
    )
    return df
