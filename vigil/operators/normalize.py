"""Normalization of web alerts, database alerts, web errors and host alerts
into one event schema, stored by UTC day and searched by analysts.

Event: ts, source_type, severity, rule, description, ip_source, user, host,
tags, raw. Unknown strings are empty, never null; raw is the source record or
alert as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["ts", "source_type", "severity", "rule", "description", "ip_source", "user", "host", "tags", "raw"]
EVIDENCE_FIELDS = ["ts", "source_type", "severity", "rule", "description", "ip_source", "user", "host"]

DB_HOST = "postgres-lab"

# JSON text of an alert: every column, nulls written out, times in UTC ISO 8601.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}


def alert_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def _event(ts, source, severity, rule, description, ip, user, host, tags, raw) -> list[Column]:
    return [
        ts.alias("ts"),
        F.lit(source).alias("source_type"),
        severity.alias("severity"),
        rule.alias("rule"),
        description.alias("description"),
        ip.alias("ip_source"),
        user.alias("user"),
        host.alias("host"),
        tags.cast("array<string>").alias("tags"),
        raw.alias("raw"),
    ]


def normalize_web_alerts(alerts: DataFrame) -> DataFrame:
    """Web detection alerts as ``security`` events stamped at their window start."""
    return alerts.select(
        *_event(
            F.col("window_start"),
            "security",
            F.coalesce(F.col("severity"), F.lit("MEDIUM")),
            F.coalesce(F.col("rule"), F.lit("UNKNOWN")),
            _text(F.col("description")),
            _text(F.col("ip")),
            F.lit(""),
            F.lit(""),
            F.array(F.lit("web"), F.lit("soc")),
            alert_json(alerts),
        )
    )


def normalize_db_alerts(alerts: DataFrame, host: str = DB_HOST) -> DataFrame:
    """Database alerts as ``db`` events; the alert's tables follow the tags."""
    tags = F.concat(F.array(F.lit("database"), F.lit("dlp")), F.coalesce(F.col("tables"), F.array().cast("array<string>")))
    return alerts.select(
        *_event(
            F.col("window_start"),
            "db",
            F.coalesce(F.col("severity"), F.lit("MEDIUM")),
            F.coalesce(F.col("rule"), F.lit("UNKNOWN")),
            _text(F.col("description")),
            F.lit(""),
            _text(F.col("user_db")),
            F.lit(host),
            tags,
            alert_json(alerts),
        )
    )


def normalize_web_errors(web: DataFrame) -> DataFrame:
    """Requests with status 400 or more as ``web`` events; 5xx are HIGH, 4xx MEDIUM."""
    errors = web.where(F.col("status") >= 400)
    return errors.select(
        *_event(
            F.col("ts"),
            "web",
            F.when(F.col("status") >= 500, F.lit("HIGH")).otherwise(F.lit("MEDIUM")),
            F.concat(F.lit("HTTP_"), F.col("status").cast("string")),
            F.format_string("%s %s -> %d", F.col("method"), F.col("path"), F.col("status")),
            F.col("ip"),
            F.lit(""),
            F.lit(""),
            F.array(F.lit("web"), F.lit("http"), F.lower(F.col("method"))),
            F.col("raw"),
        )
    )


def severity_band(level: Column) -> Column:
    """Host rule level to severity: 10+ CRITICAL, 7-9 HIGH, 4-6 MEDIUM, else INFO."""
    lv = F.coalesce(level, F.lit(1))
    return (
        F.when(lv >= 10, F.lit("CRITICAL"))
        .when(lv >= 7, F.lit("HIGH"))
        .when(lv >= 4, F.lit("MEDIUM"))
        .otherwise(F.lit("INFO"))
    )


def normalize_host_alerts(host_alerts: DataFrame) -> DataFrame:
    """Decoded host intrusion alerts as ``wazuh`` events."""
    tags = F.concat(F.array(F.lit("wazuh"), F.lit("hids")), F.coalesce(F.col("rule_groups"), F.array().cast("array<string>")))
    return host_alerts.select(
        *_event(
            F.col("ts"),
            "wazuh",
            severity_band(F.col("rule_level")),
            F.concat(F.lit("WAZUH_"), F.coalesce(F.col("rule_id"), F.lit("UNKNOWN"))),
            _text(F.col("rule_description")),
            F.coalesce(F.col("srcip"), F.col("agent_ip"), F.lit("")),
            _text(F.col("dstuser")),
            _text(F.col("agent_name")),
            tags,
            F.col("raw"),
        )
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC day of ``ts``, the event table's partition column."""
    return events.withColumn("event_date", F.to_date(F.col("ts")))


def normalize(
    web_alerts: DataFrame | None = None,
    db_alerts: DataFrame | None = None,
    web: DataFrame | None = None,
    host_alerts: DataFrame | None = None,
    db_host: str = DB_HOST,
) -> DataFrame:
    """Union, duplicates kept, of every given source mapped to the event schema."""
    parts = []
    if web_alerts is not None:
        parts.append(normalize_web_alerts(web_alerts))
    if db_alerts is not None:
        parts.append(normalize_db_alerts(db_alerts, db_host))
    if web is not None:
        parts.append(normalize_web_errors(web))
    if host_alerts is not None:
        parts.append(normalize_host_alerts(host_alerts))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return with_event_date(out)


def ingest_counts(
    web_alerts: DataFrame, db_alerts: DataFrame, web_decoded: DataFrame, host_decoded: DataFrame
) -> DataFrame:
    """Indexed, skipped and rejected records per source.

    ``web_decoded`` and ``host_decoded`` are decoder outputs with their
    ``reason`` column, so every topic record is counted exactly once.
    """
    ok = F.col("reason").isNull()
    web = web_decoded.agg(
        F.lit("web").alias("source_type"),
        F.count_if(ok & (F.col("status") >= 400)).alias("indexed"),
        F.count_if(ok & (F.col("status") < 400)).alias("skipped"),
        F.count_if(~ok).alias("rejected"),
    )
    host = host_decoded.agg(
        F.lit("wazuh").alias("source_type"),
        F.count_if(ok).alias("indexed"),
        F.lit(0).cast("long").alias("skipped"),
        F.count_if(~ok).alias("rejected"),
    )
    security = web_alerts.agg(
        F.lit("security").alias("source_type"),
        F.count(F.lit(1)).alias("indexed"),
        F.lit(0).cast("long").alias("skipped"),
        F.lit(0).cast("long").alias("rejected"),
    )
    db = db_alerts.agg(
        F.lit("db").alias("source_type"),
        F.count(F.lit(1)).alias("indexed"),
        F.lit(0).cast("long").alias("skipped"),
        F.lit(0).cast("long").alias("rejected"),
    )
    return security.unionByName(db).unionByName(web).unionByName(host)


def stored_counts(events: DataFrame, records: DataFrame, rejects: DataFrame) -> DataFrame:
    """What ``ingest_counts`` gives, counted in the stored events, so that no record is decoded again.

    ``records`` and ``rejects`` have one row per topic record and per rejected one,
    with the ``source_type`` of its events. Records in neither were skipped.
    """
    sources = events.sparkSession.createDataFrame([(name,) for name in ("security", "db", "web", "wazuh")], "source_type string")
    rows = sources.select("source_type", F.lit("source").alias("what"))
    for name, part in (("event", events), ("record", records), ("reject", rejects)):
        rows = rows.union(part.select("source_type", F.lit(name)))
    n = {name: F.count_if(F.col("what") == name) for name in ("event", "record", "reject")}
    skipped = F.greatest(n["record"] - n["event"] - n["reject"], F.lit(0).cast("long"))
    return rows.groupBy("source_type").agg(n["event"].alias("indexed"), skipped.alias("skipped"), n["reject"].alias("rejected"))
