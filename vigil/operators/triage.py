"""Analyst triage over alerts and incidents: tallies, explanations, evidence
rows and the IPs worth looking at first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.ranking import top_n

ALERT_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
INCIDENT_LEVELS = ("CRITICAL", "HIGH", "MEDIUM")

# Short analyst explanations per rule.
RULE_CATALOG = {
    "TABLE_DUMP": "A full read of a sensitive business table: check whether the export was expected.",
    "UNAUTHORIZED_DDL": "A schema or rights change by an account that is not an administrator.",
    "DB_RECON": "A probe of the system catalog, typical of mapping the database before an attack.",
    "HIGH_QUERY_VOLUME": "An account sent an unusual number of statements in a few seconds.",
    "HIGH_ROWS_RETURNED": "An account read an unusual number of rows in a few seconds.",
    "MULTI_TABLE_ACCESS": "An account touched several sensitive tables in a few seconds.",
    "RECON_TO_EXFIL": "Web probing and a sensitive table dump happened close together: a possible intrusion path.",
    "MULTI_SOURCE_CRITICAL": "Web and database detections both raised critical alerts at the same time.",
    "SUSTAINED_ATTACK": "One source IP triggered several distinct web rules: an ongoing attack.",
}
FALLBACK = "No explanation in the catalog for this rule: review the evidence."


def severity_tally(alerts: DataFrame, stream: str, levels: Sequence[str]) -> DataFrame:
    """Count of alerts per listed severity, zeros included; other severities are ignored."""
    counts = alerts.agg(*[F.count_if(F.col("severity") == lv).alias(f"c{i}") for i, lv in enumerate(levels)])
    rows = F.array(
        *[F.struct(F.lit(lv).alias("severity"), F.col(f"c{i}").alias("count")) for i, lv in enumerate(levels)]
    )
    return counts.select(F.lit(stream).alias("stream"), F.inline(rows))


def tally_from_counts(counts: DataFrame, stream: str, levels: Sequence[str]) -> DataFrame:
    """The tally rows from per-severity counts (``severity, count``), zeros included."""
    sums = counts.agg(
        *[F.coalesce(F.sum(F.when(F.col("severity") == lv, F.col("count"))), F.lit(0)).cast("long").alias(f"c{i}")
          for i, lv in enumerate(levels)]
    )
    rows = F.array(
        *[F.struct(F.lit(lv).alias("severity"), F.col(f"c{i}").alias("count")) for i, lv in enumerate(levels)]
    )
    return sums.select(F.lit(stream).alias("stream"), F.inline(rows))


def explain_alerts(
    alerts: DataFrame, stream: str, ts: Column, catalog: Mapping[str, str] = RULE_CATALOG, fallback: str = FALLBACK
) -> DataFrame:
    """Attach the catalog's explanation of each alert's rule, else the fallback.

    The catalog is a literal map inside the expression, so no join is needed.
    """
    entries = F.create_map(*[x for k, v in catalog.items() for x in (F.lit(k), F.lit(v))])
    text = F.element_at(entries, F.col("rule")) if catalog else F.lit(None).cast("string")
    return alerts.select(
        F.lit(stream).alias("stream"),
        ts.alias("ts"),
        "rule",
        "severity",
        F.coalesce(text, F.lit(fallback)).alias("explanation"),
        text.isNotNull().alias("in_catalog"),
    )


def evidence_rows(incidents: DataFrame, n: int = 4) -> DataFrame:
    """The first ``n`` evidence events of each incident, numbered, with a display actor."""
    exploded = incidents.select(
        F.col("ts").alias("incident_ts"),
        F.col("rule").alias("incident_rule"),
        F.col("context.ip").alias("incident_ip"),
        F.greatest(F.size("evidence") - F.lit(n), F.lit(0)).cast("int").alias("more"),
        F.posexplode(F.slice("evidence", 1, n)).alias("pos", "e"),
    )
    actor = (
        F.when(F.col("e.ip_source") != "", F.col("e.ip_source"))
        .when(F.col("e.user") != "", F.col("e.user"))
        .otherwise(F.lit("?"))
    )
    return exploded.select(
        "incident_ts",
        "incident_rule",
        "incident_ip",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.ts").alias("ts"),
        F.col("e.source_type").alias("source_type"),
        F.col("e.rule").alias("rule"),
        actor.alias("actor"),
        "more",
    )


def top_alert_ips(events: DataFrame, n: int = 20) -> DataFrame:
    """Source IPs ranked by their HIGH and CRITICAL events across all sources."""
    qualifying = events.where(F.col("severity").isin("HIGH", "CRITICAL") & (F.col("ip_source") != ""))
    per_ip = qualifying.groupBy(F.col("ip_source").alias("ip")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.array_sort(F.collect_set("source_type")).alias("sources"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    ranked = top_n(per_ip, [F.col("events").desc(), F.col("ip").asc()], n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "ip", "events", "critical", "sources", "rules", "first_ts", "last_ts"
    )
