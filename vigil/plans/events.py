"""Queries over the common event table and the incidents correlated from it.

The event table is built from the stored topics: web alerts, database alerts,
web errors and host alerts, normalized and unioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import run
from vigil.operators import audit as A
from vigil.operators import backtrace, load
from vigil.operators import correlate as C
from vigil.operators import normalize as N
from vigil.operators import search as Q
from vigil.operators import triage as T
from vigil.operators import web as W
from vigil.plans.audit import flagged_statements
from vigil.plans.tables import topic
from vigil.plans.web import web_records
from vigil.session import configure, materialize, scratch_folder
from vigil.sources import records as R
from vigil.sources.topics import read_topic_table

# The day the stored tables cover, used as the search look-back of the registered queries.
SEARCH_AS_OF = dt.datetime(2026, 6, 10, 0, 0, tzinfo=dt.timezone.utc)
SEARCH_MINUTES = 24 * 60
SEARCH_TERMS = ("authentication", "failed")
TIMELINE_FIELD = "host"
TIMELINE_VALUE = N.DB_HOST


def host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.accepted(R.decode_host_alerts(topic(spark, data_dir, "hostalert_topic")))


def web_alerts(spark: SparkSession, data_dir: str, per_ip: bool = False) -> DataFrame:
    return W.web_alerts(web_records(spark, data_dir), per_ip=per_ip)


def db_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.db_alerts(flagged_statements(spark, data_dir))


def normalize_web_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_web_alerts(web_alerts(spark, data_dir))


def normalize_db_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_db_alerts(db_alerts(spark, data_dir))


def normalize_web_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_web_errors(web_records(spark, data_dir))


def normalize_host_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_host_alerts(host_alerts(spark, data_dir))


def events(spark: SparkSession, data_dir: str, per_ip: bool = False) -> DataFrame:
    """The event table: every source normalized, with ``event_date``."""
    return N.normalize(
        web_alerts=web_alerts(spark, data_dir, per_ip),
        db_alerts=db_alerts(spark, data_dir),
        web=web_records(spark, data_dir),
        host_alerts=host_alerts(spark, data_dir),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.ingest_counts(
        web_alerts(spark, data_dir),
        db_alerts(spark, data_dir),
        R.decode_web(topic(spark, data_dir, "weblog_topic")),
        R.decode_host_alerts(topic(spark, data_dir, "hostalert_topic")),
    )


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.search_events(events(spark, data_dir), SEARCH_AS_OF, SEARCH_MINUTES)


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.search_text(events(spark, data_dir), SEARCH_TERMS)


def entity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.entity_timeline(events(spark, data_dir), TIMELINE_FIELD, TIMELINE_VALUE)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.event_counts(events(spark, data_dir))


def top_alert_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_alert_ips(events(spark, data_dir))


def recon_to_exfil(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.recon_to_exfil(events(spark, data_dir))


def recon_to_exfil_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """recon_to_exfil over events whose web alerts carry the IP of each hit."""
    return C.recon_to_exfil(events(spark, data_dir, per_ip=True))


def multi_source_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.multi_source_critical(events(spark, data_dir))


def sustained_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sustained_attack(events(spark, data_dir))


def sustained_attack_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """sustained_attack over events whose web alerts carry the IP of each hit."""
    return C.sustained_attack(events(spark, data_dir, per_ip=True))


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lateral_movement(events(spark, data_dir))


def file_integrity_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.file_integrity_burst(events(spark, data_dir))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incidents of the five correlation rules.

    Alert events feed the rules' counts, evidence and recon IPs, so they are
    computed once into the checkpoint folder when the session names one. No rule
    looks at single web errors.
    """
    alerts = N.normalize(
        web_alerts=web_alerts(spark, data_dir), db_alerts=db_alerts(spark, data_dir), host_alerts=host_alerts(spark, data_dir)
    )
    return C.correlate(materialize(alerts))


def correlation_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that other look-backs and minimums would raise over the recorded drills."""
    drills = W.web_alerts(web_records(spark, data_dir, "drill_web_topic"), per_ip=True)
    return C.threshold_sweep(N.normalize(web_alerts=drills, host_alerts=host_alerts(spark, data_dir)))


def incident_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of the recorded drills, merged into cases by the incident job."""
    configure(spark)
    drill, audited, host = (f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("drill_web_topic", "drill_audit_topic", "hostalert_topic"))
    return run.incident_cases(spark, drill, audited, host, scratch_folder(spark))


def dump_backtrace(spark: SparkSession, data_dir: str) -> DataFrame:
    """What came before each full table read of the recorded drills."""
    return backtrace.dump_backtrace(flagged_statements(spark, data_dir, "drill_audit_topic"), web_records(spark, data_dir, "drill_web_topic"))


def partition_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and hot key of every partition of the four topics, minute by minute."""
    configure(spark)
    names = ("weblog_topic", "shop_topic", "audit_topic", "hostalert_topic")
    return load.hot_keys(read_topic_table(spark, *(f"{data_dir.rstrip('/')}/{name}.parquet" for name in names)))


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that the stored shop, web and audit topics give."""
    configure(spark)
    sources = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("shop_topic", "weblog_topic", "audit_topic")]
    return run.publish_results(spark, *sources, scratch_folder(spark))


def event_table_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after the normalization job ran twice over the same topics."""
    configure(spark)
    sources = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("weblog_topic", "audit_topic", "hostalert_topic")]
    folder = scratch_folder(spark)
    for _ in range(2):
        table = run.event_normalization(spark, *sources, f"{folder}/out", f"{folder}/checkpoints")
    return table


def evidence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.evidence_rows(incidents(spark, data_dir))


def severity_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        T.severity_tally(web_alerts(spark, data_dir), "web", T.ALERT_LEVELS)
        .unionByName(T.severity_tally(db_alerts(spark, data_dir), "db", T.ALERT_LEVELS))
        .unionByName(T.severity_tally(incidents(spark, data_dir), "incident", T.INCIDENT_LEVELS))
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.explain_alerts(db_alerts(spark, data_dir), "db", F.col("window_start")).unionByName(
        T.explain_alerts(incidents(spark, data_dir), "incident", F.col("ts"))
    )
