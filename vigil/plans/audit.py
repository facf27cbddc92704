"""Database audit queries over the stored SQL audit topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vigil import run
from vigil.operators import audit as A
from vigil.operators import exposure
from vigil.plans.tables import table, topic
from vigil.session import configure, materialize, scratch_folder
from vigil.sources import records as R

# Noon of the day the stored tables cover: what accounts did before is their usual behaviour.
LEARN_UNTIL = dt.datetime(2026, 6, 9, 12, 0, tzinfo=dt.timezone.utc)


def audit_records(spark: SparkSession, data_dir: str, name: str = "audit_topic") -> DataFrame:
    return R.accepted(R.decode_audit(topic(spark, data_dir, name)))


def flagged_statements(spark: SparkSession, data_dir: str, name: str = "audit_topic") -> DataFrame:
    return A.with_flags(audit_records(spark, data_dir, name))


def decode_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audited statements with defaults; rejects are set aside."""
    return audit_records(spark, data_dir)


def referenced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return flagged_statements(spark, data_dir).select("partition", "offset", "user_db", "tables")


def classify_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.classify_queries(flagged_statements(spark, data_dir))


def db_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.db_user_activity(flagged_statements(spark, data_dir))


def table_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.table_dump(flagged_statements(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "tables", "query",
        "partition", "offset",
    )


def unauthorized_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unauthorized_ddl(flagged_statements(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "query", "partition", "offset"
    )


def db_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.db_recon(flagged_statements(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "query", "partition", "offset"
    )


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.activity_from_facts(A.db_activity_facts(flagged_statements(spark, data_dir)))


def high_query_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_query_volume_from_activity(_activity(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "count"
    )


def high_rows_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_rows_returned_from_activity(_activity(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "rows"
    )


def multi_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_table_access_from_activity(_activity(spark, data_dir)).select(
        "window_start", "window_end", "severity", "rule", "description", "user_db", "tables"
    )


def db_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of the six database rules."""
    return A.db_alerts(flagged_statements(spark, data_dir))


def db_user_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = flagged_statements(spark, data_dir)
    return A.db_user_day_profile(flagged, A.db_alerts(flagged))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log that the stored audit topic fills."""
    configure(spark)
    folder = scratch_folder(spark)
    return run.audit_trail(spark, f"{data_dir.rstrip('/')}/audit_topic.parquet", f"{folder}/out", f"{folder}/checkpoints")


def new_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and tables that accounts first use in the second half of the day."""
    return A.first_uses(flagged_statements(spark, data_dir), LEARN_UNTIL)


def detection_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each traffic scenario's statements that every database rule catches."""
    decoded = R.decode_audit(topic(spark, data_dir, "audit_topic"), {"scenario": "unknown"})
    return A.detection_by_scenario(A.with_flags(R.accepted(decoded)))


def breach_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and employees whose data full table reads exposed."""
    reads = materialize(A.full_reads(flagged_statements(spark, data_dir)).select("ts", "hit_tables"))
    return exposure.breach_exposure(
        reads, exposure.held_rows(*(table(spark, data_dir, name) for name in ("client_accounts", "paiements", "contrats", "employes")))
    )
