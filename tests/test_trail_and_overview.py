"""The audit log, first uses by an account, and the broker overview. All records are made up for the tests."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import at, audit_statement, topic_frame
from vigil import run
from vigil.operators import audit as A
from vigil.operators import metrics as M
from vigil.plans import audit
from vigil.sources import records as R


def test_audit_log_goes_on_where_it_stopped(spark, tmp_path):
    source, out, ck = (str(tmp_path / name) for name in ("topic", "out", "ck"))
    two = audit_statement("ann", "SELECT * FROM clients JOIN contrats ON 1=1", at(1))
    topic_frame(spark, "db-queries", [two, b"cut {", audit_statement("bob", "SELECT 1", at(2))]).write.parquet(source)
    first = run.audit_trail(spark, source, out, ck).collect()
    assert sorted((r["user_db"], r["action"], r["table_name"] or "") for r in first) == [
        ("ann", "SELECT", "clients"), ("ann", "SELECT", "contrats"), ("bob", "SELECT", ""),
    ]
    assert run.audit_trail(spark, source, out, ck).count() == 3
    topic_frame(spark, "db-queries", [two, two]).write.mode("append").parquet(source)
    rows = run.audit_trail(spark, source, out, ck).collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 8))
    assert {r["id"]: r["table_name"] for r in first}.items() <= {r["id"]: r["table_name"] for r in rows}.items()
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def test_audit_log_of_a_stored_topic(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    log = audit.audit_trail(spark, folder)
    n, ids, least = log.agg(F.count("*"), F.countDistinct("id"), F.min("id")).first()
    expected = audit.flagged_statements(spark, folder).agg(F.sum(F.greatest(F.size("tables"), F.lit(1)))).first()[0]
    assert n == ids == expected and least == 1


def test_audit_log_of_a_topic_stored_as_a_folder(spark, tmp_path):
    made = [audit_statement("ann", "SELECT * FROM clients", at(k)) for k in range(4)]
    topic_frame(spark, "db-queries", made).repartition(2).write.parquet(str(tmp_path / "audit_topic.parquet"))
    assert audit.audit_trail(spark, str(tmp_path)).count() == 4


def test_first_uses_after_the_learning_period(spark):
    made = [
        audit_statement("ann", "SELECT * FROM clients", at(0)),
        audit_statement("ann", "SELECT * FROM clients JOIN paiements", at(100)),
        audit_statement("ann", "SELECT * FROM paiements", at(120)),
        audit_statement("eve", "SELECT 1", at(100)),
        audit_statement("ann", "SELECT * FROM employes", at(99)),  # arrives last, yet was learned
        audit_statement("ann", "SELECT * FROM employes", at(130)),
    ]
    flagged = A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", made))))
    found = {(r["user_db"], r["kind"], r["value"]): (r["statements"], r["known_account"]) for r in A.first_uses(flagged, at(100)).collect()}
    assert found == {("ann", "table", "paiements"): (2, True), ("eve", "ip", "10.9.9.9"): (1, False)}


def test_overview_panels_and_colours(spark):
    idle, topic = "kafka_network_socketserver_networkprocessoravgidlepercent", 'partition="{}",topic="web"'
    samples = spark.createDataFrame(
        [
            (at(1), "kafka_brokers", "{}", 1.0), (at(16), "kafka_brokers", "{}", 0.0), (at(17), "kafka_brokers", "{}", float("nan")),
            (at(1), idle, "{}", 0.5), (at(1), M.OFFSET_METRIC, f"{{{topic.format(0)}}}", 5.0), (at(1), M.OFFSET_METRIC, f"{{{topic.format(1)}}}", 7.0),
            (at(1), "kafka_log_log_size_topic_web", "{}", 9.0), (at(1), "other", "{}", 1.0), (at(400), "other", "{}", 1.0),
        ],
        "ts timestamp, metric string, labels string, value double",
    )
    rows = M.broker_overview(samples).withColumn("second", F.unix_seconds("ts") - int(at(0).timestamp())).collect()
    panels = defaultdict(dict)
    for r in rows:
        panels[r["panel"]][r["second"]] = (r["series"], r["value"], r["status"])
    assert panels["kafka_brokers"][15] == ("{}", 1.0, "green") and panels["kafka_brokers"][30] == ("{}", 0.0, "red")
    assert max(panels["kafka_brokers"]) == 315 and max(panels[idle]) == 300  # a value is shown for less than five minutes
    assert panels[idle][15] == ("{}", 50.0, "orange") and panels["messages"][15] == ("web", 12.0, "green")
    assert set(panels) == {"kafka_brokers", idle, "messages", "kafka_log_log_size_topic_web"}


@pytest.mark.parametrize("value, status", [(29.9, "red"), (30, "orange"), (69.9, "orange"), (70, "green")])
def test_panel_limits(spark, value, status):
    assert spark.range(1).select(M.Panel(red_below=30, orange_below=70).status(F.lit(value))).first()[0] == status
