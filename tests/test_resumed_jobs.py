"""Jobs that stop and go on with more records. All records are made up for the tests."""

import os

from pyspark.sql import functions as F

from tests.rows import at, audit_statement, topic_frame, web_request
from vigil import run
from vigil.operators import normalize as N
from vigil.plans.events import event_table_rerun


def test_complete_window_withdraws_its_early_alert(spark, tmp_path):
    source, out, ck = (str(tmp_path / name) for name in ("topic", "out", "ck"))
    topic_frame(spark, "web-logs", [web_request("10.0.0.1", at(1), status=500)]).write.parquet(source)
    assert [r["rule"] for r in run.web_detection(spark, source, out, ck).collect()] == ["HIGH_5XX_RATE"]
    topic_frame(spark, "web-logs", [web_request("10.0.0.2", at(2)) for _ in range(9)]).write.mode("append").parquet(source)
    assert run.web_detection(spark, source, out, ck).count() == 0


def test_event_table_of_two_slices_equals_one_run(spark, tmp_path):
    host = {"timestamp": at(3).isoformat(), "rule": {"id": "5720", "level": 10, "groups": []}, "agent": {"name": "a"}}
    slices = [
        ([web_request("10.0.0.1", at(1), status=500), b"cut {"], [audit_statement("u", "DROP TABLE clients", at(1))], [host]),
        ([web_request("10.0.0.1", at(2), status=404)], [audit_statement("u", "DROP TABLE paiements", at(40)), b"{"], [host]),
    ]
    tables = {}
    for name, steps in (("whole", [slices]), ("sliced", [slices[:1], slices[1:], []])):
        sources = [str(tmp_path / name / topic) for topic in ("web", "audit", "host")]
        for step in steps:
            for part in step:
                for source, values in zip(sources, part):
                    records = topic_frame(spark, "topic", values)
                    later = F.col("offset") + 10 * slices.index(part)
                    records.withColumn("offset", later).write.mode("append").parquet(source)
            events = run.event_normalization(spark, *sources, str(tmp_path / name / "out"), str(tmp_path / name / "ck"))
        tables[name] = sorted(map(str, events.select(*N.EVENT_COLUMNS, "event_date").collect()))
        assert spark.read.parquet(str(tmp_path / name / "out" / "db" / "rejects")).count() == 1
    assert tables["whole"] == tables["sliced"] and len(tables["whole"]) >= 6


def test_event_table_of_topics_stored_as_folders(spark, tmp_path):
    topics = {
        "weblog_topic": [web_request("10.0.0.1", at(k), status=500) for k in range(4)],
        "audit_topic": [audit_statement("u", "DROP TABLE clients", at(1)), audit_statement("u", "SELECT 1", at(2))],
        "hostalert_topic": [{"timestamp": at(3).isoformat(), "rule": {"id": "5720", "level": 10, "groups": []}, "agent": {"name": "a"}}],
    }
    for name, values in topics.items():
        topic_frame(spark, "topic", values).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    kinds = [r["rule"] or r["source_type"] for r in event_table_rerun(spark, str(tmp_path)).collect()]
    assert len(kinds) == 7 and {"HIGH_5XX_RATE", "UNAUTHORIZED_DDL"} <= set(kinds)


def test_event_job_runs_one_micro_batch_for_new_records(spark, tmp_path):
    host = {"timestamp": at(3).isoformat(), "rule": {"id": "5720", "level": 10, "groups": []}, "agent": {"name": "a"}}
    values = [
        [web_request("10.0.0.1", at(1), status=500), web_request("10.0.0.1", at(2)), b"cut {"],
        [audit_statement("u", "DROP TABLE clients", at(1))],
        [host, host, b"{"],
    ]
    sources = [str(tmp_path / name) for name in ("web", "audit", "host")]
    for source, made in zip(sources, values):
        topic_frame(spark, "topic", made).write.parquet(source)
    out = tmp_path / "out"
    run.event_normalization(spark, *sources, str(out), str(tmp_path / "ck"))
    assert sorted(path.name for path in (out / "web" / "web_alerts").glob("version=*")) == ["version=0", "version=1"]
    counts = {r["source_type"]: (r["indexed"], r["skipped"], r["rejected"]) for r in spark.read.parquet(str(out / "ingest_counts")).collect()}
    assert counts == {"web": (1, 1, 1), "wazuh": (2, 0, 1), "db": (1, 0, 0), "security": (1, 0, 0)}


def test_second_bulk_load_adds_nobody(spark, data_root, tmp_path):
    accounts, imports = str(tmp_path / "accounts"), os.path.join(data_root, "sf0.001", "client_imports.parquet")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "client_accounts.parquet")).write.parquet(accounts)
    before = spark.read.parquet(accounts).count()
    loaded = run.client_bulk_load(spark, accounts, imports, str(tmp_path / "first")).count()
    assert run.client_bulk_load(spark, accounts, imports, str(tmp_path / "second")).count() == 0 < loaded
    table = spark.read.parquet(accounts)
    assert table.count() == table.select("id").distinct().count() == before + loaded
