"""Sums beyond BIGINT and text outside ASCII. All records are made up for the tests."""

from pyspark.sql import functions as F

from tests.rows import at, audit_statement, topic_frame, web_request
from vigil.operators import audit as A
from vigil.operators import correlate as C
from vigil.operators import reports as RP
from vigil.operators import search as Q
from vigil.operators import shop as S
from vigil.operators import web as W
from vigil.sources import records as R

MOST = 2**63 - 1


def test_sizes_beyond_bigint_stay_at_its_end(spark):
    values = [web_request(ip, at(1), size=MOST - 1) for ip in ("10.0.0.1", "10.0.0.1", "10.0.0.2")] + [web_request("10.0.0.1", at(12), size=7)]
    web = R.accepted(R.decode_web(topic_frame(spark, "web-logs", values)))
    for frame in (W.web_window_totals(web), W.web_window_stats(web)):
        assert sorted(r["bytes_total"] for r in frame.collect()) == [7, MOST]
    assert RP.web_summary(W.web_window_stats(web)).first()["megabytes"] > 2**42


def test_returned_rows_beyond_bigint_stay_at_its_end(spark):
    values = [audit_statement("u", "SELECT 1", at(1), rows=MOST - 1) for _ in range(3)]
    flagged = A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", values))))
    assert A.db_user_activity(flagged).first()["rows"] == MOST
    assert [r["rule"] for r in A.db_alerts(flagged).collect()] == ["HIGH_ROWS_RETURNED"]
    assert A.db_user_day_profile(flagged, A.db_alerts(flagged)).first()["rows"] == MOST


def test_very_large_revenue_is_reported(spark):
    values = [{"action": "purchase", "price": 1e19, "ts": at(k).isoformat()} for k in (1, 2, 11)]
    stats = S.shop_window_stats(R.accepted(R.decode_shop(topic_frame(spark, "events", values))))
    assert S.shop_summary(S.window_table(stats)).first()["revenue"] == 3e19


def test_tables_follow_any_white_space(spark):
    for blank in (" ", " ", "\x85", "\x1c", "　", "\r\n\t"):
        value = audit_statement("u", f"{blank}select{blank}*{blank}from{blank}Clients", at(1)) | {"query_text": f"{blank}select *{blank}from{blank}Clients"}
        flagged = A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", [value]))))
        row = flagged.first()
        assert (row["tables"], row["query_type"]) == (["clients"], "SELECT"), repr(blank)
        assert A.table_dump(flagged).count() == 1


def test_words_are_found_as_written(spark):
    rows = [(text, "s", "s", "r", text, "i", "u", "h") for text in ("Login from İstanbul", "STRASSE und Straße")]
    events = spark.createDataFrame(rows, "x string, source_type string, severity string, rule string, description string, ip_source string, user string, host string")
    events = events.withColumn("ts", F.current_timestamp())
    count = lambda *terms: Q.search_text(events, terms).count()
    assert [count("İstanbul"), count("stanbul"), count("LOGIN", "İSTANBUL"), count("strasse", "straße")] == [1, 0, 1, 1]


def test_client_error_share_and_catalog_probe_fire(spark):
    web = [web_request("10.0.0.1", at(k), status=404 if k < 4 else 200) for k in range(10)]
    web += [web_request("10.0.0.1", at(10 + k), status=404 if k < 3 else 200) for k in range(10)]
    alerts = W.high_4xx_rate(R.accepted(R.decode_web(topic_frame(spark, "web-logs", web)))).collect()
    assert [(r["window_start"].second, r["severity"], r["count"], r["rate"]) for r in alerts] == [(0, "MEDIUM", 4, 0.4)]
    statements = [audit_statement(u, "SELECT usename FROM pg_user", at(1)) for u in ("reader", "dba_user")] + [audit_statement("reader", "SELECT 1", at(2))]
    probes = A.db_recon(A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", statements))))).collect()
    assert [(r["user_db"], r["severity"], r["rule"]) for r in probes] == [("reader", "HIGH", "DB_RECON")]


def test_file_changes_fire_while_in_sight(spark):
    schema = "ts timestamp, source_type string, severity string, rule string, description string, ip_source string, user string, host string"
    rows = [(at(30), "wazuh", "HIGH", "WAZUH_550", "d", "", "", h) for h in ("a", "b", "")] + [(at(90), "wazuh", "MEDIUM", "WAZUH_553", "d", "", "", "c")]
    for found in (C.file_integrity_burst(spark.createDataFrame(rows, schema)), C.correlate(spark.createDataFrame(rows, schema)).select("ts", "context.*", "evidence")):
        ticks = sorted((r["ts"].minute, r["hosts"], r["event_count"], len(r["evidence"])) for r in found.collect())
        assert ticks == [(m, ["a", "b"], 3, 3) for m in range(1, 6)]
