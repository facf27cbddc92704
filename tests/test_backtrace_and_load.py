"""Requests before a full table read, and the load of partitions. All records are made up for the tests."""

from tests.rows import at, audit_statement, topic_frame, web_request
from vigil.operators import audit as A
from vigil.operators import backtrace, load
from vigil.sources import records as R


def test_requests_of_the_same_ip_before_a_full_read(spark):
    read = lambda ip, t: audit_statement("eve", "SELECT * FROM clients", t) | {"ip_source": ip}
    statements = [read("10.0.0.1", at(400)), read("", at(400)), read("10.0.0.3", at(400)), audit_statement("eve", "SELECT 1", at(400))]
    requests = [
        web_request("10.0.0.1", at(99), "/.env"),  # a second too early
        web_request("10.0.0.1", at(100), "/shop", 503),
        web_request("10.0.0.1", at(250), "/login"),
        web_request("10.0.0.1", at(250), "/login", 500),
        web_request("10.0.0.1", at(399), "/.env"),
        web_request("10.0.0.1", at(400), "/.env"),  # not before the read
        web_request("10.0.0.2", at(300), "/.env"),
    ]
    flagged = A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", statements))))
    found = backtrace.dump_backtrace(flagged, R.accepted(R.decode_web(topic_frame(spark, "web-logs", requests)))).orderBy("offset").collect()
    assert [(r["ip"], r["tables"], r["requests"], r["errors"], r["probes"], r["paths"]) for r in found] == [
        ("10.0.0.1", ["clients"], 4, 2, 3, ["/.env", "/login"]), ("", ["clients"], 0, 0, 0, []), ("10.0.0.3", ["clients"], 0, 0, 0, []),
    ]
    assert found[0]["first_probe_ts"].timestamp() == at(250).timestamp() and found[1]["first_probe_ts"] is None


def test_hot_key_of_a_minute(spark):
    keys = ["b", "a", "B", "a", "b", None, "", None, None, None, ""]
    rows = load.hot_keys(topic_frame(spark, "events", [b"{}"] * 11, keys, [at(5)] * 9 + [at(60)] * 2)).orderBy("minute").collect()
    assert [(r["records"], r["topic_share"], r["hot_key"], r["hot_records"]) for r in rows] == [(9, 1.0, "a", 2), (2, 1.0, None, 0)]
