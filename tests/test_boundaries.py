"""Thresholds, text rules and quirks on hand-built rows.

All inputs here are made up for the tests, including the deliberately broken
JSON values, cut log lines and SQL statements.
"""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.rows import BASE, at, audit_statement, topic_frame, web_request
from vigil.operators import audit as A
from vigil.operators import correlate as C
from vigil.operators import metrics as M
from vigil.operators import normalize as N
from vigil.operators import reports as RP
from vigil.operators import web as W
from vigil.sources import access_log as L
from vigil.sources import records as R


def web_rows(spark, requests):
    return R.accepted(R.decode_web(topic_frame(spark, "web-logs", requests)))


def test_shop_decoding_defaults_and_rejects(spark):
    # Made-up shop events: one without a key, one with broken JSON, one with text price.
    values = [
        {"action": "view", "price": 0, "ts": "2026-06-09T08:00:00+02:00"},
        b'{"action": "view"',
        {"action": "purchase", "price": "12.5"},
        {"page": "/"},
    ]
    decoded = R.decode_shop(topic_frame(spark, "events", values, keys=[None, "user-1", "", "user-2"]))
    rows = {r["offset"]: r for r in decoded.collect()}
    assert rows[0]["user_id"] == "unknown" and rows[0]["reason"] is None
    assert rows[0]["ts"] == dt.datetime(2026, 6, 9, 6, 0, 0)
    assert rows[1]["reason"] is not None
    assert rows[2]["user_id"] == "unknown" and rows[2]["price"] == 0.0
    assert rows[3]["reason"] is not None


def test_web_decoding_types(spark):
    values = [
        {"ip": "1.1.1.1", "method": "GET", "path": "/", "status": "200"},
        {"ip": "1.1.1.1", "method": "GET", "path": "/", "status": 404, "bytes": "-"},
        {"ip": 7, "method": "GET", "path": "/", "status": 200},
        b"\xff\xfe{}",
        {"ip": "1.1.1.1", "method": "GET", "path": "/", "status": 200, "ts": "2026-06-09 08:00:00"},
    ]
    rows = {r["offset"]: r for r in R.decode_web(topic_frame(spark, "web-logs", values)).collect()}
    assert rows[0]["reason"] is not None
    assert rows[1]["reason"] is None and rows[1]["bytes"] == 0 and rows[1]["ua"] == ""
    assert rows[2]["reason"] is not None
    assert rows[3]["reason"] is not None
    assert rows[4]["ts_from_record"] is True


def test_access_log_lines(spark):
    lines = [
        '1.2.3.4 - - [09/Jun/2026:08:00:01 +0000] "GET /a HTTP/1.1" 304 - "-" "UA/1"',
        '1.2.3.4 - - [09/Jun/2026:08:00:01 +0000] "GET /a HTTP/1.1" 200 10 "-" "UA/1" extra fields',
        '1.2.3.4 - - [09/Jun/2026:08:00:01 +0000] "GET /a HTTP/1.1" 200 10',
        '1.2.3.4 - - [09/Jun/2026:08:00:01 +0000] "GET /a b HTTP/1.1" 200 10 "-" "UA/1"',
        '1.2.3.4 - - [09/Jun/2026:08:00:01 +0000] "GET /a HTTP/1.1" 200 abc "-" "UA/1"',
        '  2001:db8::1 - - [09/Jun/2026:08:00:01 +0000] "GET /a HTTP/1.1" 200 5 "-" "UA/1"\r',
        "",
    ]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], L.LINE_SCHEMA)
    parsed = {r["line_no"]: r for r in L.parse_access_log(df).collect()}
    assert parsed[1]["reason"] is None and parsed[1]["bytes"] == 0
    assert parsed[2]["reason"] is None
    assert all(parsed[i]["reason"] is not None for i in (3, 4, 5, 7))
    assert parsed[6]["reason"] is None and parsed[6]["ip"] == "2001:db8::1"
    counts = L.line_counts(L.parse_access_log(df)).first()
    assert counts["parsed"] + counts["rejected"] == len(lines)


def test_status_classes_sum_codes(spark):
    reqs = [web_request("1.1.1.1", at(1), status=s) for s in (404, 404, 404, 403, 403)]
    out = W.status_class_counts(web_rows(spark, reqs)).collect()
    assert [(r["status_class"], r["count"]) for r in out] == [("4xx", 5)]


def test_request_rate_is_strict(spark):
    reqs = [web_request("1.1.1.1", at(0.1)) for _ in range(50)] + [web_request("2.2.2.2", at(0.2)) for _ in range(51)]
    fired = W.high_request_rate(web_rows(spark, reqs)).collect()
    assert [(r["ip"], r["count"]) for r in fired] == [("2.2.2.2", 51)]
    ips = W.suspicious_ips_per_window(web_rows(spark, reqs)).first()["suspicious_ips"]
    assert ips == ["2.2.2.2"]


def test_rate_rules_exact_shares_and_lone_500(spark):
    exact = [web_request("1.1.1.1", at(1), status=500)] + [web_request("1.1.1.1", at(1)) for _ in range(4)]
    exact += [web_request("1.1.1.1", at(21), status=404) for _ in range(3)] + [web_request("1.1.1.1", at(21)) for _ in range(7)]
    lone = [web_request("3.3.3.3", at(41), status=500)]
    web = web_rows(spark, exact + lone)
    five = W.high_5xx_rate(web).collect()
    assert [(r["count"], r["rate"]) for r in five] == [(1, 1.0)]
    assert W.high_4xx_rate(web).count() == 0


def test_probe_paths_and_agents(spark):
    reqs = [
        web_request("1.1.1.1", at(1), path="/login"),
        web_request("1.1.1.1", at(1), path="/login?x=1"),
        web_request("1.1.1.1", at(1), path="/Login"),
        web_request("1.1.1.1", at(1), ua="Nikto/2.1.6"),
        web_request("1.1.1.1", at(1), ua="curl/7.68.0"),
    ]
    web = web_rows(spark, reqs)
    assert W.suspicious_path_alerts(web).first()["paths"] == ["/login"]
    assert W.malicious_user_agent(web).first()["user_agents"] == ["Nikto/2.1.6"]
    flags = {r["ua"]: r["matched_agent"] for r in W.flag_requests(web).collect()}
    assert flags["Nikto/2.1.6"] == "nikto" and flags["curl/7.68.0"] is None


def test_top_pages_see_only_window_top_five(spark):
    reqs = []
    for w in range(3):
        for i, n in enumerate((9, 8, 7, 6, 5, 4)):
            reqs += [web_request("1.1.1.1", at(10 * w + 1), path=f"/p{i}") for _ in range(n)]
    stats = W.web_window_stats(web_rows(spark, reqs))
    pages = [r["path"] for r in RP.top_pages(stats).collect()]
    assert "/p5" not in pages and pages[0] == "/p0"


def test_window_boundary_belongs_to_starting_window(spark):
    reqs = [web_request("1.1.1.1", BASE + dt.timedelta(seconds=10))]
    out = W.web_window_totals(web_rows(spark, reqs)).first()
    assert out["window_start"].replace(tzinfo=None) == dt.datetime(2026, 6, 9, 8, 0, 10)


def audit_rows(spark, statements):
    return A.with_flags(R.accepted(R.decode_audit(topic_frame(spark, "db-queries", statements))))


def test_table_names_by_textual_rule(spark):
    texts = ["SELECT * FROM public.clients", "select a from a, b", "SELECT * FROM (SELECT 1)", "", "UPDATE paiements SET x=1;"]
    flagged = audit_rows(spark, [audit_statement("u", t, at(1)) for t in texts])
    tables = {r["offset"]: r["tables"] for r in flagged.collect()}
    assert tables == {0: [], 1: ["a"], 2: ["select"], 3: [], 4: ["paiements"]}


def test_database_statement_rules(spark):
    stmts = [
        audit_statement("dba_user", "SELECT * FROM clients LIMIT 5", at(1)),
        audit_statement("dba_user", "SELECT * FROM clients LIMIT 5", at(1)),
        audit_statement("u1", "SELECT * FROM public.clients", at(1)),
        audit_statement("u1", "SELECT nom FROM clients", at(1)),
        audit_statement("u1", "SELECT * FROM clients -- nowhere", at(1)),
        audit_statement("u2", "CREATE TABLE x AS SELECT * FROM clients", at(2)),
        audit_statement("dba_user", "DROP TABLE t", at(3)),
        audit_statement("dba_user", "SELECT * FROM pg_tables WHERE x", at(3)),
    ]
    flagged = audit_rows(spark, stmts)
    dumps = A.table_dump(flagged).collect()
    assert sorted(r["offset"] for r in dumps) == [0, 1, 5]
    assert [r["offset"] for r in A.unauthorized_ddl(flagged).collect()] == [5]
    assert A.db_recon(flagged).count() == 0


def test_database_window_rules_are_strict(spark):
    stmts = [audit_statement("a", "SELECT 1", at(1)) for _ in range(30)]
    stmts += [audit_statement("b", "SELECT 1", at(1)) for _ in range(31)]
    stmts += [audit_statement("c", "SELECT 1", at(1), rows=500), audit_statement("d", "SELECT 1", at(1), rows=501)]
    stmts += [audit_statement("e", "SELECT id FROM clients JOIN paiements", at(1))]
    stmts += [audit_statement("f", "SELECT id FROM clients JOIN paiements JOIN contrats", at(1))]
    alerts = A.db_alerts(audit_rows(spark, stmts)).collect()
    fired = sorted((r["rule"], r["user_db"]) for r in alerts)
    assert fired == [("HIGH_QUERY_VOLUME", "b"), ("HIGH_ROWS_RETURNED", "d"), ("MULTI_TABLE_ACCESS", "f")]


def test_web_error_and_host_severity_bands(spark):
    reqs = [web_request("1.1.1.1", at(1), status=s) for s in (399, 400, 500)]
    events = N.normalize_web_errors(web_rows(spark, reqs)).collect()
    assert sorted((r["rule"], r["severity"]) for r in events) == [("HTTP_400", "MEDIUM"), ("HTTP_500", "HIGH")]
    alerts = [
        {"timestamp": "2026-06-09T08:00:01.000+0000", "rule": {"id": "1", "level": lv, "description": "d"},
         "agent": {"name": "h", "ip": "10.1.0.1"}, "data": {}}
        for lv in (3, 4, 6, 7, 9, 10)
    ]
    host = R.accepted(R.decode_host_alerts(topic_frame(spark, "wazuh-alerts", alerts)))
    bands = [r["severity"] for r in N.normalize_host_alerts(host).orderBy("raw").collect()]
    assert sorted(bands) == sorted(["INFO", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"])
    assert {r["ip_source"] for r in N.normalize_host_alerts(host).collect()} == {"10.1.0.1"}


def _event(ts, source, severity, rule, ip="", user="", host=""):
    return Row(ts=ts, source_type=source, severity=severity, rule=rule, description="d", ip_source=ip, user=user, host=host)


EVENT_SCHEMA = "ts timestamp, source_type string, severity string, rule string, description string, ip_source string, user string, host string"


def test_correlation_rules(spark):
    t0 = BASE + dt.timedelta(seconds=5)
    rows = [
        _event(t0, "db", "CRITICAL", "TABLE_DUMP", user="u"),
        _event(t0 + dt.timedelta(seconds=30), "security", "HIGH", "SUSPICIOUS_PATH", ip="6.6.6.6"),
        _event(t0, "security", "HIGH", "SUSPICIOUS_PATH"),
    ]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    fired = C.recon_to_exfil(ev).collect()
    assert fired and all(r["recon_ips"] == ["6.6.6.6"] for r in fired)
    assert fired[0]["recon_count"] == 2 and len(fired[0]["evidence"]) == 2
    only_hostless = spark.createDataFrame([_event(t0, "wazuh", "HIGH", "WAZUH_550")], EVENT_SCHEMA)
    assert C.file_integrity_burst(only_hostless).count() == 0
    lateral = spark.createDataFrame(
        [_event(t0, "wazuh", "CRITICAL", "WAZUH_5720", ip="9.9.9.9", host="h1")] * 2
        + [_event(t0, "wazuh", "CRITICAL", "WAZUH_5720", ip="8.8.8.8", host=h) for h in ("h1", "h2")],
        EVENT_SCHEMA,
    )
    assert {r["ip"] for r in C.lateral_movement(lateral).collect()} == {"8.8.8.8"}
    weak = spark.createDataFrame(
        [_event(t0, "security", sev, rule, ip="5.5.5.5") for sev, rule in (("HIGH", "A"), ("HIGH", "B"), ("MEDIUM", "C"))],
        EVENT_SCHEMA,
    )
    assert C.sustained_attack(weak).count() == 0


def test_multi_source_counts_are_uncapped(spark):
    t0 = BASE + dt.timedelta(seconds=5)
    rows = [_event(t0, "db", "CRITICAL", "TABLE_DUMP", user=f"u{i}") for i in range(501)]
    rows.append(_event(t0, "security", "CRITICAL", "HIGH_REQUEST_RATE", ip="1.1.1.1"))
    out = C.multi_source_critical(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert out and all(r["db_count"] == 501 and len(r["evidence"]) == 3 for r in out)
    assert len(out) == 2


def test_counter_rate_with_reset(spark):
    samples = spark.createDataFrame(
        [(BASE + dt.timedelta(seconds=15 * i), M.OFFSET_METRIC, '{partition="0",topic="t"}', v) for i, v in enumerate((10.0, 20.0, 5.0))],
        "ts timestamp, metric string, labels string, value double",
    )
    rates = [r["rate"] for r in M.message_rate(samples).orderBy("ts").collect()]
    assert rates[0] is None and rates[2] == 0.5


def test_global_rank_spreads_identical_rows(spark):
    from vigil.functions.ranking import global_rank

    rows = [("hot",)] * 300 + [(f"k{i:03d}",) for i in range(100)]
    df = spark.createDataFrame(rows, "k string").repartition(4)
    ranked = global_rank(df, [F.col("k").asc()], partitions=4)
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, 401))
    first = {r["k"]: r["rank"] for r in ranked.where(F.col("k") != "hot").collect()}
    assert first["k000"] == 301 and first["k099"] == 400
    assert ranked.select(F.spark_partition_id().alias("p")).distinct().count() > 1


def test_sustained_attack_fires_on_three_high_rules(spark):
    t0 = BASE + dt.timedelta(seconds=5)
    rows = [
        _event(t0, "security", "CRITICAL", "HIGH_REQUEST_RATE", ip="7.7.7.7"),
        _event(t0 + dt.timedelta(seconds=20), "security", "HIGH", "HIGH_5XX_RATE", ip="7.7.7.7"),
        _event(t0 + dt.timedelta(seconds=70), "security", "HIGH", "SUSPICIOUS_PATH", ip="7.7.7.7"),
        _event(t0, "security", "HIGH", "HIGH_5XX_RATE", ip="8.8.8.8"),
    ]
    out = C.sustained_attack(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    # Ticks 08:02 and 08:03 see all three rules; 08:01 sees two, 08:04 only the last.
    assert sorted(r["ts"].minute for r in out) == [2, 3]
    assert all(r["ip"] == "7.7.7.7" and r["event_count"] == 3 and len(r["evidence"]) == 3 for r in out)
    assert out[0]["rules"] == ["HIGH_5XX_RATE", "HIGH_REQUEST_RATE", "SUSPICIOUS_PATH"]
    one = C.correlate(spark.createDataFrame(rows, EVENT_SCHEMA)).where(F.col("rule") == "SUSTAINED_ATTACK")
    assert one.count() == 2
