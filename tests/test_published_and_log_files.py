"""Published messages and raw log files. All records are made up for the tests."""

import json

from tests.rows import at, audit_statement, topic_frame, web_request
from vigil import run
from vigil.sources.access_log import number_lines, read_log_files

GOOD = '10.0.0.{} - - [09/Jun/2026:08:00:{:02d} +0000] "GET /a HTTP/1.1" 200 {} "-" "agent é"'


def test_publishing_again_adds_only_what_is_new(spark, tmp_path):
    sources = [str(tmp_path / name) for name in ("shop", "web", "audit")]
    dump = audit_statement("élodie", "select * from clients", at(1))
    for source, values in zip(sources, ([{"action": "view", "ts": at(1).isoformat()}], [web_request("10.0.0.1", at(1))], [dump, dump])):
        topic_frame(spark, "topic", values).write.parquet(source)
    out = str(tmp_path / "out")
    first = sorted(map(tuple, run.publish_results(spark, *sources, out).collect()))
    assert [(t, k) for t, k, _ in first] == [("db-alerts", "CRITICAL")] * 2 + [("events-stats", "1780992000"), ("log-stats", "1780992000")]
    alert, stats = json.loads(first[0][2]), json.loads(first[3][2])
    assert first[0] == first[1] and alert["user_db"] == "élodie" and "count" not in alert and alert["window_start"] == "2026-06-09T08:00:00.000Z"
    assert (stats["suspicious_ips"], stats["methods"]) == ([], {"GET": 1})
    assert sorted(map(tuple, run.publish_results(spark, *sources, out).collect())) == first
    topic_frame(spark, "topic", [dump]).write.mode("append").parquet(sources[2])
    assert run.publish_results(spark, *sources, out).count() == len(first) + 1


def test_log_files_end_lines_in_three_ways(spark, tmp_path):
    logs = tmp_path / "logs"
    (logs / "web 1+é").mkdir(parents=True)
    lines = [GOOD.format(1, 5, 10), "", "not a log line", GOOD.format(2, 3, "-"), GOOD.format(1, 5, 10)]
    for name, end in (("web 1+é/lf.log", "\n"), ("cr.log", "\r"), ("crlf.log", "\r\n")):
        (logs / name).write_bytes((end.join(lines) + end).encode())
    found = {r["file_name"]: r for r in run.log_file_ingest(spark, str(logs), str(tmp_path / "out")).collect()}
    assert set(found) == {"web 1+é/lf.log", "cr.log", "crlf.log"}
    for r in found.values():
        assert (r["lines"], r["parsed"], r["rejected"], r["bytes_total"], r["first_ts"].second, r["last_ts"].second) == (5, 3, 2, 20, 3, 5)
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in rejects) == sorted((name, n) for name in found for n in (2, 3))
    assert spark.read.parquet(str(tmp_path / "out" / "published")).count() == 9


def test_one_file_is_read_by_many_tasks_with_exact_line_numbers(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "big.log").write_text("".join(f"line {k} {'x' * (k % 90)}\n" for k in range(1, 20_001)))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        rows = read_log_files(spark, str(tmp_path / "logs"))
        assert rows.rdd.getNumPartitions() > 5
        rows.write.parquet(str(tmp_path / "rows"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert all(r["line"].split()[1] == str(r["line_no"]) for r in number_lines(stored, stored).collect())
