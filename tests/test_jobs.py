"""Runnable jobs: their tables equal the batch queries, and reruns change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import _norm
from vigil import run
from vigil.operators import audit as A
from vigil.operators import shop as S
from vigil.operators import tables as B
from vigil.operators import web as W
from vigil.plans import events as PE
from vigil.sources import records as R
from vigil.sources.topics import read_topic_table


def _bag(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_shop_job_tables_and_rerun(spark, small, tmp_path):
    source = os.path.join(small, "shop_topic.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    windows, actions = run.shop_stats(spark, source, out, ck)
    first_w, first_a = _bag(windows), _bag(actions)
    windows2, actions2 = run.shop_stats(spark, source, out, ck)
    assert _bag(windows2) == first_w and _bag(actions2) == first_a
    stats = S.shop_window_stats(R.accepted(R.decode_shop(read_topic_table(spark, source))))
    assert first_w == _bag(S.window_table(stats), windows.columns)
    assert first_a == _bag(S.action_counts_from_stats(stats), actions.columns)
    rejected = R.rejected(R.decode_shop(read_topic_table(spark, source))).count()
    assert spark.read.parquet(os.path.join(out, "rejects")).count() == rejected


def test_rerun_publishes_no_window_again(spark, small, tmp_path):
    source, out, ck = os.path.join(small, "weblog_topic.parquet"), str(tmp_path / "out"), str(tmp_path / "ck")
    run.web_stats(spark, source, out, ck)
    published = spark.read.parquet(os.path.join(out, "published")).count()
    run.web_stats(spark, source, out, ck)
    assert spark.read.parquet(os.path.join(out, "published")).count() == published > 0


def test_web_detection_job_matches_batch(spark, small, tmp_path):
    source = os.path.join(small, "weblog_topic.parquet")
    alerts = run.web_detection(spark, source, str(tmp_path / "out"), str(tmp_path / "ck"))
    batch = W.web_alerts(R.accepted(R.decode_web(read_topic_table(spark, source))))
    assert _bag(alerts) == _bag(batch, alerts.columns)
    published = spark.read.parquet(str(tmp_path / "out" / "published"))
    assert published.count() == alerts.count()


def test_db_detection_job_matches_batch(spark, small, tmp_path):
    source = os.path.join(small, "audit_topic.parquet")
    alerts = run.db_detection(spark, source, str(tmp_path / "out"), str(tmp_path / "ck"))
    batch = A.db_alerts(A.with_flags(R.accepted(R.decode_audit(read_topic_table(spark, source)))))
    assert _bag(alerts) == _bag(batch.select(*A.ALERT_COLUMNS))


def test_event_table_rerun_stores_each_event_once(spark, small, tmp_path):
    args = [os.path.join(small, f"{t}.parquet") for t in ("weblog_topic", "audit_topic", "hostalert_topic")]
    out = str(tmp_path / "out")
    first = run.event_normalization(spark, *args, out, str(tmp_path / "ck")).count()
    second = run.event_normalization(spark, *args, out, str(tmp_path / "ck")).count()
    assert first == second == PE.events(spark, small).count()
    counts = {r["source_type"]: r for r in spark.read.parquet(os.path.join(out, "ingest_counts")).collect()}
    web_total = read_topic_table(spark, args[0]).count()
    assert sum(counts["web"][k] for k in ("indexed", "skipped", "rejected")) == web_total
    incidents = run.correlation(spark, os.path.join(out, "events"), str(tmp_path / "corr"))
    assert incidents.count() == PE.incidents(spark, small).count()


def test_access_log_replay_outputs(spark, small, tmp_path):
    out = str(tmp_path / "out")
    stats = run.access_log_replay(spark, os.path.join(small, "access_lines.parquet"), out)
    counts = spark.read.parquet(os.path.join(out, "ingest", "counts")).first()
    lines = spark.read.parquet(os.path.join(small, "access_lines.parquet")).count()
    assert counts["parsed"] + counts["rejected"] == lines
    assert stats.agg(F.sum("requests_total")).first()[0] == counts["parsed"]
    for name in ("web_summary", "status_share", "method_share", "top_pages", "recent_web_windows", "suspicious_ip_list"):
        assert os.path.isdir(os.path.join(out, "reports", name))


def _sequential_load(accounts, imports):
    numbers = {r["numero_client"] for r in accounts if r["numero_client"] is not None}
    emails = {r["email"] for r in accounts if r["email"] is not None}
    key = lambda r: (r["created_at"] is None, r["created_at"], r["numero_client"] is None, r["numero_client"] or "", r["email"] is None, r["email"] or "")
    loaded = []
    for r in sorted(imports, key=key):
        if r["numero_client"] in numbers or (r["email"] is not None and r["email"] in emails):
            continue
        loaded.append(r)
        numbers.add(r["numero_client"])
        if r["email"] is not None:
            emails.add(r["email"])
    return loaded


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_matches_sequential_rule(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    accounts = spark.read.parquet(os.path.join(data_dir, "client_accounts.parquet"))
    imports = spark.read.parquet(os.path.join(data_dir, "client_imports.parquet"))
    loaded, skipped = B.bulk_load(accounts, imports)
    expected = _sequential_load([r.asDict() for r in accounts.collect()], [r.asDict() for r in imports.collect()])
    cols = [c for c in B.CLIENT_COLUMNS if c != "id"]
    assert _bag(loaded, cols) == sorted((tuple(_norm(r[c]) for c in cols) for r in expected), key=repr)
    assert loaded.count() + skipped.count() == imports.count()
    ids = [r["id"] for r in loaded.collect()]
    top = accounts.agg(F.max("id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top


def test_event_stream_restart_stores_each_event_once(spark, small, tmp_path):
    web, host = (os.path.join(small, f"{t}.parquet") for t in ("weblog_topic", "hostalert_topic"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = run.stream_events(spark, web, host, out, ck).count()
    again = run.stream_events(spark, web, host, out, ck).count()
    expected = PE.normalize_web_errors(spark, small).count() + PE.normalize_host_alerts(spark, small).count()
    assert first == again == expected
    stored = spark.read.parquet(os.path.join(out, "events"))
    assert "event_date" in stored.columns


def test_command_line_runs_a_job(spark, small, tmp_path):
    from vigil.__main__ import main

    out = str(tmp_path / "ingest")
    main(["web-log-ingest", "--lines", os.path.join(small, "access_lines.parquet"), "--out", out])
    counts = spark.read.parquet(os.path.join(out, "counts")).first()
    lines = spark.read.parquet(os.path.join(small, "access_lines.parquet")).count()
    assert counts["parsed"] + counts["rejected"] == lines
    published = spark.read.parquet(os.path.join(out, "published"))
    assert published.count() == counts["parsed"] and published.where("key IS NULL").count() == 0
