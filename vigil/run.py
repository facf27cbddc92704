"""Runnable jobs: each reads its sources, writes its tables and published
records under an output folder, and keeps progress under a checkpoint folder.

Every job takes its paths, thresholds and lists as parameters. Windowed jobs
run as streams (``availableNow`` by default, so a backfill is bounded
micro-batches) and close the windows still open at the end; rerunning or
resuming never counts a record twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.ranking import numbered
from vigil.operators import audit as A
from vigil.operators import correlate as C
from vigil.operators import normalize as N
from vigil.operators import reports as RP
from vigil.operators import shop as S
from vigil.operators import tables as B
from vigil.operators import web as W
from vigil.sources import access_log as L
from vigil.sources import records as R
from vigil.sources.topics import keyed_json, messages, read_topic_table, stream_topic_table, unpublished
from vigil.streaming import jobs as J
from vigil.streaming import live
from vigil.streaming.versioned import latest_rows, read_latest, read_snapshot, read_versions, write_snapshot, write_version


def _p(*parts: str) -> str:
    return os.path.join(*parts)


def _publisher(out: str, name: str, key: str):
    def publish(df: DataFrame, version: int) -> None:
        write_version(keyed_json(df, key), _p(out, name), version)

    return publish


def _rejects_stream(spark: SparkSession, decode, source: str, out: str, checkpoint: str) -> None:
    J.run_stateless_stream(
        lambda records: R.rejected(decode(records)),
        stream_topic_table(spark, source),
        _p(out, "rejects"),
        _p(checkpoint, "rejects"),
    )


def _closed(spark: SparkSession, target: str) -> bool:
    """Whether a closing pass, which has an odd version, wrote the newest rows of a table."""
    newest = read_versions(spark, target).agg(F.max("version")).first()[0]
    return newest is not None and newest % 2 == 1


def _windowed(spark: SparkSession, job: J.WindowedJob, decode, source: str, out: str, checkpoint: str, delay: str,
              close_at_end: bool) -> DataFrame:
    with ThreadPoolExecutor(1) as pool:
        rejects = pool.submit(_rejects_stream, spark, decode, source, out, checkpoint)
        result = J.run_stream(job, stream_topic_table(spark, source), _p(out, job.name), _p(checkpoint, job.name), delay)
        if close_at_end and (result.read_any or not _closed(spark, _p(out, job.name))):
            J.finalize(job, spark, _p(out, job.name), _p(checkpoint, job.name), result)
        rejects.result()
    return J.current(spark, job, _p(out, job.name))


def web_stats(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "7 hours",
    limit: int = W.REQUEST_LIMIT, top: int = W.TOP_PATHS, close_at_end: bool = True,
) -> DataFrame:
    """Traffic statistics per window, published keyed by window_start."""
    job = J.web_stats_job(limit, top)
    job.sinks.append(_publisher(out, "published", "window_start"))
    return _windowed(spark, job, R.decode_web, source, out, checkpoint, delay, close_at_end)


def web_detection(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "7 hours",
    paths: Sequence[str] = W.SUSPICIOUS_PATHS, agents: Sequence[str] = W.OFFENSIVE_AGENTS,
    request_limit: int = W.REQUEST_LIMIT, limit_5xx: float = W.LIMIT_5XX, limit_4xx: float = W.LIMIT_4XX,
    per_ip: bool = False, close_at_end: bool = True,
) -> DataFrame:
    """The five web rules per window, published keyed by severity."""
    job = J.web_detection_job(paths, agents, request_limit, limit_5xx, limit_4xx, per_ip)
    job.sinks.append(_publisher(out, "published", "severity"))
    return _windowed(spark, job, R.decode_web, source, out, checkpoint, delay, close_at_end)


def shop_stats(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "7 hours", close_at_end: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Shop statistics upserted into a window table and a per-action count table."""
    job = J.shop_stats_job()
    _windowed(spark, job, R.decode_shop, source, out, checkpoint, delay, close_at_end)
    versions = read_versions(spark, _p(out, job.name))
    windows = latest_rows(versions.select(*S.window_table(versions).columns, "version"), ["window_start"])
    actions = latest_rows(
        versions.select("window_start", F.explode("by_action").alias("action", "count"), "version"),
        ["window_start", "action"],
    )
    return windows, actions


def live_shop_table(spark: SparkSession, source: str, out: str, merge_every: int = 12) -> DataFrame:
    """Keep the shop window table current, one hour of received records after the other.

    After each hour the table under ``out`` holds every window so far, counting all
    of its records. Returns one row per hour: what the table held then, how many
    windows the hour brought and how many earlier ones it corrected. Running again
    repeats the newest hour, which may have been incomplete, and goes on from there.
    """
    table, reports = _p(out, "windows"), _p(out, "hours")
    records = read_topic_table(spark, source).where("timestamp IS NOT NULL")
    newest = live.stored_facts(spark, table).agg(F.max("version")).first()[0]
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    received_in = records.select(hour.alias("hour")).distinct()
    for (number,) in sorted((received_in if newest is None else received_in.where(F.col("hour") >= newest)).collect()):
        start, end = (dt.datetime.fromtimestamp(3600 * n, dt.timezone.utc) for n in (number, number + 1))
        lot = records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        live.upsert_windows(lot, table, number, merge_versions=newest is not None and number % merge_every == 0)
        newest = number
        report = S.shop_summary(
            live.windows(spark, table),
            F.count_if(F.col("since") == number).alias("added"),
            F.count_if((F.col("changed") == number) & (F.col("since") < number)).alias("corrected"),
        )
        write_version(report.select(F.lit(end).alias("as_of"), "*"), reports, number)
    return read_versions(spark, reports).drop("version")


def db_detection(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "7 hours",
    sensitive: Sequence[str] = A.SENSITIVE_TABLES, admins: Sequence[str] = A.ADMIN_ACCOUNTS,
    query_limit: int = A.QUERY_LIMIT, rows_limit: int = A.ROWS_LIMIT, min_tables: int = A.MIN_TABLES,
    close_at_end: bool = True,
) -> DataFrame:
    """The six database rules as one alert table, published keyed by severity."""
    job = J.db_window_job(sensitive, query_limit, rows_limit, min_tables)
    job.sinks.append(_publisher(out, "published_window", "severity"))
    windows = _windowed(spark, job, R.decode_audit, source, out, checkpoint, delay, close_at_end)
    J.run_stateless_stream(
        lambda records: J.db_statement_alerts(records, sensitive, admins),
        stream_topic_table(spark, source),
        _p(out, "statement_alerts"),
        _p(checkpoint, "statement_alerts"),
    )
    statements = read_latest(spark, _p(out, "statement_alerts"), ["partition", "offset", "rule"])
    published = keyed_json(statements.select(*A.ALERT_COLUMNS), "severity")
    published.write.mode("overwrite").parquet(_p(out, "published_statement"))
    return windows.select(*A.ALERT_COLUMNS).unionByName(statements.select(*A.ALERT_COLUMNS))


def event_normalization(
    spark: SparkSession, web_source: str, audit_source: str, host_source: str, out: str, checkpoint: str,
    db_host: str = N.DB_HOST,
) -> DataFrame:
    """Add the new records of all four sources to the event table.

    Web errors and host alerts are appended as they come; web and database
    alerts are those of the detection jobs, which run first, and are written
    anew, since late records can change a window's alerts. Readers get the new
    alerts at once when all are stored; a run that stops before leaves them the
    old ones. Running again adds only what is new. Rejects lie beside each source's output, and ingest counts
    cover all records so far.
    """
    # No source waits for another one's micro-batches; the detection jobs close their open windows themselves.
    with J.data_batches_only(spark), ThreadPoolExecutor() as pool:
        web = pool.submit(web_detection, spark, web_source, _p(out, "web"), _p(checkpoint, "web"))
        db = pool.submit(db_detection, spark, audit_source, _p(out, "db"), _p(checkpoint, "db"))
        others = [
            pool.submit(_rejects_stream, spark, R.decode_host_alerts, host_source, _p(out, "wazuh"), _p(checkpoint, "wazuh")),
            pool.submit(stream_events, spark, web_source, host_source, out, checkpoint),
        ]
        web_alerts, db_alerts = web.result(), db.result()
        for other in others:
            other.result()
    alerts = N.normalize_web_alerts(web_alerts).unionByName(N.normalize_db_alerts(db_alerts, db_host))
    write_snapshot(N.with_event_date(alerts), _p(out, "events"), partition_by=["event_date"])
    events = event_table(spark, _p(out, "events"))
    records = _of_sources(web=read_topic_table(spark, web_source), wazuh=read_topic_table(spark, host_source))
    rejects = _of_sources(**{name: read_versions(spark, _p(out, name, "rejects")) for name in ("web", "wazuh")})
    N.stored_counts(events, records, rejects).write.mode("overwrite").parquet(_p(out, "ingest_counts"))
    return events


def _of_sources(web: DataFrame, wazuh: DataFrame) -> DataFrame:
    """One row per web and host record, naming the source type of its events."""
    return web.select(F.lit("web").alias("source_type")).union(wazuh.select(F.lit("wazuh")))


def event_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored events: those appended as they came, and the alerts as last switched to."""
    appended = spark.read.parquet(path).drop("source", "batch")
    alerts = read_snapshot(spark, path)
    return appended if alerts is None else appended.unionByName(alerts)


def audit_trail(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Append who ran what on which table to the audit log, from the audited statements.

    Ids count on from batch to batch. A batch that a restart replays replaces its
    own rows and gives them ids from the same start, so no row is added twice.
    """
    _rejects_stream(spark, R.decode_audit, source, out, checkpoint)
    log = _p(out, "audit_log")

    def append(batch: DataFrame, batch_id: int) -> None:
        before = read_versions(batch.sparkSession, log).where(F.col("version") < batch_id) if batch_id else None
        last = before.agg(F.max("id")).first()[0] if before else None
        with numbered(batch, "id", (last or 0) + 1) as rows:
            write_version(rows, log, batch_id)

    trail = A.audit_trail(A.with_flags(R.accepted(R.decode_audit(stream_topic_table(spark, source)))))
    writer = trail.writeStream.option("checkpointLocation", _p(checkpoint, "audit_log")).foreachBatch(append)
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_versions(spark, log).drop("version")


def correlation(spark: SparkSession, events_path: str, out: str) -> DataFrame:
    """Incidents of the five correlation rules over the stored event table."""
    incidents = C.correlate(event_table(spark, events_path))
    incidents.write.mode("overwrite").parquet(_p(out, "incidents"))
    keyed_json(incidents, "rule").write.mode("overwrite").parquet(_p(out, "published"))
    return spark.read.parquet(_p(out, "incidents"))


def incident_cases(
    spark: SparkSession, web_source: str, audit_source: str, host_source: str, out: str,
    thresholds: C.Thresholds = C.Thresholds(), db_host: str = N.DB_HOST,
) -> DataFrame:
    """Detect, normalize and correlate recorded topics, and merge repeated incidents into cases.

    Writes the event table, the incidents, the incidents as messages keyed by rule,
    and the cases. Web alerts carry the IP of each hit.
    """
    web = R.accepted(R.decode_web(read_topic_table(spark, web_source)))
    statements = A.with_flags(R.accepted(R.decode_audit(read_topic_table(spark, audit_source))))
    hosts = R.accepted(R.decode_host_alerts(read_topic_table(spark, host_source)))
    events = N.normalize(W.web_alerts(web, per_ip=True), A.db_alerts(statements), web, hosts, db_host)
    events.write.mode("overwrite").partitionBy("event_date").parquet(_p(out, "events"))
    alerts = spark.read.parquet(_p(out, "events")).where("source_type <> 'web'")
    C.correlate(alerts, thresholds).write.mode("overwrite").parquet(_p(out, "incidents"))
    incidents = spark.read.parquet(_p(out, "incidents"))
    keyed_json(incidents, "rule").write.mode("overwrite").parquet(_p(out, "published"))
    C.cases(incidents).write.mode("overwrite").parquet(_p(out, "cases"))
    return spark.read.parquet(_p(out, "cases"))


def publish_results(
    spark: SparkSession, shop_source: str, web_source: str, audit_source: str, out: str,
    shop_topic: str = "events-stats", web_topic: str = "log-stats", alert_topic: str = "security-alerts", db_topic: str = "db-alerts",
) -> DataFrame:
    """Publish window statistics keyed by their start and alerts keyed by severity, each to its topic.

    ``out`` holds what was published. Running again, after a stop or with more
    records, adds only the messages that are missing there.
    """
    web = R.accepted(R.decode_web(read_topic_table(spark, web_source)))
    shop = S.shop_window_stats(R.accepted(R.decode_shop(read_topic_table(spark, shop_source))))
    alerts = A.db_alerts(A.with_flags(R.accepted(R.decode_audit(read_topic_table(spark, audit_source)))))
    start, severity = F.unix_seconds("window_start"), F.col("severity")
    wanted = messages(shop, shop_topic, start).union(messages(W.web_window_stats(web), web_topic, start))
    wanted = wanted.union(messages(W.web_alerts(web), alert_topic, severity)).union(messages(alerts, db_topic, severity))
    spark.createDataFrame([], wanted.schema).write.mode("append").parquet(out)
    unpublished(wanted, spark.read.parquet(out)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def log_file_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest all raw access-log files under a folder and report on each file.

    Writes the parsed lines, their records keyed by ip, and the rejected lines with
    file name, line number and reason.
    """
    parsed = L.parse_access_log(L.read_log_files(spark, folder), ("file_name", "block", "row"))
    parsed.write.mode("overwrite").parquet(_p(out, "lines"))
    lines = spark.read.parquet(_p(out, "lines"))
    records = lines.where("reason is null").select("ip", "ts", "method", "path", "status", "bytes", "ua")
    keyed_json(records, "ip").write.mode("overwrite").parquet(_p(out, "published"))
    rejected = lines.where("reason is not null").select("file_name", "block", "row", "reason")
    L.number_lines(rejected, lines).select("file_name", "line_no", "reason").write.mode("overwrite").parquet(_p(out, "rejects"))
    return L.file_report(lines)


def web_log_ingest(spark: SparkSession, lines: str, out: str) -> DataFrame:
    """Parse access-log lines; publish records keyed by ip; keep rejects and counts."""
    parsed = L.parse_access_log(L.read_access_lines(spark, lines))
    records = L.parsed_lines(parsed)
    records.write.mode("overwrite").parquet(_p(out, "records"))
    L.rejected_lines(parsed).write.mode("overwrite").parquet(_p(out, "rejects"))
    L.line_counts(parsed).write.mode("overwrite").parquet(_p(out, "counts"))
    stored = spark.read.parquet(_p(out, "records"))
    keyed_json(stored.select("ip", "ts", "method", "path", "status", "bytes", "ua"), "ip").write.mode(
        "overwrite"
    ).parquet(_p(out, "published"))
    return stored


def access_log_replay(spark: SparkSession, lines: str, out: str, limit: int = W.REQUEST_LIMIT, top: int = W.TOP_PATHS) -> DataFrame:
    """Replay access-log files end to end: records, window stats, alerts and the traffic report."""
    records = web_log_ingest(spark, lines, _p(out, "ingest"))
    stats = W.web_window_stats(records, limit, top)
    stats.write.mode("overwrite").parquet(_p(out, "stats"))
    stored = spark.read.parquet(_p(out, "stats"))
    keyed_json(stored, "window_start").write.mode("overwrite").parquet(_p(out, "published_stats"))
    alerts = W.web_alerts(records, request_limit=limit)
    alerts.write.mode("overwrite").parquet(_p(out, "alerts"))
    keyed_json(spark.read.parquet(_p(out, "alerts")), "severity").write.mode("overwrite").parquet(_p(out, "published_alerts"))
    reports = {
        "web_summary": RP.web_summary(stored),
        "status_share": RP.status_share(stored),
        "method_share": RP.method_share(stored),
        "top_pages": RP.top_pages(stored),
        "recent_web_windows": RP.recent_web_windows(stored),
        "suspicious_ip_list": RP.suspicious_ip_list(stored),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(_p(out, "reports", name))
    return stored


def client_bulk_load(spark: SparkSession, accounts: str, imports: str, out: str) -> DataFrame:
    """Append importable clients to the client table ``accounts``, a folder, and count the skipped rows.

    Running again finds them in the table and adds nobody.
    """
    loaded, skipped = B.bulk_load(spark.read.parquet(accounts), spark.read.parquet(imports))
    loaded.write.mode("overwrite").parquet(_p(out, "loaded"))
    skipped.agg(F.count(F.lit(1)).alias("skipped")).write.mode("overwrite").parquet(_p(out, "skipped_count"))
    stored = spark.read.parquet(_p(out, "loaded"))
    B.append_rows(stored, accounts)
    return stored


def stream_events(
    spark: SparkSession,
    web_source: str,
    host_source: str,
    out: str,
    checkpoint: str,
) -> DataFrame:
    """Normalize web errors and host alerts as streams into the event table.

    Each micro-batch is written to ``<out>/events/source=<s>/batch=<N>``,
    partitioned by ``event_date``; a replayed batch overwrites its own folder,
    so a restart never stores an event twice. Returns the event table.
    """

    def writer(source_name: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            path = _p(out, "events", f"source={source_name}", f"batch={batch_id}")
            batch.write.mode("overwrite").partitionBy("event_date").parquet(path)

        return handle

    streams = [
        ("web", lambda rec: N.with_event_date(N.normalize_web_errors(R.accepted(R.decode_web(rec)))), web_source),
        ("wazuh", lambda rec: N.with_event_date(N.normalize_host_alerts(R.accepted(R.decode_host_alerts(rec)))), host_source),
    ]
    queries = [
        transform(stream_topic_table(spark, source))
        .writeStream.option("checkpointLocation", _p(checkpoint, f"events_{name}"))
        .foreachBatch(writer(name))
        .trigger(availableNow=True)
        .start()
        for name, transform, source in streams
    ]
    for query in queries:
        query.awaitTermination()
    return event_table(spark, _p(out, "events"))
