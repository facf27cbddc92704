"""DuckDB SQL stating the web queries' results, over views named after the tables.

These are independent restatements used as tests: each constant is a full
query over the ``weblog_topic`` view.
"""

# Decoded web records: a UTF-8 JSON object with text ip, method, path and an
# integer status; event time from ts in access-log format, else the record time.
WEB_RECORDS_CTE = r"""
web_raw AS (
    SELECT "partition", "offset", "timestamp" AS rec_ts, try(decode("key")) AS "key",
           try(decode("value")) AS txt
    FROM weblog_topic
),
web_json AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
    FROM web_raw
),
web_fields AS (
    SELECT "partition", "offset", "key", rec_ts, j,
        CASE WHEN json_type(j, '$.ip') = 'VARCHAR' THEN j->>'$.ip' END AS ip,
        CASE WHEN json_type(j, '$.method') = 'VARCHAR' THEN j->>'$.method' END AS method,
        CASE WHEN json_type(j, '$.path') = 'VARCHAR' THEN j->>'$.path' END AS path,
        CASE WHEN json_type(j, '$.status') IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>'$.status' AS INTEGER) END AS status,
        CASE WHEN json_type(j, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.bytes')::BIGINT ELSE 0 END AS bytes,
        CASE WHEN json_type(j, '$.ua') = 'VARCHAR' THEN j->>'$.ua' ELSE '' END AS ua,
        try_strptime(CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN j->>'$.ts' END, '%d/%b/%Y:%H:%M:%S %z') AS vts
    FROM web_json
),
web AS (
    SELECT "partition", "offset", "key", coalesce(vts, rec_ts) AS ts, vts IS NULL AS ts_from_record,
           ip, method, path, status, bytes, ua,
           to_timestamp((epoch_us(coalesce(vts, rec_ts)) // 10000000) * 10) AS window_start
    FROM web_fields
    WHERE j IS NOT NULL AND ip IS NOT NULL AND method IS NOT NULL AND path IS NOT NULL AND status IS NOT NULL
)
"""

_W = "WITH " + WEB_RECORDS_CTE

DECODE_WEB_RECORDS_SQL = _W + """
SELECT "partition", "offset", "key", ts, ts_from_record, ip, method, path, status, bytes, ua FROM web
"""

FLAG_REQUESTS_SQL = _W + """
SELECT "partition", "offset", ip, path, ua,
    path IN ('/.env', '/etc/passwd', '/wp-admin/', '/admin/', '/phpmyadmin/', '/.git/config',
             '/config.php', '/backup.sql', '/wp-login.php', '/login') AS suspicious_path,
    (CASE
        WHEN contains(lower(ua), 'sqlmap') THEN 'sqlmap' WHEN contains(lower(ua), 'nikto') THEN 'nikto'
        WHEN contains(lower(ua), 'masscan') THEN 'masscan' WHEN contains(lower(ua), 'zgrab') THEN 'zgrab'
        WHEN contains(lower(ua), 'nmap') THEN 'nmap' WHEN contains(lower(ua), 'dirbuster') THEN 'dirbuster'
        WHEN contains(lower(ua), 'gobuster') THEN 'gobuster' WHEN contains(lower(ua), 'wfuzz') THEN 'wfuzz'
    END) IS NOT NULL AS bad_agent,
    CASE
        WHEN contains(lower(ua), 'sqlmap') THEN 'sqlmap' WHEN contains(lower(ua), 'nikto') THEN 'nikto'
        WHEN contains(lower(ua), 'masscan') THEN 'masscan' WHEN contains(lower(ua), 'zgrab') THEN 'zgrab'
        WHEN contains(lower(ua), 'nmap') THEN 'nmap' WHEN contains(lower(ua), 'dirbuster') THEN 'dirbuster'
        WHEN contains(lower(ua), 'gobuster') THEN 'gobuster' WHEN contains(lower(ua), 'wfuzz') THEN 'wfuzz'
    END AS matched_agent
FROM web
"""

WEB_WINDOW_TOTALS_SQL = _W + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS requests_total,
       count(DISTINCT ip)::BIGINT AS unique_ips, sum(bytes)::BIGINT AS bytes_total
FROM web GROUP BY window_start
"""

STATUS_CLASS_COUNTS_SQL = _W + """
SELECT window_start, floor(status / 100)::BIGINT::VARCHAR || 'xx' AS status_class, count(*)::BIGINT AS "count"
FROM web GROUP BY ALL
"""

METHOD_COUNTS_SQL = _W + """
SELECT window_start, method, count(*)::BIGINT AS "count" FROM web GROUP BY ALL
"""

TOP_PATHS_PER_WINDOW_SQL = _W + """
, c AS (SELECT window_start, path, count(*)::BIGINT AS n FROM web GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, path) AS rk FROM c)
SELECT window_start, rk::INTEGER AS "rank", path, n AS "count" FROM r WHERE rk <= 5
"""

SUSPICIOUS_IPS_PER_WINDOW_SQL = _W + """
, c AS (SELECT window_start, ip, count(*) AS n FROM web GROUP BY ALL)
SELECT window_start, coalesce(list_sort(list(ip) FILTER (WHERE n > 50)), []::VARCHAR[]) AS suspicious_ips
FROM c GROUP BY window_start
"""

HIGH_REQUEST_RATE_SQL = _W + """
, c AS (SELECT window_start, ip, count(*)::BIGINT AS n FROM web GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'CRITICAL' AS severity,
       'HIGH_REQUEST_RATE' AS rule, printf('%s sent %d requests in one window (limit 50)', ip, n) AS description, ip, n AS "count"
FROM c WHERE n > 50
"""

# Window shares of 5xx and 4xx responses, with the rate rounded half-up in integers.
_RATES = """
, t AS (
    SELECT window_start, count(*) AS total,
           count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n5,
           count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n4
    FROM web GROUP BY window_start
)
"""

HIGH_5XX_RATE_SQL = _W + _RATES + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'HIGH' AS severity,
       'HIGH_5XX_RATE' AS rule, printf('5xx responses: %d of %d requests, above 0.2', n5, total) AS description, NULL::VARCHAR AS ip, n5::BIGINT AS "count",
       ((2000 * n5 + total) // (2 * total)) / 1000.0 AS rate
FROM t WHERE n5 > 0.20 * total
"""

HIGH_4XX_RATE_SQL = _W + _RATES + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'MEDIUM' AS severity,
       'HIGH_4XX_RATE' AS rule, printf('4xx responses: %d of %d requests, above 0.3', n4, total) AS description, n4::BIGINT AS "count",
       ((2000 * n4 + total) // (2 * total)) / 1000.0 AS rate
FROM t WHERE n4 > 0.30 * total
"""

SUSPICIOUS_PATH_ALERTS_SQL = _W + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'HIGH' AS severity,
       'SUSPICIOUS_PATH' AS rule,
       'probe paths requested: ' || array_to_string(list_sort(list(DISTINCT path)), ', ') AS description,
       NULL::VARCHAR AS ip, list_sort(list(DISTINCT path)) AS paths
FROM web
WHERE path IN ('/.env', '/etc/passwd', '/wp-admin/', '/admin/', '/phpmyadmin/', '/.git/config',
               '/config.php', '/backup.sql', '/wp-login.php', '/login')
GROUP BY window_start
"""

MALICIOUS_USER_AGENT_SQL = _W + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'MEDIUM' AS severity,
       'MALICIOUS_USER_AGENT' AS rule,
       'offensive user agents: ' || array_to_string(list_sort(list(DISTINCT ua)), ', ') AS description,
       list_sort(list(DISTINCT ua)) AS user_agents
FROM web
WHERE regexp_matches(lower(ua), 'sqlmap|nikto|masscan|zgrab|nmap|dirbuster|gobuster|wfuzz')
GROUP BY window_start
"""

# One statistics row per window, maps built from per-dimension counts.
WEB_STATS_SQL = _W + """
, ipc AS (SELECT window_start, ip, count(*) AS n, sum(bytes) AS b FROM web GROUP BY ALL),
tot AS (
    SELECT window_start, sum(n)::BIGINT AS requests_total, count(*)::BIGINT AS unique_ips,
           sum(b)::BIGINT AS bytes_total,
           coalesce(list_sort(list(ip) FILTER (WHERE n > 50)), []::VARCHAR[]) AS suspicious_ips
    FROM ipc GROUP BY window_start
),
cls AS (
    SELECT window_start, map_from_entries(list({'k': k, 'v': n} ORDER BY k)) AS status_classes
    FROM (SELECT window_start, floor(status / 100)::BIGINT::VARCHAR || 'xx' AS k, count(*)::BIGINT AS n FROM web GROUP BY ALL)
    GROUP BY window_start
),
mth AS (
    SELECT window_start, map_from_entries(list({'k': method, 'v': n} ORDER BY method)) AS methods
    FROM (SELECT window_start, method, count(*)::BIGINT AS n FROM web GROUP BY ALL)
    GROUP BY window_start
),
pth AS (
    SELECT window_start, map_from_entries(list({'k': path, 'v': n} ORDER BY path)) AS top_paths
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, path) AS rk
        FROM (SELECT window_start, path, count(*)::BIGINT AS n FROM web GROUP BY ALL)
    ) WHERE rk <= 5
    GROUP BY window_start
)
SELECT tot.window_start, tot.window_start + INTERVAL 10 SECOND AS window_end, requests_total, unique_ips,
       bytes_total, status_classes, top_paths, methods, suspicious_ips
FROM tot JOIN cls USING (window_start) JOIN mth USING (window_start) JOIN pth USING (window_start)
"""

# Reports over the statistics rows.
_STATS = WEB_STATS_SQL.rstrip().rstrip(";")
_STATS_WITH = "WITH stats AS (" + _STATS + ")\n"

WEB_SUMMARY_SQL = _STATS_WITH + """
SELECT (SELECT count(*) FROM stats)::BIGINT AS windows,
       (SELECT coalesce(sum(requests_total), 0) FROM stats)::BIGINT AS requests,
       (SELECT coalesce(sum(bytes_total), 0) FROM stats)::DOUBLE / (1024.0 * 1024.0) AS megabytes,
       (SELECT count(DISTINCT ip) FROM (SELECT unnest(suspicious_ips) AS ip FROM stats))::BIGINT AS suspicious_ips
"""

STATUS_SHARE_SQL = _STATS_WITH + """
, c AS (SELECT "key" AS status_class, sum("value")::BIGINT AS "count" FROM (SELECT unnest(map_entries(status_classes), recursive := true) FROM stats) GROUP BY "key")
SELECT (row_number() OVER (ORDER BY status_class))::INTEGER AS "rank", status_class, "count",
       100.0::DOUBLE * "count" / (CASE WHEN (SELECT sum("count") FROM c) = 0 THEN 1 ELSE (SELECT sum("count") FROM c) END) AS pct
FROM c
"""

METHOD_SHARE_SQL = _STATS_WITH + """
, m AS (SELECT "key" AS method, sum("value")::BIGINT AS "count" FROM (SELECT unnest(map_entries(methods), recursive := true) FROM stats) GROUP BY "key"),
g AS (SELECT coalesce(sum("value"), 0) AS grand FROM (SELECT unnest(map_entries(status_classes), recursive := true) FROM stats))
SELECT (row_number() OVER (ORDER BY "count" DESC, method))::INTEGER AS "rank", method, "count",
       100.0::DOUBLE * "count" / (CASE WHEN grand = 0 THEN 1 ELSE grand END) AS pct
FROM m, g
"""

TOP_PAGES_SQL = _STATS_WITH + """
, p AS (SELECT "key" AS path, sum("value")::BIGINT AS "count" FROM (SELECT unnest(map_entries(top_paths), recursive := true) FROM stats) GROUP BY "key")
SELECT (row_number() OVER (ORDER BY "count" DESC, path))::INTEGER AS "rank", path, "count"
FROM p ORDER BY "count" DESC, path LIMIT 10
"""

RECENT_WEB_WINDOWS_SQL = _STATS_WITH + """
, r AS (SELECT * FROM stats ORDER BY window_start DESC LIMIT 10)
SELECT (row_number() OVER (ORDER BY window_start))::INTEGER AS "rank", window_start, requests_total, unique_ips,
       (bytes_total // 1024)::BIGINT AS kilobytes, len(suspicious_ips) > 0 AS suspicious
FROM r
"""

SUSPICIOUS_IP_LIST_SQL = _STATS_WITH + """
SELECT (row_number() OVER (ORDER BY ip))::INTEGER AS "rank", ip
FROM (SELECT DISTINCT unnest(suspicious_ips) AS ip FROM stats)
"""

HIGH_5XX_RATE_PER_IP_SQL = _W + _RATES + """
, ips AS (SELECT DISTINCT window_start, ip FROM web WHERE status BETWEEN 500 AND 599)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'HIGH' AS severity,
       'HIGH_5XX_RATE' AS rule, printf('5xx responses: %d of %d requests, above 0.2', n5, total) AS description,
       ip, n5::BIGINT AS "count", ((2000 * n5 + total) // (2 * total)) / 1000.0 AS rate
FROM t JOIN ips USING (window_start) WHERE n5 > 0.20 * total
"""

SUSPICIOUS_PATH_ALERTS_PER_IP_SQL = _W + """
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'HIGH' AS severity,
       'SUSPICIOUS_PATH' AS rule,
       'probe paths requested: ' || array_to_string(list_sort(list(DISTINCT path)), ', ') AS description,
       ip, list_sort(list(DISTINCT path)) AS paths
FROM web
WHERE path IN ('/.env', '/etc/passwd', '/wp-admin/', '/admin/', '/phpmyadmin/', '/.git/config',
               '/config.php', '/backup.sql', '/wp-login.php', '/login')
GROUP BY window_start, ip
"""

# Access-log lines parsed by the combined log format, matched from the start of the trimmed line.
ACCESS_CTE = r"""
lines AS (
    SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM access_lines
),
matched AS (
    SELECT file_name, line_no,
           regexp_extract(t, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+|-) "[^"]*" "([^"]*)"',
                          ['ip', 'time', 'method', 'path', 'status', 'size', 'ua']) AS g,
           regexp_matches(t, '^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) (\S+) \S+" (\d{3}) (\d+|-) "[^"]*" "([^"]*)"') AS ok
    FROM lines
),
parsed AS (
    SELECT file_name, line_no, g.ip AS ip, try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method AS method,
           g.path AS path, g.status::INTEGER AS status,
           CASE WHEN g.size = '-' THEN 0 ELSE try_cast(g.size AS BIGINT) END AS bytes, g.ua AS ua
    FROM matched WHERE ok
),
web AS (
    SELECT *, to_timestamp((epoch_us(ts) // 10000000) * 10) AS window_start
    FROM parsed WHERE ts IS NOT NULL AND bytes IS NOT NULL
)
"""

WEB_LOG_INGEST_JOB_SQL = "WITH " + ACCESS_CTE + """
SELECT file_name, line_no, ip, ts, method, path, status, bytes, ua FROM web
"""

ACCESS_LOG_REPLAY_JOB_SQL = "WITH " + ACCESS_CTE + WEB_STATS_SQL[len(_W):]
