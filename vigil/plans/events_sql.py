"""DuckDB SQL stating the event table queries' results.

The event table is restated from the topic views: web alerts, database
alerts, web errors and host alerts mapped to the common schema, with ``raw``
written as the alert's JSON text (all columns, nulls included, times in UTC
ISO 8601) or the record's own value text.
"""

from vigil.plans.audit_sql import AUDIT_CTE
from vigil.plans.web_sql import WEB_RECORDS_CTE

_PATHS = "('/.env', '/etc/passwd', '/wp-admin/', '/admin/', '/phpmyadmin/', '/.git/config', '/config.php', '/backup.sql', '/wp-login.php', '/login')"
_AGENTS = "'sqlmap|nikto|masscan|zgrab|nmap|dirbuster|gobuster|wfuzz'"


def _iso(col: str) -> str:
    return f"strftime(({col}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')"


WEB_ALERTS_CTE = f"""
web_ipc AS (SELECT window_start, ip, count(*)::BIGINT AS n FROM web GROUP BY ALL),
web_rates AS (
    SELECT window_start, count(*) AS total,
           count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n5,
           count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n4
    FROM web GROUP BY window_start
),
web_alerts AS (
    SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 'CRITICAL' AS severity,
           'HIGH_REQUEST_RATE' AS rule, printf('%s sent %d requests in one window (limit 50)', ip, n) AS description,
           ip, n AS "count", NULL::DOUBLE AS rate, NULL::VARCHAR[] AS paths, NULL::VARCHAR[] AS user_agents
    FROM web_ipc WHERE n > 50
    UNION ALL
    SELECT window_start, window_start + INTERVAL 10 SECOND, 'HIGH', 'HIGH_5XX_RATE',
           printf('5xx responses: %d of %d requests, above 0.2', n5, total), NULL, n5::BIGINT,
           ((2000 * n5 + total) // (2 * total)) / 1000.0, NULL, NULL
    FROM web_rates WHERE n5 > 0.20 * total
    UNION ALL
    SELECT window_start, window_start + INTERVAL 10 SECOND, 'HIGH', 'SUSPICIOUS_PATH',
           'probe paths requested: ' || array_to_string(list_sort(list(DISTINCT path)), ', '), NULL, NULL, NULL,
           list_sort(list(DISTINCT path)), NULL
    FROM web WHERE path IN {_PATHS} GROUP BY window_start
    UNION ALL
    SELECT window_start, window_start + INTERVAL 10 SECOND, 'MEDIUM', 'MALICIOUS_USER_AGENT',
           'offensive user agents: ' || array_to_string(list_sort(list(DISTINCT ua)), ', '), NULL, NULL, NULL, NULL,
           list_sort(list(DISTINCT ua))
    FROM web WHERE regexp_matches(lower(ua), {_AGENTS}) GROUP BY window_start
    UNION ALL
    SELECT window_start, window_start + INTERVAL 10 SECOND, 'MEDIUM', 'HIGH_4XX_RATE',
           printf('4xx responses: %d of %d requests, above 0.3', n4, total), NULL, n4::BIGINT,
           ((2000 * n4 + total) // (2 * total)) / 1000.0, NULL, NULL
    FROM web_rates WHERE n4 > 0.30 * total
)
"""

HOST_CTE = r"""
host_raw AS (SELECT "partition", "offset", "timestamp" AS rec_ts, try(decode("value")) AS txt FROM hostalert_topic),
host_json AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM host_raw
),
host AS (
    SELECT txt,
        coalesce(CASE WHEN regexp_full_match(tstxt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
                      THEN try_cast(tstxt AS TIMESTAMPTZ) END, rec_ts) AS ts,
        rule_id, rule_description, rule_level, rule_groups, agent_name, agent_ip, srcip, dstuser
    FROM (
        SELECT txt, rec_ts,
            CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j->>'$.timestamp' END AS tstxt,
            CASE WHEN json_type(j, '$.rule.id') = 'VARCHAR' THEN j->>'$.rule.id' END AS rule_id,
            CASE WHEN json_type(j, '$.rule.description') = 'VARCHAR' THEN j->>'$.rule.description' END AS rule_description,
            CASE WHEN json_type(j, '$.rule.level') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.rule.level')::BIGINT END AS rule_level,
            CASE WHEN json_type(j, '$.rule.groups') = 'ARRAY' THEN json_extract_string(j, '$.rule.groups[*]') END AS rule_groups,
            CASE WHEN json_type(j, '$.agent.name') = 'VARCHAR' THEN j->>'$.agent.name' END AS agent_name,
            CASE WHEN json_type(j, '$.agent.ip') = 'VARCHAR' THEN j->>'$.agent.ip' END AS agent_ip,
            CASE WHEN json_type(j, '$.data.srcip') = 'VARCHAR' THEN j->>'$.data.srcip' END AS srcip,
            CASE WHEN json_type(j, '$.data.dstuser') = 'VARCHAR' THEN j->>'$.data.dstuser' END AS dstuser
        FROM host_json WHERE j IS NOT NULL
    )
)
"""

NORMALIZED_CTE = f"""
ev_web_alerts AS (
    SELECT window_start AS ts, 'security' AS source_type, coalesce(severity, 'MEDIUM') AS severity,
           coalesce(rule, 'UNKNOWN') AS rule, coalesce(description, '') AS description, coalesce(ip, '') AS ip_source,
           '' AS "user", '' AS host, ['web', 'soc'] AS tags,
           json_object('window_start', {_iso('window_start')}, 'window_end', {_iso('window_end')}, 'severity', severity,
                       'rule', rule, 'description', description, 'ip', ip, 'count', "count", 'rate', rate,
                       'paths', paths, 'user_agents', user_agents)::VARCHAR AS raw
    FROM web_alerts
),
ev_db_alerts AS (
    SELECT window_start AS ts, 'db' AS source_type, coalesce(severity, 'MEDIUM') AS severity,
           coalesce(rule, 'UNKNOWN') AS rule, coalesce(description, '') AS description, '' AS ip_source,
           coalesce(user_db, '') AS "user", 'postgres-lab' AS host, ['database', 'dlp'] || coalesce(tables, []) AS tags,
           json_object('window_start', {_iso('window_start')}, 'window_end', {_iso('window_start + INTERVAL 10 SECOND')},
                       'severity', severity, 'rule', rule, 'description', description, 'user_db', user_db,
                       'tables', tables, 'query', query, 'count', "count", 'rows', rows)::VARCHAR AS raw
    FROM db_alerts
),
ev_web_errors AS (
    SELECT w.ts, 'web' AS source_type, CASE WHEN status >= 500 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
           'HTTP_' || status AS rule, method || ' ' || path || ' -> ' || status AS description, ip AS ip_source,
           '' AS "user", '' AS host, ['web', 'http', lower(method)] AS tags, r.txt AS raw
    FROM web w JOIN web_raw r USING ("partition", "offset")
    WHERE status >= 400
),
ev_host AS (
    SELECT ts, 'wazuh' AS source_type,
           CASE WHEN coalesce(rule_level, 1) >= 10 THEN 'CRITICAL' WHEN coalesce(rule_level, 1) >= 7 THEN 'HIGH'
                WHEN coalesce(rule_level, 1) >= 4 THEN 'MEDIUM' ELSE 'INFO' END AS severity,
           'WAZUH_' || coalesce(rule_id, 'UNKNOWN') AS rule, coalesce(rule_description, '') AS description,
           coalesce(srcip, agent_ip, '') AS ip_source, coalesce(dstuser, '') AS "user", coalesce(agent_name, '') AS host,
           ['wazuh', 'hids'] || coalesce(rule_groups, []) AS tags, txt AS raw
    FROM host
),
events AS (
    SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS event_date FROM (
        SELECT * FROM ev_web_alerts UNION ALL SELECT * FROM ev_db_alerts
        UNION ALL SELECT * FROM ev_web_errors UNION ALL SELECT * FROM ev_host
    )
)
"""

# Web alerts with per-IP mode on: the 5xx rule names each IP with a 5xx response,
# and probe-path alerts are per window and IP.
WEB_ALERTS_PER_IP_CTE = (
    WEB_ALERTS_CTE.replace(
        """'HIGH_5XX_RATE',
           printf('5xx responses: %d of %d requests, above 0.2', n5, total), NULL, n5::BIGINT,
           ((2000 * n5 + total) // (2 * total)) / 1000.0, NULL, NULL
    FROM web_rates WHERE n5 > 0.20 * total""",
        """'HIGH_5XX_RATE',
           printf('5xx responses: %d of %d requests, above 0.2', n5, total), ip, n5::BIGINT,
           ((2000 * n5 + total) // (2 * total)) / 1000.0, NULL, NULL
    FROM web_rates JOIN (SELECT DISTINCT window_start, ip FROM web WHERE status BETWEEN 500 AND 599) USING (window_start)
    WHERE n5 > 0.20 * total""",
    )
    .replace(
        "'probe paths requested: ' || array_to_string(list_sort(list(DISTINCT path)), ', '), NULL, NULL, NULL,",
        "'probe paths requested: ' || array_to_string(list_sort(list(DISTINCT path)), ', '), ip, NULL, NULL,",
    )
    .replace(f"FROM web WHERE path IN {_PATHS} GROUP BY window_start", f"FROM web WHERE path IN {_PATHS} GROUP BY window_start, ip")
)

EVENTS_WITH = "WITH " + WEB_RECORDS_CTE + "," + WEB_ALERTS_CTE + "," + AUDIT_CTE + "," + HOST_CTE + "," + NORMALIZED_CTE
EVENTS_PER_IP_WITH = (
    "WITH " + WEB_RECORDS_CTE + "," + WEB_ALERTS_PER_IP_CTE + "," + AUDIT_CTE + "," + HOST_CTE + "," + NORMALIZED_CTE
)
_EIGHT = 'ts, source_type, severity, rule, description, ip_source, "user", host'
_TEN = _EIGHT + ", tags, raw"

NORMALIZE_WEB_ALERTS_SQL = EVENTS_WITH + f"SELECT {_TEN} FROM ev_web_alerts"
NORMALIZE_DB_ALERTS_SQL = EVENTS_WITH + f"SELECT {_TEN} FROM ev_db_alerts"
NORMALIZE_WEB_ERRORS_SQL = EVENTS_WITH + f"SELECT {_TEN} FROM ev_web_errors"
NORMALIZE_HOST_ALERTS_SQL = EVENTS_WITH + f"SELECT {_TEN} FROM ev_host"
EVENT_NORMALIZATION_JOB_SQL = EVENTS_WITH + f"SELECT {_TEN}, event_date FROM events"

INGEST_COUNTS_SQL = EVENTS_WITH + """
SELECT 'security' AS source_type, count(*)::BIGINT AS indexed, 0::BIGINT AS skipped, 0::BIGINT AS rejected FROM web_alerts
UNION ALL SELECT 'db', count(*)::BIGINT, 0, 0 FROM db_alerts
UNION ALL SELECT 'web', (SELECT count(*) FROM web WHERE status >= 400)::BIGINT,
                 (SELECT count(*) FROM web WHERE status < 400)::BIGINT,
                 ((SELECT count(*) FROM weblog_topic) - (SELECT count(*) FROM web))::BIGINT
UNION ALL SELECT 'wazuh', (SELECT count(*) FROM host)::BIGINT, 0,
                 ((SELECT count(*) FROM hostalert_topic) - (SELECT count(*) FROM host))::BIGINT
"""

SEARCH_EVENTS_SQL = EVENTS_WITH + f"""
SELECT {_EIGHT},
       (row_number() OVER (ORDER BY ts DESC, source_type, severity, rule, description, ip_source, "user", host))::BIGINT AS "rank"
FROM events WHERE ts >= TIMESTAMPTZ '2026-06-09 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-10 00:00:00+00'
"""

SEARCH_TEXT_SQL = EVENTS_WITH + f"""
SELECT {_EIGHT} FROM events
WHERE list_contains(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+'), 'authentication')
  AND list_contains(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{Nd}}]+'), 'failed')
"""

ENTITY_TIMELINE_SQL = EVENTS_WITH + f"""
SELECT {_EIGHT},
       (row_number() OVER (ORDER BY ts, source_type, severity, rule, description, ip_source, "user", host))::BIGINT AS position
FROM events WHERE host = 'postgres-lab'
"""

EVENT_COUNTS_SQL = EVENTS_WITH + """
SELECT event_date, source_type, severity, count(*)::BIGINT AS "count" FROM events GROUP BY ALL
"""

TOP_ALERT_IPS_SQL = EVENTS_WITH + """
, q AS (
    SELECT ip_source AS ip, count(*)::BIGINT AS events, count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical,
           list_sort(list(DISTINCT source_type)) AS sources, list_sort(list(DISTINCT rule)) AS rules,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM events WHERE severity IN ('HIGH', 'CRITICAL') AND ip_source <> '' GROUP BY ip_source
)
SELECT (row_number() OVER (ORDER BY events DESC, ip))::INTEGER AS "rank", ip, events, critical, sources, rules, first_ts, last_ts
FROM q ORDER BY events DESC, ip LIMIT 20
"""

WEB_DETECTION_JOB_SQL = "WITH " + WEB_RECORDS_CTE + "," + WEB_ALERTS_CTE + """
SELECT window_start, window_end, severity, rule, description, ip, "count", rate, paths, user_agents FROM web_alerts
"""
