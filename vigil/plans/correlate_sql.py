"""DuckDB SQL stating the correlation rules' incidents over the event table.

Ticks are whole minutes; an event at ts belongs to the look-backs of the
ticks floor_minute(ts) + k minutes for k = 1..L. Evidence is the earliest
qualifying events by ts, then the other fields. Each rule is a named common
table expression so the incident stream and its reports can combine them.
"""

from vigil.operators.triage import FALLBACK, RULE_CATALOG
from vigil.plans.events_sql import EVENTS_PER_IP_WITH, EVENTS_WITH

_FIELDS = 'ts, source_type, severity, rule, description, ip_source, "user", host'
_STRUCT = ("{'ts': ts, 'source_type': source_type, 'severity': severity, 'rule': rule, 'description': description, "
           "'ip_source': ip_source, 'user': \"user\", 'host': host}")


def _cells(n: int, lookback: int, where: str, side: str, evidence: int, key: str = "''") -> str:
    return f"""
, c{n} AS (
    SELECT {_FIELDS}, {side} AS side, {key} AS key, date_trunc('minute', ts) + to_minutes(k) AS tick
    FROM events, range(1, {lookback + 1}) r(k)
    WHERE {where}
),
c{n}_ev AS (
    SELECT tick, key, list(e ORDER BY side, rn) AS evidence FROM (
        SELECT tick, key, side, {_STRUCT} AS e,
               row_number() OVER (PARTITION BY tick, key, side
                                  ORDER BY ts, source_type, severity, rule, description, ip_source, "user", host) AS rn
        FROM c{n} WHERE side <= 1
    ) WHERE rn <= {evidence} GROUP BY tick, key
)
"""


RULES_CTE = (
    _cells(1, 5, "(source_type = 'security' AND rule = 'SUSPICIOUS_PATH') OR (source_type = 'db' AND rule = 'TABLE_DUMP')",
           "CASE WHEN source_type = 'db' THEN 1 WHEN ip_source <> '' THEN 0 ELSE 2 END", 3)
    + """
, r1 AS (
    SELECT tick AS ts, 'CRITICAL' AS severity, 'RECON_TO_EXFIL' AS rule,
           printf('%d web probes and %d sensitive table dumps within %s', n0 + n2, n1, '5 minutes') AS description,
           recon_ips, (n0 + n2)::BIGINT AS recon_count, n1::BIGINT AS db_dump_count, evidence
    FROM (
        SELECT tick, key, count(*) FILTER (WHERE side = 0) AS n0, count(*) FILTER (WHERE side = 1) AS n1,
               count(*) FILTER (WHERE side = 2) AS n2,
               list_slice(list_sort(list(DISTINCT ip_source) FILTER (WHERE side = 0)), 1, 5) AS recon_ips
        FROM c1 GROUP BY tick, key
    ) JOIN c1_ev USING (tick, key) WHERE n0 > 0 AND n1 > 0
)
"""
    + _cells(2, 2, "severity = 'CRITICAL' AND source_type IN ('security', 'db')",
             "CASE WHEN source_type = 'security' THEN 0 ELSE 1 END", 2)
    + """
, r2 AS (
    SELECT tick AS ts, 'CRITICAL' AS severity, 'MULTI_SOURCE_CRITICAL' AS rule,
           printf('critical alerts from web (%d) and database (%d) within %s', n0, n1, '2 minutes') AS description,
           security_rules, db_rules, n0::BIGINT AS security_count, n1::BIGINT AS db_count, evidence
    FROM (
        SELECT tick, key, count(*) FILTER (WHERE side = 0) AS n0, count(*) FILTER (WHERE side = 1) AS n1,
               coalesce(list_sort(list(DISTINCT rule) FILTER (WHERE side = 0)), []) AS security_rules,
               coalesce(list_sort(list(DISTINCT rule) FILTER (WHERE side = 1)), []) AS db_rules
        FROM c2 GROUP BY tick, key
    ) JOIN c2_ev USING (tick, key) WHERE n0 > 0 AND n1 > 0
)
"""
    + _cells(3, 3, "source_type = 'security' AND severity IN ('HIGH', 'CRITICAL') AND ip_source <> ''", "0", 5, "ip_source")
    + """
, r3 AS (
    SELECT tick AS ts, 'HIGH' AS severity, 'SUSTAINED_ATTACK' AS rule,
           printf('%s triggered %d web rules within %s', key, len(rules), '3 minutes') AS description,
           key AS ip, rules, n::BIGINT AS event_count, evidence
    FROM (SELECT tick, key, list_sort(list(DISTINCT rule)) AS rules, count(*) AS n FROM c3 GROUP BY tick, key)
    JOIN c3_ev USING (tick, key) WHERE len(rules) >= 3
)
"""
    + _cells(4, 5, "source_type = 'wazuh' AND rule = 'WAZUH_5720' AND ip_source <> '' AND host <> ''", "0", 5, "ip_source")
    + """
, r4 AS (
    SELECT tick AS ts, 'CRITICAL' AS severity, 'WAZUH_LATERAL_MOVE' AS rule,
           printf('%s logged in after failures on %d hosts within %s', key, len(hosts), '5 minutes') AS description,
           key AS ip, hosts, len(hosts)::BIGINT AS host_count, evidence
    FROM (SELECT tick, key, list_sort(list(DISTINCT host)) AS hosts FROM c4 GROUP BY tick, key)
    JOIN c4_ev USING (tick, key) WHERE len(hosts) >= 2
)
"""
    + _cells(5, 5, "source_type = 'wazuh' AND severity IN ('HIGH', 'CRITICAL') AND rule IN ('WAZUH_550', 'WAZUH_553')", "0", 4)
    + """
, r5 AS (
    SELECT tick AS ts, 'HIGH' AS severity, 'WAZUH_FIM_CRITICAL' AS rule,
           printf('%d file integrity changes on %d hosts within %s', n, len(hosts), '5 minutes') AS description,
           hosts, n::BIGINT AS event_count, evidence
    FROM (
        SELECT tick, key, coalesce(list_sort(list(DISTINCT host) FILTER (WHERE host <> '')), []) AS hosts, count(*) AS n
        FROM c5 GROUP BY tick, key
    ) JOIN c5_ev USING (tick, key) WHERE len(hosts) > 0
)
, incidents AS (
    SELECT ts, rule, severity, description, evidence,
           {'ip': NULL::VARCHAR, 'recon_ips': recon_ips, 'security_rules': NULL::VARCHAR[], 'db_rules': NULL::VARCHAR[],
            'rules': NULL::VARCHAR[], 'hosts': NULL::VARCHAR[], 'recon_count': recon_count, 'db_dump_count': db_dump_count,
            'security_count': NULL::BIGINT, 'db_count': NULL::BIGINT, 'event_count': NULL::BIGINT, 'host_count': NULL::BIGINT} AS context
    FROM r1
    UNION ALL
    SELECT ts, rule, severity, description, evidence,
           {'ip': NULL, 'recon_ips': NULL, 'security_rules': security_rules, 'db_rules': db_rules, 'rules': NULL,
            'hosts': NULL, 'recon_count': NULL, 'db_dump_count': NULL, 'security_count': security_count,
            'db_count': db_count, 'event_count': NULL, 'host_count': NULL}
    FROM r2
    UNION ALL
    SELECT ts, rule, severity, description, evidence,
           {'ip': ip, 'recon_ips': NULL, 'security_rules': NULL, 'db_rules': NULL, 'rules': rules, 'hosts': NULL,
            'recon_count': NULL, 'db_dump_count': NULL, 'security_count': NULL, 'db_count': NULL,
            'event_count': event_count, 'host_count': NULL}
    FROM r3
    UNION ALL
    SELECT ts, rule, severity, description, evidence,
           {'ip': ip, 'recon_ips': NULL, 'security_rules': NULL, 'db_rules': NULL, 'rules': NULL, 'hosts': hosts,
            'recon_count': NULL, 'db_dump_count': NULL, 'security_count': NULL, 'db_count': NULL,
            'event_count': NULL, 'host_count': host_count}
    FROM r4
    UNION ALL
    SELECT ts, rule, severity, description, evidence,
           {'ip': NULL, 'recon_ips': NULL, 'security_rules': NULL, 'db_rules': NULL, 'rules': NULL, 'hosts': hosts,
            'recon_count': NULL, 'db_dump_count': NULL, 'security_count': NULL, 'db_count': NULL,
            'event_count': event_count, 'host_count': NULL}
    FROM r5
)
"""
)

_R = EVENTS_WITH + RULES_CTE

RECON_TO_EXFIL_SQL = _R + "SELECT * FROM r1"
MULTI_SOURCE_CRITICAL_SQL = _R + "SELECT * FROM r2"
SUSTAINED_ATTACK_SQL = _R + "SELECT * FROM r3"
LATERAL_MOVEMENT_SQL = _R + "SELECT * FROM r4"
FILE_INTEGRITY_BURST_SQL = _R + "SELECT * FROM r5"

RECON_TO_EXFIL_PER_IP_SQL = EVENTS_PER_IP_WITH + RULES_CTE + "SELECT * FROM r1"
SUSTAINED_ATTACK_PER_IP_SQL = EVENTS_PER_IP_WITH + RULES_CTE + "SELECT * FROM r3"

CORRELATION_JOB_SQL = _R + "SELECT ts, rule, severity, description, evidence, context FROM incidents"

EVIDENCE_ROWS_SQL = _R + """
SELECT ts AS incident_ts, rule AS incident_rule, context.ip AS incident_ip, pos::INTEGER AS position,
       e.ts AS ts, e.source_type AS source_type, e.rule AS rule,
       CASE WHEN e.ip_source <> '' THEN e.ip_source WHEN e."user" <> '' THEN e."user" ELSE '?' END AS actor,
       greatest(len(evidence) - 4, 0)::INTEGER AS more
FROM (SELECT *, unnest(list_slice(evidence, 1, 4)) AS e, generate_subscripts(list_slice(evidence, 1, 4), 1) AS pos
      FROM incidents)
"""


def _tally(stream: str, source: str, levels: tuple[str, ...]) -> str:
    values = ", ".join(f"('{lv}', {i})" for i, lv in enumerate(levels))
    return f"""
SELECT '{stream}' AS stream, l.severity, (SELECT count(*) FROM {source} s WHERE s.severity = l.severity)::BIGINT AS "count"
FROM (VALUES {values}) l(severity, o)
"""


SEVERITY_TALLY_SQL = _R + (
    _tally("web", "web_alerts", ("CRITICAL", "HIGH", "MEDIUM", "LOW"))
    + " UNION ALL " + _tally("db", "db_alerts", ("CRITICAL", "HIGH", "MEDIUM", "LOW"))
    + " UNION ALL " + _tally("incident", "incidents", ("CRITICAL", "HIGH", "MEDIUM"))
)

_CATALOG = ", ".join("('{}', '{}')".format(k, v.replace("'", "''")) for k, v in RULE_CATALOG.items())

EXPLAIN_ALERTS_SQL = _R + f"""
, catalog(rule, text) AS (VALUES {_CATALOG}),
alerts AS (
    SELECT 'db' AS stream, window_start AS ts, rule, severity FROM db_alerts
    UNION ALL SELECT 'incident', ts, rule, severity FROM incidents
)
SELECT a.stream, a.ts, a.rule, a.severity, coalesce(c.text, '{FALLBACK.replace("'", "''")}') AS explanation,
       c.text IS NOT NULL AS in_catalog
FROM alerts a LEFT JOIN catalog c USING (rule)
"""
