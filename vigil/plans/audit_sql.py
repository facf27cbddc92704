"""DuckDB SQL stating the database audit queries' results over the ``audit_topic`` view."""

# Decoded statements with defaults, referenced tables and the three flags.
AUDIT_CTE = r"""
audit_raw AS (
    SELECT "partition", "offset", "timestamp" AS rec_ts, try(decode("value")) AS txt FROM audit_topic
),
audit_json AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM audit_raw
),
audit_fields AS (
    SELECT "partition", "offset", rec_ts, j,
        coalesce(CASE WHEN json_type(j, '$.user_db') = 'VARCHAR' THEN j->>'$.user_db' END, 'unknown') AS user_db,
        coalesce(CASE WHEN json_type(j, '$.ip_source') = 'VARCHAR' THEN j->>'$.ip_source' END, '') AS ip_source,
        coalesce(CASE WHEN json_type(j, '$.query_text') = 'VARCHAR' THEN j->>'$.query_text' END, '') AS query_text,
        CASE WHEN json_type(j, '$.query_type') = 'VARCHAR' THEN j->>'$.query_type' END AS qt,
        coalesce(CASE WHEN json_type(j, '$.rows_returned') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.rows_returned')::BIGINT END, 0) AS rows_returned,
        CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.duration_ms')::BIGINT END AS duration_ms,
        CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN j->>'$.ts' END AS tstxt
    FROM audit_json
),
audit AS (
    SELECT "partition", "offset",
        coalesce(CASE WHEN regexp_full_match(tstxt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
                      THEN try_cast(tstxt AS TIMESTAMPTZ) END, rec_ts) AS ts,
        user_db, ip_source, query_text,
        coalesce(qt, upper(regexp_extract(query_text, '^\s*(\S+)', 1))) AS query_type,
        rows_returned, duration_ms
    FROM audit_fields WHERE j IS NOT NULL
),
audit_tok AS (
    SELECT *, string_split_regex(translate(lower(query_text), '()', '  '), '\s+') AS toks FROM audit
),
flagged AS (
    SELECT "partition", "offset", ts, user_db, ip_source, query_text, query_type, rows_returned, duration_ms,
        to_timestamp((epoch_us(ts) // 10000000) * 10) AS window_start,
        list_sort(list_distinct(list_filter(
            list_transform(toks, lambda t, i: CASE WHEN t IN ('from', 'join', 'into', 'update', 'table')
                                               THEN trim(toks[i + 1], ',;') END),
            lambda x: x IS NOT NULL AND regexp_full_match(x, '[\p{L}_][\p{L}\p{Nd}_]*')
                 AND x NOT IN ('from', 'join', 'into', 'update', 'table')))) AS tables,
        contains(lower(query_text), 'select *') AND NOT contains(lower(query_text), 'where') AS is_dump,
        coalesce(query_type IN ('CREATE', 'DROP', 'ALTER', 'GRANT', 'REVOKE', 'COPY'), false) AS is_ddl,
        regexp_matches(lower(query_text), 'information_schema|pg_tables|pg_user|pg_roles|pg_catalog') AS is_recon
    FROM audit_tok
),
activity AS (
    SELECT a.window_start, a.user_db, a.queries, a.rows,
           coalesce(t.tables, []::VARCHAR[]) AS tables, coalesce(t.sensitive, []::VARCHAR[]) AS sensitive
    FROM (SELECT window_start, user_db, count(*)::BIGINT AS queries, sum(rows_returned)::BIGINT AS rows
          FROM flagged GROUP BY ALL) a
    LEFT JOIN (
        SELECT window_start, user_db, list_sort(list(DISTINCT tb)) AS tables,
               list_sort(list(DISTINCT tb) FILTER (WHERE tb IN ('clients', 'paiements', 'employes', 'contrats'))) AS sensitive
        FROM (SELECT window_start, user_db, unnest(tables) AS tb FROM flagged) GROUP BY ALL
    ) t USING (window_start, user_db)
),
db_alerts AS (
    SELECT window_start, 'CRITICAL' AS severity, 'TABLE_DUMP' AS rule,
           'full read of sensitive tables: ' || array_to_string(st, ', ') AS description, user_db, st AS tables,
           left(query_text, 120) AS query, NULL::BIGINT AS "count", NULL::BIGINT AS rows, "partition", "offset"
    FROM (SELECT *, list_sort(list_intersect(tables, ['clients', 'paiements', 'employes', 'contrats'])) AS st FROM flagged)
    WHERE is_dump AND len(st) > 0
    UNION ALL
    SELECT window_start, 'CRITICAL', 'UNAUTHORIZED_DDL', 'schema or rights change by non-admin ' || user_db, user_db,
           NULL, left(query_text, 120), NULL, NULL, "partition", "offset"
    FROM flagged WHERE is_ddl AND user_db <> 'dba_user'
    UNION ALL
    SELECT window_start, 'HIGH', 'DB_RECON', 'system catalog probe by ' || user_db, user_db,
           NULL, left(query_text, 120), NULL, NULL, "partition", "offset"
    FROM flagged WHERE is_recon AND user_db <> 'dba_user'
    UNION ALL
    SELECT window_start, 'HIGH', 'HIGH_QUERY_VOLUME',
           printf('%s sent %d statements in one window (limit 30)', user_db, queries), user_db,
           NULL, NULL, queries, NULL, NULL, NULL
    FROM activity WHERE queries > 30
    UNION ALL
    SELECT window_start, 'HIGH', 'HIGH_ROWS_RETURNED',
           printf('%s read %d rows in one window (limit 500)', user_db, rows), user_db,
           NULL, NULL, NULL, rows, NULL, NULL
    FROM activity WHERE rows > 500
    UNION ALL
    SELECT window_start, 'MEDIUM', 'MULTI_TABLE_ACCESS',
           user_db || ' touched sensitive tables: ' || array_to_string(sensitive, ', '), user_db,
           sensitive, NULL, NULL, NULL, NULL, NULL
    FROM activity WHERE len(sensitive) >= 3
)
"""

_A = "WITH " + AUDIT_CTE
_END = "window_start + INTERVAL 10 SECOND AS window_end"

DECODE_AUDIT_RECORDS_SQL = _A + """
SELECT "partition", "offset", ts, user_db, ip_source, query_text, query_type, rows_returned, duration_ms FROM audit
"""

REFERENCED_TABLES_SQL = _A + """
SELECT "partition", "offset", user_db, tables FROM flagged
"""

CLASSIFY_QUERIES_SQL = _A + """
SELECT "partition", "offset", user_db, query_type, is_dump, is_ddl, is_recon FROM flagged
"""

DB_USER_ACTIVITY_SQL = _A + f"""
SELECT window_start, {_END}, user_db, queries, rows, tables,
       (sum(queries) OVER (PARTITION BY window_start))::BIGINT AS window_queries,
       (count(*) OVER (PARTITION BY window_start))::BIGINT AS window_users
FROM activity
"""

TABLE_DUMP_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, tables, query, "partition", "offset"
FROM db_alerts WHERE rule = 'TABLE_DUMP'
"""

UNAUTHORIZED_DDL_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, query, "partition", "offset"
FROM db_alerts WHERE rule = 'UNAUTHORIZED_DDL'
"""

DB_RECON_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, query, "partition", "offset"
FROM db_alerts WHERE rule = 'DB_RECON'
"""

HIGH_QUERY_VOLUME_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, "count" FROM db_alerts WHERE rule = 'HIGH_QUERY_VOLUME'
"""

HIGH_ROWS_RETURNED_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, rows FROM db_alerts WHERE rule = 'HIGH_ROWS_RETURNED'
"""

MULTI_TABLE_ACCESS_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, tables FROM db_alerts WHERE rule = 'MULTI_TABLE_ACCESS'
"""

DB_ALERTS_SQL = _A + f"""
SELECT window_start, {_END}, severity, rule, description, user_db, tables, query, "count", rows FROM db_alerts
"""

DB_USER_DAY_PROFILE_SQL = _A + """
, prof AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, user_db, count(*)::BIGINT AS statements, sum(rows_returned)::BIGINT AS rows,
           list_sort(list_distinct(flatten(list(list_intersect(tables, ['clients', 'paiements', 'employes', 'contrats']))))) AS sensitive_tables
    FROM flagged GROUP BY ALL
),
al AS (
    SELECT day, user_db, map_from_entries(list({'k': rule, 'v': n} ORDER BY rule)) AS alerts
    FROM (SELECT (window_start AT TIME ZONE 'UTC')::DATE AS day, user_db, rule, count(*)::BIGINT AS n FROM db_alerts GROUP BY ALL)
    GROUP BY ALL
)
SELECT day, user_db, statements, rows, sensitive_tables, coalesce(alerts, MAP {}::MAP(VARCHAR, BIGINT)) AS alerts
FROM prof LEFT JOIN al USING (day, user_db)
"""
