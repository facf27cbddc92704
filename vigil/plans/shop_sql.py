"""DuckDB SQL stating the shop queries' results over the ``shop_topic`` view."""

# Decoded shop events: a UTF-8 JSON object with a text action; user from the key.
SHOP_EVENTS_CTE = r"""
shop_raw AS (
    SELECT "partition", "offset", "timestamp" AS rec_ts, try(decode("key")) AS k, try(decode("value")) AS txt
    FROM shop_topic
),
shop_json AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j FROM shop_raw
),
shop_fields AS (
    SELECT "partition", "offset", rec_ts, j,
        CASE WHEN k IS NULL OR k = '' THEN 'unknown' ELSE k END AS user_id,
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN j->>'$.session_id' END AS session_id,
        CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN j->>'$.page' END AS page,
        CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j->>'$.action' END AS action,
        CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.price')::DOUBLE ELSE 0.0 END AS price,
        CASE WHEN json_type(j, '$.ts') = 'VARCHAR' THEN j->>'$.ts' END AS tstxt
    FROM shop_json
),
shop AS (
    SELECT "partition", "offset", user_id, event_id, session_id, page, action, price,
        coalesce(CASE WHEN regexp_full_match(tstxt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})')
                      THEN try_cast(tstxt AS TIMESTAMPTZ) END, rec_ts) AS ts
    FROM shop_fields WHERE j IS NOT NULL AND action IS NOT NULL
),
shop_w AS (SELECT *, to_timestamp((epoch_us(ts) // 10000000) * 10) AS window_start FROM shop),
shop_stats AS (
    SELECT s.window_start, s.window_start + INTERVAL 10 SECOND AS window_end, s.events_total, u.unique_users,
           s.revenue, s.by_action
    FROM (
        SELECT window_start, sum(n)::BIGINT AS events_total, round(sum(rev), 2)::DOUBLE AS revenue,
               map_from_entries(list({'k': action, 'v': n} ORDER BY action)) AS by_action
        FROM (SELECT window_start, action, count(*)::BIGINT AS n, sum(price::DECIMAL(20, 6)) AS rev FROM shop_w GROUP BY ALL)
        GROUP BY window_start
    ) s JOIN (SELECT window_start, count(DISTINCT user_id)::BIGINT AS unique_users FROM shop_w GROUP BY window_start) u
    USING (window_start)
)
"""

_S = "WITH " + SHOP_EVENTS_CTE

DECODE_SHOP_RECORDS_SQL = _S + """
SELECT "partition", "offset", user_id, event_id, session_id, page, action, price, ts FROM shop
"""

SHOP_STATS_SQL = _S + """
SELECT window_start, window_end, events_total, unique_users, revenue, by_action FROM shop_stats
"""

SHOP_ACTION_COUNTS_SQL = _S + """
SELECT window_start, action, count(*)::BIGINT AS "count" FROM shop_w GROUP BY ALL
"""

SHOP_SUMMARY_SQL = _S + """
SELECT count(*)::BIGINT AS windows, coalesce(sum(events_total), 0)::BIGINT AS events,
       coalesce(round(sum(revenue::DECIMAL(20, 2)), 2), 0)::DOUBLE AS revenue
FROM shop_stats
"""

ACTION_SHARE_SQL = _S + """
, t AS (SELECT action, count(*)::BIGINT AS total FROM shop GROUP BY action),
g AS (SELECT sum(total) AS grand FROM t)
SELECT (row_number() OVER (ORDER BY total DESC, action))::INTEGER AS "rank", action, total,
       100.0::DOUBLE * total / (CASE WHEN grand = 0 THEN 1 ELSE grand END) AS pct
FROM t, g
"""

LATEST_SHOP_WINDOWS_SQL = _S + """
SELECT (row_number() OVER (ORDER BY window_start DESC))::INTEGER AS "rank", window_start, events_total,
       unique_users, revenue
FROM shop_stats ORDER BY window_start DESC LIMIT 10
"""

# The shop window table (statistics without the per-action map).
SHOP_WINDOW_TABLE_SQL = _S + """
SELECT window_start, window_end, events_total, unique_users, revenue FROM shop_stats
"""
