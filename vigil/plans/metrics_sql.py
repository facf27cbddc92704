"""DuckDB SQL stating the broker health queries' results over ``metric_samples``."""

# Samples without NaN values and without exact repeats. NaN is tested on the value's text:
# a plain isnan() filter can be dropped as always false when the Parquet statistics omit NaN.
SAMPLES_CTE = """
samples AS (SELECT DISTINCT ts, metric, labels, value FROM metric_samples WHERE lower(value::VARCHAR) <> 'nan')
"""

LATEST_SERIES_VALUES_SQL = "WITH " + SAMPLES_CTE + """
SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) AS value FROM samples GROUP BY metric, labels
"""

MESSAGE_RATE_SQL = "WITH " + SAMPLES_CTE + """
, s AS (
    SELECT labels, metric, ts, epoch_us(ts) AS us, value,
           lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev
    FROM samples WHERE metric = 'kafka_topic_partition_current_offset'
),
d AS (
    SELECT *, CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END AS delta FROM s
),
w AS (
    SELECT a.labels, a.ts, count(*) AS n,
           sum(coalesce(b.delta, 0.0)) AS sum_delta,
           arg_min(coalesce(b.delta, 0.0), b.us) AS first_delta, min(b.us) AS first_us, a.us
    FROM d a JOIN d b ON a.metric = b.metric AND a.labels = b.labels AND b.us > a.us - 60000000 AND b.us <= a.us
    GROUP BY a.labels, a.ts, a.us
)
SELECT labels, ts, CASE WHEN n >= 2 THEN (sum_delta - first_delta) / ((us - first_us) / 1000000.0) END AS rate FROM w
"""

HEALTH_STATUS_SQL = "WITH " + SAMPLES_CTE + """
, latest AS (SELECT metric, labels, arg_max(value, ts) AS value FROM samples GROUP BY metric, labels),
lag AS (
    SELECT regexp_extract(labels, '[{,]consumergroup="([^"]*)"', 1) AS grp, value
    FROM latest WHERE metric = 'kafka_consumergroup_lag'
),
steps(grp, orange, red) AS (VALUES ('soc-analyst', 5.0, 20.0), ('web-processor', 100.0, 500.0), ('db-monitor', 50.0, 200.0)),
per_group AS (SELECT grp, sum(value) AS value FROM lag GROUP BY grp)
SELECT 'lag_' || p.grp AS panel, p.value::DOUBLE AS value,
       CASE WHEN p.value >= s.red THEN 'red' WHEN p.value >= s.orange THEN 'orange' ELSE 'green' END AS status
FROM per_group p JOIN steps s USING (grp)
UNION ALL
SELECT 'lag_total', sum(value)::DOUBLE,
       CASE WHEN sum(value) >= 100000 THEN 'red' WHEN sum(value) >= 1000 THEN 'orange' ELSE 'green' END
FROM lag HAVING count(*) > 0
UNION ALL
SELECT 'under_replicated', sum(value)::DOUBLE, CASE WHEN sum(value) >= 1 THEN 'red' ELSE 'green' END
FROM latest WHERE metric = 'kafka_topic_partition_under_replicated_partition' HAVING count(*) > 0
"""

LAG_BY_GROUP_SQL = "WITH " + SAMPLES_CTE + """
, lag AS (
    SELECT labels, regexp_extract(labels, '[{,]consumergroup="([^"]*)"', 1) AS consumergroup, epoch_us(ts) AS us, value
    FROM samples WHERE metric = 'kafka_consumergroup_lag'
),
bounds AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM samples),
steps AS (
    SELECT unnest(range(((lo + 14999999) // 15000000) * 15000000, hi + 1, 15000000)) AS t FROM bounds
),
contrib AS (
    SELECT t, consumergroup, labels, arg_max(value, us) AS value
    FROM steps JOIN lag ON lag.us <= t AND lag.us > t - 300000000
    GROUP BY t, consumergroup, labels
),
per_group AS (SELECT t, consumergroup, sum(value) AS lag FROM contrib GROUP BY t, consumergroup)
SELECT make_timestamptz(t) AS ts, consumergroup, lag, sum(lag) OVER (PARTITION BY t) AS lag_total FROM per_group
"""
