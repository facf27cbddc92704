"""Web queries against their DuckDB statements, on the small and the odd tables."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import web as P
from vigil.plans import web_sql as S

CASES = [
    (P.decode_web_records, S.DECODE_WEB_RECORDS_SQL),
    (P.flag_requests, S.FLAG_REQUESTS_SQL),
    (P.web_window_totals, S.WEB_WINDOW_TOTALS_SQL),
    (P.status_class_counts, S.STATUS_CLASS_COUNTS_SQL),
    (P.method_counts, S.METHOD_COUNTS_SQL),
    (P.top_paths_per_window, S.TOP_PATHS_PER_WINDOW_SQL),
    (P.suspicious_ips_per_window, S.SUSPICIOUS_IPS_PER_WINDOW_SQL),
    (P.high_request_rate, S.HIGH_REQUEST_RATE_SQL),
    (P.high_5xx_rate, S.HIGH_5XX_RATE_SQL),
    (P.high_4xx_rate, S.HIGH_4XX_RATE_SQL),
    (P.suspicious_path_alerts, S.SUSPICIOUS_PATH_ALERTS_SQL),
    (P.malicious_user_agent, S.MALICIOUS_USER_AGENT_SQL),
    (P.web_stats, S.WEB_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_web_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)
