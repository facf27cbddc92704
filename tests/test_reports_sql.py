"""Traffic reports, the web detection job and access-log replay against their DuckDB statements."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import access as PA
from vigil.plans import events_sql as SE
from vigil.plans import web as P
from vigil.plans import web_sql as S

CASES = [
    (P.web_summary, S.WEB_SUMMARY_SQL),
    (P.status_share, S.STATUS_SHARE_SQL),
    (P.method_share, S.METHOD_SHARE_SQL),
    (P.top_pages, S.TOP_PAGES_SQL),
    (P.recent_web_windows, S.RECENT_WEB_WINDOWS_SQL),
    (P.suspicious_ip_list, S.SUSPICIOUS_IP_LIST_SQL),
    (P.high_5xx_rate_per_ip, S.HIGH_5XX_RATE_PER_IP_SQL),
    (P.suspicious_path_alerts_per_ip, S.SUSPICIOUS_PATH_ALERTS_PER_IP_SQL),
    (P.web_alerts, SE.WEB_DETECTION_JOB_SQL),
    (PA.web_log_ingest, S.WEB_LOG_INGEST_JOB_SQL),
    (PA.access_log_stats, S.ACCESS_LOG_REPLAY_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)
