"""Event table queries against their DuckDB statements."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import events as PE
from vigil.plans import events_sql as SE

CASES = [
    (PE.normalize_web_alerts, SE.NORMALIZE_WEB_ALERTS_SQL),
    (PE.normalize_db_alerts, SE.NORMALIZE_DB_ALERTS_SQL),
    (PE.normalize_web_errors, SE.NORMALIZE_WEB_ERRORS_SQL),
    (PE.normalize_host_alerts, SE.NORMALIZE_HOST_ALERTS_SQL),
    (PE.events, SE.EVENT_NORMALIZATION_JOB_SQL),
    (PE.ingest_counts, SE.INGEST_COUNTS_SQL),
    (PE.search_events, SE.SEARCH_EVENTS_SQL),
    (PE.search_text, SE.SEARCH_TEXT_SQL),
    (PE.entity_timeline, SE.ENTITY_TIMELINE_SQL),
    (PE.event_counts, SE.EVENT_COUNTS_SQL),
    (PE.top_alert_ips, SE.TOP_ALERT_IPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)
