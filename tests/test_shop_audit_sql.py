"""Shop and database audit queries against their DuckDB statements."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import audit as PA
from vigil.plans import audit_sql as SA
from vigil.plans import shop as PS
from vigil.plans import shop_sql as SS

CASES = [
    (PS.decode_shop_records, SS.DECODE_SHOP_RECORDS_SQL),
    (PS.shop_stats, SS.SHOP_STATS_SQL),
    (PS.shop_action_counts, SS.SHOP_ACTION_COUNTS_SQL),
    (PS.shop_summary, SS.SHOP_SUMMARY_SQL),
    (PS.action_share, SS.ACTION_SHARE_SQL),
    (PS.latest_shop_windows, SS.LATEST_SHOP_WINDOWS_SQL),
    (PA.decode_audit_records, SA.DECODE_AUDIT_RECORDS_SQL),
    (PA.referenced_tables, SA.REFERENCED_TABLES_SQL),
    (PA.classify_queries, SA.CLASSIFY_QUERIES_SQL),
    (PA.db_user_activity, SA.DB_USER_ACTIVITY_SQL),
    (PA.table_dump, SA.TABLE_DUMP_SQL),
    (PA.unauthorized_ddl, SA.UNAUTHORIZED_DDL_SQL),
    (PA.db_recon, SA.DB_RECON_SQL),
    (PA.high_query_volume, SA.HIGH_QUERY_VOLUME_SQL),
    (PA.high_rows_returned, SA.HIGH_ROWS_RETURNED_SQL),
    (PA.multi_table_access, SA.MULTI_TABLE_ACCESS_SQL),
    (PA.db_alerts, SA.DB_ALERTS_SQL),
    (PA.db_user_day_profile, SA.DB_USER_DAY_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)
