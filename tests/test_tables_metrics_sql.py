"""Business table and broker health queries against their DuckDB statements."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import business as PB
from vigil.plans import business_sql as SB
from vigil.plans import metrics as PM
from vigil.plans import metrics_sql as SM

CASES = [
    (PB.client_lookup, SB.CLIENT_LOOKUP_SQL),
    (PB.payments_by_status, SB.PAYMENTS_BY_STATUS_SQL),
    (PB.contract_value_by_type, SB.CONTRACT_VALUE_BY_TYPE_SQL),
    (PB.staff_by_department, SB.STAFF_BY_DEPARTMENT_SQL),
    (PB.table_sizes, SB.TABLE_SIZES_SQL),
    (PB.monthly_new_clients, SB.MONTHLY_NEW_CLIENTS_SQL),
    (PB.page_payments, SB.PAGE_PAYMENTS_SQL),
    (PM.latest_series_values, SM.LATEST_SERIES_VALUES_SQL),
    (PM.message_rate, SM.MESSAGE_RATE_SQL),
    (PM.health_status, SM.HEALTH_STATUS_SQL),
    (PM.lag_by_group, SM.LAG_BY_GROUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bulk_load_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    compare(PB.client_bulk_load(spark, data_dir), data_dir, SB.CLIENT_BULK_LOAD_JOB_SQL)
