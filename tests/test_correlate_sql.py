"""Correlation rules against their DuckDB statements."""

import os

import pytest

from tests.sqlcheck import compare
from vigil.plans import correlate_sql as SC
from vigil.plans import events as PE

CASES = [
    (PE.recon_to_exfil, SC.RECON_TO_EXFIL_SQL),
    (PE.multi_source_critical, SC.MULTI_SOURCE_CRITICAL_SQL),
    (PE.sustained_attack, SC.SUSTAINED_ATTACK_SQL),
    (PE.lateral_movement, SC.LATERAL_MOVEMENT_SQL),
    (PE.file_integrity_burst, SC.FILE_INTEGRITY_BURST_SQL),
    (PE.incidents, SC.CORRELATION_JOB_SQL),
    (PE.recon_to_exfil_per_ip, SC.RECON_TO_EXFIL_PER_IP_SQL),
    (PE.sustained_attack_per_ip, SC.SUSTAINED_ATTACK_PER_IP_SQL),
    (PE.evidence_rows, SC.EVIDENCE_ROWS_SQL),
    (PE.severity_tally, SC.SEVERITY_TALLY_SQL),
    (PE.explain_alerts, SC.EXPLAIN_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compare(query(spark, data_dir), data_dir, sql)
