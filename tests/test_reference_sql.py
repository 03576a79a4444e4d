"""Jobs whose result plain SQL can state, against that SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duck_rows

from skyledger import jobs
from skyledger.operators import calls, evolution, procedures

CASES = [
    ("update_order_status", procedures.UPDATE_ORDER_STATUS_SQL),
    ("add_maintenance_log", procedures.ADD_MAINTENANCE_LOG_SQL),
    ("record_feedback", procedures.RECORD_FEEDBACK_SQL),
    ("dedupe_call_log", calls.DEDUPE_CALL_LOG_SQL),
    ("add_seat_check", evolution.SEAT_CHECK_VIOLATIONS_SQL),
    ("create_promotion_table", evolution.CREATE_PROMOTION_TABLE_SQL),
    ("add_join_date_column", evolution.ADD_JOIN_DATE_COLUMN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), duck_rows(root, sql))
