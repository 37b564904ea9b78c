"""Staged-line quality jobs against DuckDB running the SQL kept beside each job."""

from __future__ import annotations

import pytest

from linegate.jobs import staged_quality as sq
from tests.oracle import assert_same_rows

CASES = [
    (sq.parse_order_dates, sq.PARSE_ORDER_DATES_SQL),
    (sq.staged_column_profile, sq.staged_column_profile_sql()),
    (sq.check_order_date_not_null, sq.CHECK_ORDER_DATE_NOT_NULL_SQL),
    (sq.check_ship_date_not_null, sq.CHECK_SHIP_DATE_NOT_NULL_SQL),
    (sq.check_discount_range, sq.CHECK_DISCOUNT_RANGE_SQL),
    (sq.check_ship_not_before_order, sq.CHECK_SHIP_NOT_BEFORE_ORDER_SQL),
    (sq.quality_gate_report, sq.QUALITY_GATE_REPORT_SQL),
    (sq.rule_violation_rows, sq.RULE_VIOLATION_ROWS_SQL),
    (sq.date_parse_failures, sq.DATE_PARSE_FAILURES_SQL),
    (sq.conform_to_target_schema, sq.CONFORM_TO_TARGET_SCHEMA_SQL),
    (sq.distinct_orders_by_batch, sq.DISTINCT_ORDERS_BY_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staged_job_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)
