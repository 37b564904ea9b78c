"""Target audits against DuckDB running the SQL kept beside each job."""

from __future__ import annotations

import pytest

from linegate.jobs import target_audits as ta
from tests.oracle import assert_same_rows

CASES = [
    (ta.order_line_counts, ta.ORDER_LINE_COUNTS_SQL, False),
    (ta.multi_line_orders, ta.MULTI_LINE_ORDERS_SQL, False),
    (ta.top_multi_line_orders, ta.TOP_MULTI_LINE_ORDERS_SQL, True),
    (ta.inspect_order, ta.INSPECT_ORDER_SQL, True),
    (ta.row_id_uniqueness, ta.ROW_ID_UNIQUENESS_SQL, False),
    (ta.row_id_range, ta.ROW_ID_RANGE_SQL, False),
    (ta.high_water_mark, ta.HIGH_WATER_MARK_SQL, False),
    (ta.lines_per_order_histogram, ta.LINES_PER_ORDER_HISTOGRAM_SQL, False),
    (ta.primary_key_check, ta.PRIMARY_KEY_CHECK_SQL, False),
    (ta.row_id_gaps, ta.ROW_ID_GAPS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_target_audit_matches_sql(spark, data_root, job, sql, ordered, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_target_profile_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(ta.target_column_profile(spark, d), d, ta.target_column_profile_sql())


def test_key_gaps_across_buckets_signs_and_large_keys(spark):
    from linegate.operators.audit import key_gaps

    # made-up keys for the test: both signs, bucket edges and values near the long limits
    keys = [-(2**62), -5, -4, -1, 0, 1, 2, 2**20 - 1, 2**20 + 3, 2**40, 2**40 + 2, 2**60 + 7, 2**62, 2**63 - 1, 7, 7]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "row_id long")
    got = sorted(tuple(r) for r in key_gaps(df, "row_id").collect())
    ks = sorted(set(keys))
    want = sorted((a + 1, b - 1, b - a - 1) for a, b in zip(ks, ks[1:]) if b > a + 1)
    assert got == want


def test_key_gap_across_zero(spark):
    from linegate.operators.audit import key_gaps

    df = spark.createDataFrame([(-3,), (4,), (2**63 - 1,)], "row_id long")
    got = sorted(tuple(r) for r in key_gaps(df, "row_id").collect())
    assert got == [(-2, 3, 6), (5, 2**63 - 2, 2**63 - 6)]
