"""Load audits against DuckDB running the SQL kept beside each job."""

from __future__ import annotations

import pytest

from linegate.jobs import load_audits as la
from tests.oracle import assert_same_rows

CASES = [(la.batch_arrival_lag, la.BATCH_ARRIVAL_LAG_SQL), (la.order_totals_drift, la.ORDER_TOTALS_DRIFT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_audit_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)


def test_arrival_lag_ignores_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = sorted(tuple(r) for r in la.batch_arrival_lag(spark, small_dir).select("batch_id", "lag_days").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(tuple(r) for r in la.batch_arrival_lag(spark, small_dir).select("batch_id", "lag_days").collect())
    assert shifted == utc
