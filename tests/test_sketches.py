"""Approximate jobs checked against exact answers and their stated bounds."""

from __future__ import annotations

import pytest

from linegate.operators.sketches import approx_top_keys
from linegate.jobs import sketches as J
from linegate.operators import sketches
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_orders_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = J.approx_distinct_orders(spark, d).first()[0]
    _, exact = duck(d, "SELECT count(DISTINCT order_id) FROM (SELECT order_id FROM order_lines UNION ALL SELECT order_id FROM sales_target)")
    assert abs(est - exact[0][0]) <= 0.05 * exact[0][0]
    per_batch = {r.batch_id: r.distinct_orders_estimate for r in J.approx_distinct_orders_by_batch(spark, d).collect()}
    _, ex = duck(d, "SELECT batch_id, count(DISTINCT order_id) FROM order_lines GROUP BY batch_id")
    for b, n in ex:
        assert abs(per_batch[b] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_orders_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = J.approx_top_multi_line_orders(spark, d).collect()
    _, counts = duck(d, "SELECT order_id, count(*) FROM sales_target WHERE order_id IS NOT NULL GROUP BY order_id")
    true = dict(counts)
    n = sum(true.values()) + duck(d, "SELECT count(*) FROM sales_target WHERE order_id IS NULL")[1][0][0]
    tenth = sorted(true.values(), reverse=True)[9]
    reported = {r.order_id: r.est_cnt for r in got}
    assert len(got) <= 10 and None not in reported
    for o, est in reported.items():
        assert abs(est - true[o]) <= 0.001 * n and true[o] > 1
    for o, c in true.items():
        if c > tenth + 0.002 * n:
            assert o in reported


def test_heavy_hitters_with_a_hot_key_and_small_capacity(spark):
    # made-up keys for the test: one key holds a third of all rows, the rest are spread
    rows = [(1,)] * 3000 + [(k,) for k in range(2, 6002)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k long").repartition(7)
    capacity = 50
    est = {r.k: r.est_cnt for r in sketches.heavy_hitters(df, "k", capacity).collect()}
    n = len(rows)
    assert 3000 - n / (capacity + 1) <= est[1] <= 3000
    assert all(v <= 1 for k, v in est.items() if k != 1)


def test_large_keys_stay_exact_next_to_nulls(spark):
    keys = [2**60 + 1, 2**60 + 1, 2**60 + 3, 2**60 + 3, 2**60 + 3, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").coalesce(1)
    assert [(r.k, r.est_cnt) for r in approx_top_keys(df, "k").collect()] == [(2**60 + 3, 3.0), (2**60 + 1, 2.0)]
