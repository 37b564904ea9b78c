"""Audits against earlier data: new keys, last prices and value drift."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from linegate.jobs import arrival_audits as aa
from linegate.operators.asof import last_value_before
from linegate.operators.conform import conform_to_schema
from linegate.operators.distributions import distribution_gaps
from linegate.operators.key_sets import new_keys_by_unit
from linegate.sources.tables import all_staged_lines, target
from tests.oracle import assert_same_rows

CASES = [(aa.new_keys_by_batch, aa.NEW_KEYS_BY_BATCH_SQL), (aa.price_at_order, aa.PRICE_AT_ORDER_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)


def test_new_keys_equal_those_of_sets(spark):
    rng = random.Random(3)
    pool = [-5, 0, None, 1, 32_767, 32_768, 32_769, 65_536, 65_537, 10**12, *range(32_700, 32_800)]
    start = dt.datetime(2014, 1, 1, 23, 30)
    batches = {b: (start + dt.timedelta(minutes=20 * rng.randint(0, 6)), rng.choices(pool, k=rng.randint(1, 40))) for b in range(20)}
    batches[20] = (start, [None, 0])
    known = [1, 32_750, -7, 32_768]
    lines = [(k, b, at) for b, (at, keys) in batches.items() for k in keys]
    found = new_keys_by_unit(
        spark.createDataFrame(lines, "row_id long, batch_id long, received_at timestamp"),
        spark.createDataFrame([(k,) for k in known], "row_id long"), "row_id", "batch_id", "received_at",
    )
    seen, expected = {k for k in known if k > 0}, set()
    for batch, (at, keys) in sorted(batches.items(), key=lambda x: (x[1][0], x[0])):
        keys = {k for k in keys if k and k > 0}
        expected.add((batch, len(keys), len(keys - seen), sum(k < max(seen) for k in keys - seen)))
        seen |= keys
    assert {(r["batch_id"], r["n_keys"], r["new_keys"], r["new_below"]) for r in found.collect()} == expected


def test_no_target_and_no_batches(spark):
    lines = spark.createDataFrame([(5, 1, dt.datetime(2014, 1, 1))], "row_id long, batch_id long, received_at timestamp")
    none = lines.where("false")
    assert new_keys_by_unit(lines, none.select("row_id"), "row_id", "batch_id", "received_at").first()[2:] == (1, 1, 0)
    assert new_keys_by_unit(none, lines.select("row_id"), "row_id", "batch_id", "received_at").count() == 0


def test_last_price_equals_a_search_per_line(spark):
    rng = random.Random(4)
    day = dt.date(2014, 1, 1)
    rows = [
        (rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "a", "A", "hot", "hot", "hot"]),
         rng.choice([None, *(day + dt.timedelta(days=d) for d in range(5))]), rng.choice([None, 1.0, 2.0, 3.0]))
        for _ in range(300)
    ]
    table = spark.createDataFrame(rows, "row_id long, product string, day date, price double")
    expected = []
    for row in rows:
        earlier = [r for r in rows if r[1] and r[1] == row[1] and r[2] and row[2] and r[2] < row[2] and r[3] is not None]
        best = max(earlier, key=lambda r: (r[2], r[0] is not None, r[0] or 0, r[3]), default=(None,) * 4)
        expected.append((*row, best[2], best[3]))
    found = last_value_before(table, table, "product", "day", "price", "row_id")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def exact_gap(own: list[float], base: list[float]) -> float | None:
    if not own or not base:
        return None
    own, base = np.sort(own), np.sort(base)
    points = np.concatenate([own, base])
    shares = [np.searchsorted(x, points, side="right") / len(x) for x in (own, base)]
    return float(np.abs(shares[0] - shares[1]).max())


def test_gaps_are_within_their_error(spark, small_dir):
    gaps = {(r["batch_id"], r["column_name"]): r for r in aa.batch_value_drift(spark, small_dir).collect()}
    loaded = target(spark, small_dir).select(*aa.DRIFT_COLUMNS).toPandas().astype(float)
    staged = conform_to_schema(all_staged_lines(spark, small_dir), keep=["batch_id"]).select("batch_id", *aa.DRIFT_COLUMNS).toPandas()
    batches = dict(list(staged.groupby("batch_id")))
    assert len(gaps) == len(batches) * len(aa.DRIFT_COLUMNS)
    for (batch, column), row in gaps.items():
        own = batches[batch][column].dropna().astype(float)
        assert row["n_values"] == len(own)
        assert abs(row["gap"] - exact_gap(list(own), list(loaded[column].dropna()))) < 0.005


def test_gaps_of_equal_empty_and_tiny_distributions(spark):
    base = spark.createDataFrame([(1, float(i % 7), None) for i in range(1000)], "b long, x double, y double")
    units = base.union(spark.createDataFrame([(2, None, 1.0), (3, 100.0, 1.0), (4, 0.0, None)], base.schema))
    found = {(r["b"], r["column_name"]): (r["n_values"], r["gap"]) for r in distribution_gaps(units, base, "b", ["x", "y"]).collect()}
    assert found.pop((4, "x")) == (1, pytest.approx(6 / 7, abs=0.005))
    assert found == {
        (1, "x"): (1000, 0.0), (2, "x"): (0, None), (3, "x"): (1, 1.0),
        (1, "y"): (0, None), (2, "y"): (1, None), (3, "y"): (1, None), (4, "y"): (0, None),
    }
