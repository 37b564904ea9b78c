"""Versions of order lines, file and batch reconciliation and the monthly summary."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linegate.jobs import loads
from linegate.jobs.line_history import order_line_history, write_line_history
from linegate.jobs.sql_snippets import conformed_lines_sql, gate_counts_sql
from linegate.operators.arrivals import over_earlier
from linegate.operators.history import conflicting_rows, line_versions
from linegate.plans import monthly_sales
from linegate.sources.tables import staged_lines, target
from linegate.sources.target_table import TargetTable
from tests.oracle import _norm, duck, rows_of_duck, rows_of_spark


def _seed(spark, tables_dir):
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"))
    target(spark, tables_dir).write.parquet(t.path)
    return t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, loaded = duck(d, "SELECT * FROM sales_target")
    _, lines = duck(d, f"SELECT * FROM ({conformed_lines_sql()}) WHERE row_id > 0 AND batch_id IN "
                       f"(SELECT batch_id FROM ({gate_counts_sql()}) WHERE passed)")
    _, arrivals = duck(d, "SELECT batch_id, min(received_at) AS t FROM order_lines GROUP BY 1 ORDER BY t, batch_id")
    versions = {r[0]: [(r, None)] for r in rows_of_duck(loaded)}
    sent = defaultdict(lambda: defaultdict(set))
    for r in rows_of_duck(lines):
        sent[r[-1]][r[0]].add(r[:-1])
    for batch, arrived in arrivals:
        for key, rows in sent[batch].items():
            held = versions.setdefault(key, [])
            if len(rows) == 1 and not (held and held[-1][0] in rows):
                held.append((*rows, _norm(arrived)))
    want = Counter()
    for held in versions.values():
        for i, (row, since) in enumerate(held):
            want[(*row, i + 1, since, held[i + 1][1] if i + 1 < len(held) else None)] += 1
    got = Counter(rows_of_spark(order_line_history(spark, d)))
    assert got == want


def test_a_new_batch_rewrites_only_its_key_ranges(spark, small_dir):
    work = tempfile.mkdtemp(prefix="history-")
    loaded, staged = target(spark, small_dir), staged_lines(spark, small_dir)
    width = loaded.agg(F.max("row_id")).first()[0] // 20

    def files():
        return {
            os.path.join(at, name) for at, _, names in os.walk(f"{work}/kept/versions") for name in names if name.endswith(".parquet")
        }

    # The last batch that passes the gate comes later, cut to its lines of two ranges.
    last = loads.staged_units(staged).where("passed").orderBy(F.desc("received_at"), F.desc("batch_id")).first()["batch_id"]
    lowest = staged.where((F.col("batch_id") == last) & (F.col("row_id") > 0)).agg(F.min("row_id")).first()[0]
    end = (lowest // width + 2) * width
    before = staged.where(F.col("batch_id") != last)
    after = before.unionAll(staged.where((F.col("batch_id") == last) & F.col("row_id").between(1, end - 1)))

    write_line_history(loaded, before, f"{work}/kept", width)
    first = files()
    write_line_history(loaded, before, f"{work}/kept", width)
    assert files() == first
    got = write_line_history(loaded, after, f"{work}/kept", width)
    replaced = {os.path.basename(os.path.dirname(f)) for f in first ^ files()}
    assert replaced and replaced <= {f"key_range={lowest // width + i}" for i in (0, 1)}
    fresh = write_line_history(loaded, after, f"{work}/fresh", width)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(fresh))


def test_history_of_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="history-")
    assert write_line_history(target(spark, small_dir).limit(0), staged_lines(spark, small_dir).limit(0), work).isEmpty()


def test_versions_of_made_up_lines(spark):
    loaded = spark.createDataFrame([(1, "a"), (2, None)], "row_id long, v string")
    later = spark.createDataFrame(
        [
            (1, "b", 1), (1, "b", 1), (1, "a", 2), (1, "a", 3),  # changed, sent twice, changed back, sent again
            (2, "x", 1), (2, "y", 1), (2, None, 2),  # two values in one batch, then the old one
            (3, "n", 2), (0, "z", 1), (None, "z", 1),
        ],
        "row_id long, v string, batch_id long",
    ).withColumn("received_at", F.timestamp_seconds("batch_id"))
    got = {(r.row_id, r.version, r.v, r.valid_from and r.valid_from.second, r.valid_to and r.valid_to.second)
           for r in line_versions(loaded, later).collect()}
    assert got == {(1, 1, "a", None, 1), (1, 2, "b", 1, 2), (1, 3, "a", 2, None), (2, 1, None, None, None), (3, 1, "n", 2, None)}
    assert [tuple(r) for r in conflicting_rows(later, ["v"]).collect()] == [(2, 1, 2)]


def test_totals_over_earlier_arrivals_cross_days(spark):
    rows = [(i, f"2020-01-{1 + i // 3:02d} 10:00:00", (i * 7) % 5) for i in range(12)]
    units = spark.createDataFrame(rows, "unit int, t string, v int").withColumn("t", F.to_timestamp("t"))
    got = {r["unit"]: r["earlier"] for r in over_earlier(units, F.max, F.greatest, "v", "t", "unit").collect()}
    assert got == {i: max((r[2] for r in rows[:i]), default=None) for i in range(12)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_sales_follow_the_target(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    t, work = _seed(spark, d), tempfile.mkdtemp(prefix="months-")
    every = monthly_sales.refresh_monthly_sales(t, f"{work}/summary")
    before = t.count()
    loads.replay_staged_batches(spark, staged_lines(spark, d), t, f"{work}/state")
    touched = monthly_sales.refresh_monthly_sales(t, f"{work}/summary")
    assert bool(touched) == (t.count() > before) and len(touched) < len(every)
    assert monthly_sales.refresh_monthly_sales(t, f"{work}/summary") == []
    got = rows_of_spark(monthly_sales.read_monthly_sales(spark, f"{work}/summary"))
    assert Counter(got) == Counter(rows_of_spark(monthly_sales.summarise_months(t.read())))
    assert sum(r[4] for r in got) == t.count()


def test_summary_follows_every_load(spark, small_dir, monkeypatch):
    t, work, touched = _seed(spark, small_dir), tempfile.mkdtemp(prefix="months-"), []
    refresh = monthly_sales.refresh_monthly_sales

    def noted(target, folder, above=None):
        months = refresh(target, folder, above)
        assert monthly_sales.stale_months(target, folder) == []
        touched.append(len(months))

    monkeypatch.setattr(monthly_sales, "refresh_monthly_sales", noted)
    staged = staged_lines(spark, small_dir)
    summary = loads.replay_with_summary(spark, staged, t, f"{work}/state", f"{work}/summary", batches_per_load=2)
    batches = staged.select("batch_id").distinct().count()
    assert len(touched) == 1 + (batches + 1) // 2 and max(touched[1:]) < touched[0]
    assert Counter(rows_of_spark(summary)) == Counter(rows_of_spark(monthly_sales.summarise_months(t.read())))


def test_a_long_backlog_takes_few_loads(spark, small_dir, monkeypatch):
    """One line that is already loaded, sent in 30 made-up batches."""
    monkeypatch.setattr(loads, "MOST_LOADS", 2)
    t, work, done = _seed(spark, small_dir), tempfile.mkdtemp(prefix="months-"), []
    replay = loads.replay_staged_batches
    monkeypatch.setattr(loads, "replay_staged_batches", lambda *a: done.append(replay(*a).count()))
    line = staged_lines(spark, small_dir).limit(1).drop("batch_id")
    staged = line.crossJoin(spark.range(30).withColumnRenamed("id", "batch_id"))
    loads.replay_with_summary(spark, staged, t, f"{work}/state", f"{work}/summary")
    assert done == [15, 15]


def test_versions_take_one_shuffle(spark):
    rows = spark.createDataFrame([(1, "a")], "row_id long, v string")
    later = rows.select("*", F.lit(1).alias("batch_id"), F.current_timestamp().alias("received_at"))
    plan = line_versions(rows, later)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
