"""High-water-mark loads and the batch replay against a plain-Python simulation."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from linegate.jobs import loads
from linegate.jobs import staged_quality as sq
from linegate.jobs.sql_snippets import conformed_lines_sql
from linegate.schema import TARGET_COLUMNS, TARGET_SCHEMA
from linegate.sources.tables import staged_lines, target
from linegate.sources.target_table import TargetTable
from tests.oracle import _norm, duck


def _seed(spark, tables_dir):
    t = TargetTable(spark, os.path.join(tempfile.mkdtemp(prefix="target-"), "t"))
    target(spark, tables_dir).write.parquet(t.path)
    return t


def _simulate(tables_dir):
    """Batch-by-batch replay, one batch at a time, in plain Python."""
    _, tgt = duck(tables_dir, "SELECT * FROM sales_target")
    _, lines = duck(tables_dir, conformed_lines_sql() + " ORDER BY batch_id")
    _, gate = duck(tables_dir, sq.QUALITY_GATE_REPORT_SQL)
    _, arrival = duck(tables_dir, "SELECT batch_id, min(received_at) FROM order_lines GROUP BY batch_id")
    passed = {b: p for b, _, _, _, _, p in gate}
    by_batch = {}
    for r in lines:
        by_batch.setdefault(r[-1], []).append(r[:-1])
    rows = [tuple(r) for r in tgt]
    mark = max([r[0] for r in rows if r[0] is not None] + [0])
    log = []
    for b, _ in sorted(arrival, key=lambda x: (x[1], x[0])):
        src = by_batch.get(b, [])
        if not passed[b]:
            log.append((b, "gate failed", mark, len(src), 0, 0, len(rows)))
            continue
        new = [r for r in src if r[0] is not None and r[0] > mark]
        keys = Counter(r[0] for r in new)
        if not new:
            status = "nothing new"
        elif max(keys.values()) > 1:
            status = "duplicate key"
        else:
            status = "loaded"
        before = mark
        if status == "loaded":
            rows.extend(new)
            mark = max(keys)
        log.append((b, status, before, len(src), len(new), len(new) if status == "loaded" else 0, len(rows)))
    return rows, log


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_simulation_and_reruns_add_nothing(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want_rows, want_log = _simulate(d)
    t = _seed(spark, d)
    state = tempfile.mkdtemp(prefix="state-")
    got_log = loads.replay_staged_batches(spark, staged_lines(spark, d), t, state).collect()
    assert [
        (r.batch_id, r.status, r.mark_before, r.source_rows, r.new_rows, r.inserted_rows, r.total_rows_after)
        for r in got_log
    ] == want_log
    got = Counter(tuple(_norm(v) for v in r) for r in loads.target_rows(t).collect())
    assert got == Counter(tuple(_norm(v) for v in r) for r in want_rows)
    again = loads.replay_staged_batches(spark, staged_lines(spark, d), t, state).collect()
    assert again == []
    assert loads.target_rows(t).count() == len(want_rows)


def test_restart_before_append_replans(spark, small_dir):
    want_rows, _ = _simulate(small_dir)
    t = _seed(spark, small_dir)
    state = tempfile.mkdtemp(prefix="state-")
    original = TargetTable.append

    def fail_append(self, rows):
        raise RuntimeError("stopped")

    TargetTable.append = fail_append
    try:
        with pytest.raises(RuntimeError):
            loads.replay_staged_batches(spark, staged_lines(spark, small_dir), t, state)
    finally:
        TargetTable.append = original
    loads.replay_staged_batches(spark, staged_lines(spark, small_dir), t, state)
    assert loads.target_rows(t).count() == len(want_rows)


LOAD_CASES = [
    # target keys, batch keys, inserted keys, status
    ([], [1, 2, 3], [1, 2, 3], "loaded"),
    ([1, 2, 3], [1, 2, 3], [], "nothing new"),
    ([1, 2, 3], [1, 2, 3, 4, 5, 7], [4, 5, 7], "loaded"),
    ([1, 2, 3, 4, 5, 7], [6], [], "nothing new"),
    ([], [-1, 0, None, 1], [1], "loaded"),
    ([1, 2, 3], [2, 2, 4], [4], "loaded"),
    ([1, 2, 3], [4, 4, 5], [], "duplicate key"),
    ([-9], [-3, 0], [], "nothing new"),
    ([-9], [-3, 0, 2], [2], "loaded"),
]


def _rows(spark, keys):
    base = {c: None for c in TARGET_COLUMNS}
    return spark.createDataFrame([{**base, "row_id": k} for k in keys], TARGET_SCHEMA)


def test_filter_pushdown_reaches_scan(spark, small_dir):
    from linegate.operators.keys import filter_new_rows

    plan = filter_new_rows(staged_lines(spark, small_dir), 123)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(row_id), GreaterThan(row_id,123)]" in plan
