"""Recovery of skipped batches against a file-by-file simulation in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from linegate.jobs import loads
from linegate.jobs.recovery import recover_skipped_batches
from linegate.schema import TARGET_COLUMNS
from linegate.sources.tables import read_table, staged_lines
from linegate.sources.target_table import TargetTable
from tests.brute_force_files import file_verdict
from tests.oracle import _norm
from tests.test_loads import _seed

SKIPPED = ("gate failed", "duplicate key")


def _simulate(files, run_log, keys):
    """Lines added, row_ids left out and batches without a file, one batch after the other."""
    accepted = {}
    for f in sorted(files, key=lambda f: (f.received_at, f.file_id)):
        verdict = file_verdict(bytes(f.content))
        if verdict["accepted"]:
            accepted[f.batch_id] = (f.file_id, verdict["lines"])
    keys, added, differing, without = set(keys), [], set(), set()
    for entry in sorted(run_log, key=lambda r: (r.received_at, r.batch_id)):
        if entry.status not in SKIPPED:
            continue
        if entry.batch_id not in accepted:
            without.add(entry.batch_id)
            continue
        file_id, lines = accepted[entry.batch_id]
        by_key = defaultdict(set)
        for line in lines:
            if line[0] and line[0] > 0 and line[0] not in keys:
                by_key[line[0]].add(line)
        for key, found in by_key.items():
            if len(found) > 1:
                differing.add((key, file_id))
            else:
                keys.add(key)
                added.append((*found.pop(), entry.batch_id, file_id))
    return added, differing, without


def _check(spark, files, run_log, target, folder):
    before = Counter(tuple(r) for r in loads.target_rows(target).collect())
    added, differing, without = _simulate(files.collect(), run_log.collect(), [r[0] for r in before])
    got = recover_skipped_batches(files, run_log, target, f"{folder}/first").collect()
    assert Counter(tuple(map(_norm, r)) for r in got) == Counter(tuple(map(_norm, r)) for r in added)
    reported = {name: spark.read.parquet(f"{folder}/first/{name}").collect() for name in ("differing", "without_file")}
    assert {(r.row_id, r.file_id) for r in reported["differing"]} == differing
    assert {r.batch_id for r in reported["without_file"]} == without
    after = Counter(tuple(r) for r in loads.target_rows(target).collect())
    assert after == before + Counter(tuple(r)[:len(TARGET_COLUMNS)] for r in got)
    assert recover_skipped_batches(files, run_log, target, f"{folder}/second").collect() == []
    assert loads.target_rows(target).count() == after.total()
    return added, differing, without


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovery_after_a_replay(spark, data_root, tmp_path, folder):
    d = f"{data_root}/{folder}"
    target = _seed(spark, d)
    run_log = loads.replay_staged_batches(spark, staged_lines(spark, d), target, str(tmp_path / "state"))
    added, _, _ = _check(spark, read_table(spark, d, "batch_files"), run_log, target, tmp_path)
    assert added


def test_made_up_files(spark, tmp_path):
    """Made-up files with repeated, differing and known keys, and a second, mended delivery."""
    def content(*rows, discount="0.1"):
        values = {"order_date": "1/2/2012", "ship_date": "1/3/2012", "discount": discount}
        lines = [",".join(str({"row_id": k, "order_quantity": n, **values}.get(c, "1")) for c in TARGET_COLUMNS) for k, n in rows]
        return "\n".join([",".join(TARGET_COLUMNS), *lines]).encode()

    at = [dt.datetime(2012, 1, day) for day in range(1, 9)]
    files = [
        (1, 10, at[7], content((5, 1), (5, 1), (6, 1), (6, 2), (-1, 1), ("", 1))),
        (2, 11, at[1], content((5, 9), (6, 3), (7, 1), (7, 2))),
        (3, 12, at[2], content((7, 4), (8, 1), discount="7")),
        (4, 13, at[3], content((9, 1))), (5, 13, at[3], content((9, 2), (6, 1), (6, 4))),
        (6, 14, at[4], content((20, 1))),
    ]
    log = [(10, at[0], SKIPPED[0]), (11, at[1], SKIPPED[1]), (12, at[2], SKIPPED[0]), (13, at[3], SKIPPED[0]), (14, at[4], "loaded")]
    target = TargetTable(spark, str(tmp_path / "target"))
    target.ensure()
    added, differing, without = _check(
        spark, spark.createDataFrame(files, "file_id long, batch_id long, received_at timestamp, content binary")
        .selectExpr("*", "'made up' as file_name"),
        spark.createDataFrame(log, "batch_id long, received_at timestamp, status string"), target, tmp_path,
    )
    assert {(r[0], r[4], r[-1]) for r in added} == {(5, 1, 1), (6, 3, 2), (9, 2, 5)}
    assert differing == {(6, 1), (7, 2)} and without == {12}
