"""The file pipeline (land, transform, load) against a plain-Python simulation."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest

from linegate.jobs import loads
from linegate.sources.tables import export_files, target
from linegate.sources.target_table import TargetTable
from tests import brute_force_files as R
from tests.oracle import _norm, duck


def _simulate(d):
    _, tgt = duck(d, "SELECT * FROM sales_target")
    rows = [tuple(r) for r in tgt]
    mark = max([r[0] for r in rows if r[0] is not None] + [0])
    files = duckdb.sql(f"SELECT file_id, received_at, content FROM '{d}/export_files.parquet'").fetchall()
    for fid, _, content in sorted(files, key=lambda x: (x[1], x[0])):
        v = R.file_verdict(bytes(content))
        if not v["accepted"]:
            continue
        new = [r for r in v["lines"] if r[0] is not None and r[0] > mark]
        keys = Counter(r[0] for r in new)
        if new and max(keys.values()) == 1:
            rows.extend(new)
            mark = max(keys)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_etl_matches_simulation_and_rerun_adds_nothing(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    work = tempfile.mkdtemp(prefix="etl-")
    t = TargetTable(spark, os.path.join(work, "target"))
    target(spark, d).write.parquet(t.path)
    args = (os.path.join(work, "state"), os.path.join(work, "landing"), os.path.join(work, "processed"))
    loads.sales_etl(spark, export_files(spark, d), t, *args)
    want = Counter(tuple(_norm(v) for v in r) for r in _simulate(d))
    got = Counter(tuple(_norm(v) for v in r) for r in loads.target_rows(t).collect())
    assert got == want
    log = loads.sales_etl(spark, export_files(spark, d), t, *args)
    assert log.count() == 0
    assert loads.target_rows(t).count() == sum(want.values())
    landed = [p for p in os.listdir(args[1]) if p.startswith("file_id=")]
    assert len(landed) == export_files(spark, d).count()


def test_every_rejected_file_is_reported_with_reasons(spark, data_root, monkeypatch):
    monkeypatch.setattr(loads.quality, "MOST_LISTED", 1)
    d, work = f"{data_root}/odd", tempfile.mkdtemp(prefix="etl-")
    t = TargetTable(spark, f"{work}/target")
    target(spark, d).write.parquet(t.path)
    files = export_files(spark, d)
    loads.sales_etl(spark, files, t, f"{work}/state", f"{work}/landing", f"{work}/processed")
    want = {r.file_id for r in files.collect() if not R.file_verdict(bytes(r.content))["accepted"]}
    got = {r.file_id: r.reasons for r in spark.read.parquet(f"{work}/state/rejected").collect()}
    assert len(want) > 1 and set(got) == want and all(got.values())
