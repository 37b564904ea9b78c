"""Plan checks: built-in expressions only, pushdown to the scan, top-k planning."""

from __future__ import annotations

import pytest

from linegate.jobs import  sketches, staged_quality, target_audits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_planned_as_take_ordered(spark, tiny_dir):
    plan = target_audits.top_multi_line_orders(spark, tiny_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_gate_reads_only_rule_columns(spark, tiny_dir):
    plan = _plan(staged_quality.quality_gate_report(spark, tiny_dir))
    assert "ReadSchema: struct<order_date:string,discount:double,ship_date:string,batch_id:bigint>" in plan


def test_heavy_hitters_use_arrow_batches_not_rows(spark, tiny_dir):
    plan = _plan(sketches.approx_top_multi_line_orders(spark, tiny_dir))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan
