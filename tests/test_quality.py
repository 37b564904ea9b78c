"""The gate's report and failure text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linegate.operators import quality


def _lines(spark):
    # made-up staged lines for the test: batch 1 is clean, batch 2 breaks rules 1 and 3,
    # batch 3 breaks rule 4 only
    rows = [
        (1, "1/5/2011", "1/6/2011", 0.1),
        (1, "1/5/2011", "1/5/2011", 1.0),
        (2, "2/30/2011", "1/6/2011", 0.1),
        (2, "1/5/2011", "1/6/2011", None),
        (3, "1/5/2011", "1/4/2011", 0.0),
    ]
    return spark.createDataFrame(rows, "batch_id long, order_date string, ship_date string, discount double")


def test_report_rows_and_verdicts(spark):
    report = quality.gate_report(_lines(spark), quality.staged_rules(), ["batch_id"])
    got = {(r.batch_id, r.rule_no): (r.violating_rows, r.failed, r.batch_passed) for r in report.collect()}
    assert got[(1, 1)] == (0, False, True) and got[(1, 3)] == (0, False, True)
    assert got[(2, 1)] == (1, True, False) and got[(2, 3)] == (1, True, False) and got[(2, 2)] == (0, False, False)
    assert got[(3, 4)] == (1, True, False) and len(got) == 12


def test_failure_text_lists_failed_messages_per_batch_in_rule_order(spark):
    report = quality.gate_report(_lines(spark), quality.staged_rules(), ["batch_id"])
    with pytest.raises(quality.DataQualityError) as e:
        quality.raise_on_failures(report, ["batch_id"])
    assert str(e.value) == "\n".join(
        [
            "[batch_id=2]",
            "DATA QUALITY FAILED:",
            "order_date contains NULL values",
            "discount out of range [0,1]",
            "[batch_id=3]",
            "DATA QUALITY FAILED:",
            "ship_date earlier than order_date",
        ]
    )


def test_failed_rules_beyond_the_listed_ones_are_in_a_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "MOST_LISTED", 1)
    report = quality.gate_report(_lines(spark), quality.staged_rules(), ["batch_id"])
    with pytest.raises(quality.DataQualityError, match="first 1 of 3 failed rules") as e:
        quality.raise_on_failures(report, ["batch_id"])
    listed = spark.read.parquet(str(e.value).rsplit(" ", 1)[1]).collect()
    assert sorted((r.batch_id, r.rule_no, r.message) for r in listed) == [
        (batch, rule, quality.RULE_MESSAGES[rule - 1]) for batch, rule in ((2, 1), (2, 3), (3, 4))
    ]


def test_empty_input_passes(spark):
    empty = _lines(spark).where(F.lit(False))
    report = quality.quality_gate(empty, quality.staged_rules())
    assert [r.violating_rows for r in report.collect()] == [0, 0, 0, 0]
