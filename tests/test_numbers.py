"""Doubles become decimals by their exact binary value."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from linegate.functions.numbers import to_target_decimal
from linegate.operators.quality import check_range


def test_rounding_uses_the_exact_value(spark):
    rng = random.Random(5)
    values = [1.23456789015, 0.5, -0.5, 0.00000000005, -1.23456789015, 2**-11, 0.0, 1e17, 123456789.98765432105]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9) for _ in range(2000)]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", to_target_decimal("x").alias("d")).collect()
    for r in got:
        assert r.d == Decimal(r.x).quantize(Decimal("1e-10"), ROUND_HALF_UP), r


def test_values_outside_the_type_are_null(spark):
    rows = [(float("nan"),), (float("inf"),), (-float("inf"),), (1e18,), (None,)]
    assert {r.d for r in spark.createDataFrame(rows, "x double").select(to_target_decimal("x").alias("d")).collect()} == {None}


def test_discount_texts_with_a_type_suffix_break_the_range_rule(spark):
    texts = [("0.5d",), ("1.00000000001",), ("5e-1",), ("1",), (None,)]
    discount = F.col("t").try_cast("decimal(38,20)")
    rows = spark.createDataFrame(texts, "t string").select("t", check_range(discount, 0, 1).alias("bad")).collect()
    assert {r.t: r.bad for r in rows} == {"0.5d": True, "1.00000000001": True, "5e-1": False, "1": False, None: True}
