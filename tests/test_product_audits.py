"""Products bought together, against SQL and with a very large order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from linegate.jobs import product_audits as pa
from linegate.operators.baskets import frequent_pairs
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(pa.products_bought_together(spark, d), d, pa.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_groups_count_in_full(spark):
    rng = random.Random(1)
    groups = {g: set(rng.sample(range(700), 12)) for g in range(40)} | {40: set(range(700)), 41: set(range(600)), 42: set()}
    rows = [(g, str(i)) for g, items in groups.items() for i in items] + [(42, None), (None, "1"), (40, "1")]
    both = Counter(pair for items in groups.values() for pair in combinations(sorted(map(str, items)), 2))
    found = frequent_pairs(spark.createDataFrame(rows, "g long, item string"), "g", "item")
    assert {(r["a"], r["b"]): r["groups_both"] for r in found.collect()} == {p: n for p, n in both.items() if n >= 2}
