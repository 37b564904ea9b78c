"""Customer name variants against a plain-Python grouping."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linegate.functions.names import canonical_text, matching_text
from linegate.jobs.customer_audits import (
    customer_name_variants,
    customer_segment_consistency,
    misspelt_names,
    name_variants,
)
from tests.oracle import duck


def test_canonical_text_cases():
    decomposed = unicodedata.normalize("NFD", "José")
    assert canonical_text("  José  Ávila ") == canonical_text("JOSÉ ÁVILA") == canonical_text(decomposed + " Ávila")
    assert canonical_text(None) is None
    assert canonical_text("Иван") == canonical_text("ИВАН")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_match_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck(d, "SELECT customer_name FROM order_lines UNION ALL SELECT customer_name FROM sales_target")
    counts = Counter(r[0] for r in rows if r[0] is not None)
    groups = defaultdict(list)
    for name, n in counts.items():
        groups[canonical_text(name)].append((name, n))
    want = {
        k: (len(v), sorted(x for x, _ in v), sum(n for _, n in v)) for k, v in groups.items() if len(v) > 1
    }
    got = {r.canonical_name: (r.n_variants, r.variants, r.n_lines) for r in customer_name_variants(spark, d).collect()}
    assert got == want


def test_variants_on_made_up_names(spark):
    # made-up names for the test
    rows = [("Ann Lee",), ("ANN LEE",), (" Ann  Lee",), ("Bo",), (None,)]
    df = spark.createDataFrame(rows, "customer_name string")
    got = name_variants(df).collect()
    assert len(got) == 1 and got[0].n_variants == 3 and got[0].n_lines == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inconsistent_customers_match_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    columns = "customer_name, customer_segment, province"
    _, rows = duck(d, " UNION ".join(f"SELECT {columns} FROM {t}" for t in ("sales_target", "order_lines", "order_lines_2014")))
    shown = [{}, {}, {}]
    held = defaultdict(lambda: (set(), set()))
    for row in rows:
        keys = [matching_text(v) for v in row]
        for spellings, key, value in zip(shown, keys, row):
            if key:
                spellings[key] = min(spellings.get(key, value), value)
        if keys[0]:
            for found, key in zip(held[keys[0]], keys[1:]):
                found.update([key] if key else [])
    want = {
        shown[0][name]: tuple(sorted(s[k] for k in found) for s, found in zip(shown[1:], both))
        for name, both in held.items() if max(map(len, both)) > 1
    }
    got = customer_segment_consistency(spark, d).collect()
    assert {r.customer_name: (r.segments, r.provinces) for r in got} == want
    assert len(got) == len(want) > 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("abé", k=rng.randint(3, 11))) for _ in range(150)} | {"Anna Müller", "ana muler", "Strauß", "strausz"}
    spellings = [*names, *(f" {n.upper()} " for n in names), *(unicodedata.normalize("NFD", n) for n in names), None, " "]
    lines = spark.createDataFrame([(n,) for n in spellings * 2], "customer_name string")
    shown, counts = {}, Counter()
    for spelling in spellings * 2:
        if key := matching_text(spelling):
            shown[key] = max(shown.get(key, ""), spelling.strip())
            counts[key] += 1
    expected = set()
    for a, b in combinations(shown, 2):
        edits = _edits(a, b)
        if edits <= 2 and min(len(a), len(b)) >= 5 * edits:
            a, b = sorted((a, b), key=shown.get)
            expected.add((shown[a], shown[b], edits, counts[a], counts[b]))
    assert expected and {tuple(r) for r in misspelt_names(lines).collect()} == expected
