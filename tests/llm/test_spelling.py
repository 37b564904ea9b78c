"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from linegate.llm.spelling_variants import count_words, group_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if differ_by_one(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abß", k=rng.randint(7, 9))) for _ in range(400)} | {"aaaaaaa", "aaaaaaaa", "lonesome"}
    counts = {w: 10 ** rng.randint(0, 5) * rng.randint(2, 4) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    found = {tuple(r) for r in group_variants(table).collect()}
    assert found == expected(counts)
    assert any(form and root != form for _, form, root, *_ in found)  # chains of forms occur


def test_words_are_counted_over_whole_texts(spark):
    rng = random.Random(6)
    known = ["Größenwahn", "ÀÉÎÕÜÿß", "ordinary", "ORDINARY", "seventh", "sixths", "mañanas×", "naïveté", "日本ordinary"]
    rows = [(i, " ".join(rng.choices(known, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(None, "ordinary ordinary"), (7, None), (8, ""), (8, "ordinary-" * 20_000), (9, "x" * 100_000 + " once")]
    expected_counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            expected_counts[word] += len(word) >= 7
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert dict(count_words(docs).collect()) == {w: n for w, n in expected_counts.items() if n >= 2}


def test_empty_tables(spark):
    assert group_variants(count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
