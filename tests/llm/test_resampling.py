"""Importance resampling against features, weights and draws computed one by one."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from linegate.llm.importance_resampling import find_features, resample


def features(text: str | None) -> Counter:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = (" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def expected(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = sum((features(text) for _, text in rows), Counter()), sum((features(text) for text in target), Counter())
    big_s, big_t = s.total(), t.total()
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in range(10_000)
    ]
    out, drawable = [], []
    for number, (doc_id, text) in enumerate(rows):
        found = features(text)
        weight = sum(gain[b] * n for b, n in found.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, found.total(), weight, score, None])
        if found.total() >= 20 + 19 + 18:
            drawable.append((-score, doc_id is None, doc_id, number))
    for rank, place in enumerate(sorted(drawable)[: 5 * len(drawable) // 100], 1):
        out[place[-1]][-1] = rank
    return sorted(map(tuple, out), key=str)


def test_weights_and_draws_are_exact(spark):
    rng = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "delta9", "été", "ß", "語", "x" * 63, "y" * 64, "z" * 65, "w" * 5_000, "a-b", "_"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice((0, 1, 2, 19, 20, 21, 60))))) for i in range(400)]
    rows += [(None, "alpha beta " * 15), (3, None), (5, rows[5][1]), (900, "beta " * 70_000)]
    target = ["alpha beta gamma", None, "", "beta gamma " * 30]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target)


def test_features_of_very_long_words():
    text = " ".join("v" * n for n in (1, 127, 128, 129, 70_000, 1))
    found = find_features([b"", text.encode(), b""])
    assert Counter(found.buckets.tolist()) == features(text)
    assert set(found.owners.tolist()) == {1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs).count() == 0
