"""Domain mixing meets its weights, and the pipeline passes its stages on."""

from __future__ import annotations

import itertools
import logging
import random

import pytest

import corpus_pipeline
from linegate.llm.domain_mixing import fit_steps, mix_to_weights, repeat_by_rate

WORDS = {"a": ["red", "blue", "green"], "b": ["cat", "dog", "cow"], "c": ["one", "two", "six"]}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        domain = rng.choices("abc", [6, 3, 1])[0]
        rows.append((i, " ".join(rng.choices(WORDS[domain] + ["the"], k=rng.randint(5, 60))), domain))
    rows += [(300, None, "a"), (301, "", "b"), (302, "the zzz", "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string").selectExpr("*", "'x' as rate")


def test_expected_tokens_meet_the_weights(docs):
    weights = {"a": 2, "b": 1, "c": 1}
    labelled = docs.where("doc_id % 2 = 0").select("doc_id", "domain")
    got = mix_to_weights(docs, labelled, weights).collect()
    totals = {d: sum(r.tokens * r.rate * r.posteriors[d] for r in got) for d in weights}
    assert [totals[d] / sum(totals.values()) for d in "abc"] == pytest.approx([0.5, 0.25, 0.25], abs=2e-3)
    assert len(got) == 303 and all(r.rate >= 0 and sum(r.posteriors.values()) == pytest.approx(1) for r in got)
    told = [max(r.posteriors, key=r.posteriors.get) == r.domain for r in got if r.doc_id < 300]
    assert sum(told) >= 295
    assert {r.tokens for r in got if r.doc_id in (300, 301)} == {0}


@pytest.mark.parametrize("least, reachable", [(0.0, True), (1.0, False)])
def test_rates_are_as_good_as_the_best_of_a_grid(spark, caplog, least, reachable):
    members, weights = [(10, [0.9, 0.1]), (20, [0.5, 0.5]), (30, [0.2, 0.8])], [0.6, 0.4]
    if not reachable:
        weights = [0.95, 0.05]
    start = [sum(t * p[d] for t, p in members) for d in (0, 1)]
    total = max(s / w for s, w in zip(start, weights, strict=True))

    def loss(rates):
        sums = [sum(t * r * p[d] for r, (t, p) in zip(rates, members, strict=True)) for d in (0, 1)]
        return sum((n - total * w) ** 2 / s for n, w, s in zip(sums, weights, start, strict=True))

    with caplog.at_level(logging.WARNING):
        steps = fit_steps(spark.createDataFrame(members, "tokens long, posteriors array<double>"), weights, least)
    assert ("off by" in caplog.text) != reachable
    rates = []
    for _, chances in members:
        rate = 1.0
        for step in steps:
            rate = max(least, rate - sum(a * b for a, b in zip(step, chances, strict=True)))
        rates.append(rate)
    top = 6 if reachable else 80
    grid = [least + (top - least) * i / 60 for i in range(61)]
    best = min(map(loss, itertools.product(grid, repeat=3)))
    assert loss(rates) <= 1.05 * best + 1e-3 * total


def test_documents_repeat_by_their_rate(spark, docs):
    labelled = docs.select("doc_id", "domain")
    mixed = mix_to_weights(docs, labelled, {"a": 1, "b": 1, "c": 1}, least=1.0)
    rates = {r.doc_id: r.rate for r in mixed.collect()}
    rows = repeat_by_rate(mixed).collect()
    times = {i: sorted(r.repeat for r in rows if r.doc_id == i) for i in rates}
    assert all(t == list(range(1, len(t) + 1)) and abs(len(t) - rates[i]) < 1 for i, t in times.items())
    assert all(times.values())
    none = spark.createDataFrame([(1, 0.0)], "doc_id long, rate double")
    assert repeat_by_rate(none).isEmpty()


def test_mixing_without_rows_or_labels(docs):
    labelled = docs.select("doc_id", "domain")
    assert mix_to_weights(docs.limit(0), labelled, {"a": 1, "b": 1}).isEmpty()
    rows = mix_to_weights(docs, labelled.limit(0), {"a": 1, "b": 1}).collect()
    assert {r.posteriors["a"] for r in rows} == {0.5}


@pytest.mark.parametrize("folder", ["odd"])
def test_each_stage_keeps_the_columns(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns[: len(docs.columns)] == docs.columns
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("quality = 0").collect()}
    assert 0.6 * docs.count() < len(kept) < docs.count()
    assert len(bad & kept) <= 0.05 * len(bad)


def test_pipeline_stages_accept_an_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_dir).isEmpty()
