"""Quality rules against plain Python, and the classifier on rows that are easy to tell apart."""

from __future__ import annotations

import random
import re

import pytest

from linegate.llm.quality_classifier import features, fit_quality_model, score_quality
from linegate.llm.quality_rules import apply_quality_rules, fit_log_ratios

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def facts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    good = [" ".join(rng.choices(["river", "stone", "über", "the", "of", "a\n", "light"], k=rng.randint(60, 90))) for _ in range(60)]
    bad = [" ".join(rng.choices(["BUY!!", "NOW!!", "$$$", "CHEAP!!", "#1"], k=rng.randint(60, 90))) for _ in range(60)]
    odd = [None, "", " \n\t", "word", "a b c a b c", "x\u00a0y \u2003 z", "one\n\none\n \none", "long " * 50_000]
    return good, bad, odd


def test_facts_match_plain_python(spark, texts):
    good, bad, odd = texts
    rows = list(enumerate([*good[:5], *bad[:5], *odd[:-1], good[0]]))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as n_words", "1 as kept")
    ratios = fit_log_ratios(docs, docs.where("doc_id < 5"))
    got = {r.doc_id: r for r in apply_quality_rules(docs, ratios).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == facts(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_unlike_text_has_a_low_ratio(spark, texts):
    good, bad, odd = texts
    docs = spark.createDataFrame(list(enumerate(good + bad + odd)), SCHEMA)
    ratios = fit_log_ratios(docs, docs.where("doc_id < 30"))
    got = {r.doc_id: r.log_ratio for r in apply_quality_rules(docs, ratios).collect()}
    assert min(got[i] for i in range(60)) > max(got[i] for i in range(60, 120))


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(20_100).selectExpr("id as doc_id", "concat('w', id % 50) as text")
    assert not fit_log_ratios(docs, docs).any()  # both multinomials count the same texts


def test_rules_without_rows_or_trusted_text(spark):
    docs = spark.createDataFrame([(1, "some text")], SCHEMA)
    none = docs.limit(0)
    assert not fit_log_ratios(docs, none).any()
    assert apply_quality_rules(none, fit_log_ratios(none, none)).isEmpty()


def test_classifier_tells_unseen_texts_apart(spark, texts):
    good, bad, odd = texts
    docs = spark.createDataFrame(list(enumerate(good + bad + odd)), SCHEMA).selectExpr("*", "'x' as score", "'de' as lang")
    labels = spark.createDataFrame(
        [*((i, int(i < 60)) for i in range(120) if i % 3), (None, 1), (121, None), (1, 1)], "doc_id long, label int"
    )
    got = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert len(got) == len(good + bad + odd)
    assert all(0 <= r.score <= 1 and r.accepted == (r.score >= 0.7) for r in got)
    scores = {r.doc_id: r.score for r in got}
    assert min(scores[i] for i in range(0, 60, 3)) > max(scores[i] for i in range(60, 120, 3))
    assert scores[120] == scores[121]  # null and empty


def test_scores_do_not_depend_on_the_layout(spark, texts):
    good, bad, odd = texts
    rows = list(enumerate([*good, *bad, *odd, *bad[:20], *good[:20]])) + [(3, "another text"), (3, good[9])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 60 or i > 147)) for i in range(168)], "doc_id long, label int")
    models = [fit_quality_model(d, labels) for d in (docs.coalesce(1), docs.repartition(7, "text"), docs.orderBy("text"))]
    for model in models[1:]:
        assert (model.weights == models[0].weights).all()
        assert (model.slope, model.offset) == (models[0].slope, models[0].offset)


def test_classifier_with_one_class_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], SCHEMA)
    model = fit_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id long, label int"))
    assert [r.score for r in score_quality(docs, model).collect()] == [pytest.approx(2 / 3)] * 2
    assert score_quality(docs.limit(0), model).isEmpty()


def test_features_mark_runs_of_equal_words():
    assert len(features(b"")) == 0
    assert max(features(b"er er er er")) > max(features(b"er is er is"))
