"""Mixing documents to target weights when they belong to domains only in part.

A naive Bayes classifier, learned from labelled documents, gives every document a probability
for each domain. Projected gradient descent then finds a rate for each document, how often it
should be seen in training, so that the expected tokens of each domain meet its target weight.
Only sums per domain reach the driver. Everything here is a DataFrame operation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linegate.session import checkpoint_root

SAMPLE_ROWS = 5_000  # most labelled documents that the classifier learns from
WORDS_PER_DOMAIN = 32
TOLERANCE = 1e-4  # largest miss of a domain's tokens, relative to its target
MOST_STEPS = 100
LEAST_GAIN = 0.99  # a step that leaves more of the squared misses than this is the last

log = logging.getLogger(__name__)


def _words(text: Column) -> Column:
    """Runs of letters in lower case, so that punctuation doesn't hide a word."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), "")


def _domain_words(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> list[tuple[str, list[float]]]:
    """The words that tell the domains apart best, with the share of each domain's texts that hold them."""
    sample = (
        labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "domain", F.explode(F.array_union(F.array(F.lit("")), F.array_distinct(_words(F.col("text"))))).alias("word")
    )
    counts = texts.groupBy("word").agg(F.array(*(F.count_if(F.col("domain") == d) for d in domains)).alias("n"))
    sizes = counts.where("word = ''").first()  # every text holds the empty word once
    if sizes is None:
        return []
    shares = F.array(*((F.col("n")[i] + 0.5) / (size + 1.0) for i, size in enumerate(sizes["n"])))
    ranked = F.row_number().over(Window.partitionBy("best").orderBy(F.desc("lead"), "word"))
    rows = (
        counts.where("word <> ''").select("word", shares.alias("shares"))
        .withColumns({
            "best": F.array_position("shares", F.array_max("shares")),
            "lead": F.array_max("shares") * len(domains) - F.aggregate("shares", F.lit(0.0), lambda x, y: x + y),
        })
        .withColumn("place", ranked).where(F.col("place") <= WORDS_PER_DOMAIN).select("word", "shares")
    )
    return [(word, list(shares)) for word, shares in rows.collect()]


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> Column:
    """An array with the probability of each domain, given the words of ``text``.

    ``labelled`` has ``doc_id`` and ``domain``; at most ``SAMPLE_ROWS`` of its documents are
    used, chosen by a hash of the id. A text without telling words is equally likely in all.
    """
    words = _domain_words(docs, labelled, domains)
    even = F.array(*(F.lit(0.0) for _ in domains))
    if not words:
        return F.transform(even, lambda _: F.lit(1.0 / len(domains)))
    shares = F.create_map(*(x for word, s in words for x in (F.lit(word), F.array(*(F.lit(v) for v in s)))))
    told = F.array_intersect(_words(F.col("text")), F.array(*(F.lit(word) for word, _ in words)))
    scores = F.aggregate(told, even, lambda sums, word: F.zip_with(sums, shares[word], lambda a, b: a + F.ln(b)))
    # Passing the scores through a one-element array computes them once for both uses below.
    chances = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    return F.transform(
        chances, lambda c: F.transform(c, lambda x: x / F.aggregate(c, F.lit(0.0), lambda a, b: a + b))
    )[0]


def _rate(posteriors: Column, steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given gradient steps, each projected to ``least`` or more."""
    rate = F.lit(max(1.0, least))
    if not steps:
        return rate
    gradients = F.array(*(F.array(*(F.lit(x) for x in step)) for step in steps))

    def after_all_steps(chances: Column) -> Column:
        return F.aggregate(
            gradients, rate,
            lambda r, step: F.greatest(
                F.lit(least), r - F.aggregate(F.zip_with(step, chances, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
            ),
        )

    # Bound to a one-element array, the posteriors are computed once and not in every step.
    return F.transform(F.array(posteriors), after_all_steps)[0]


def fit_steps(members: DataFrame, weights: list[float], least: float = 0.0) -> list[list[float]]:
    """The gradient steps that bring the tokens of each domain to its weight.

    ``members`` has ``tokens`` and ``posteriors``. The token total is the smallest for which no
    domain has to shrink. A domain without tokens is left out. Each step is a single
    aggregation; its gradient is scaled by the domain's tokens, so it needs no step size.
    If the weights can't be met, a warning tells how far each domain's tokens are off.
    """
    def totals(steps: list[list[float]]) -> list[float]:
        seen = F.col("tokens") * _rate(F.col("posteriors"), steps, least)
        row = members.agg(*(F.sum(seen * F.col("posteriors")[i]) for i in range(len(weights)))).first()
        return [float(x or 0) for x in row]

    start = totals([])
    total = max((s / w for s, w in zip(start, weights, strict=True) if w > 0), default=0.0)
    steps: list[list[float]] = []
    loss = float("inf")
    while total:
        misses = [n - total * w if s else 0.0 for n, w, s in zip(totals(steps), weights, start, strict=True)]
        if all(abs(miss) <= TOLERANCE * total * w for miss, w in zip(misses, weights, strict=True)):
            break
        before, loss = loss, sum(miss**2 / s for miss, s in zip(misses, start, strict=True) if s)
        if loss > LEAST_GAIN * before or len(steps) == MOST_STEPS:
            log.warning("After %d steps the domains' tokens are off by %s of %s", len(steps), misses, total)
            break
        steps.append([miss / s if s else 0.0 for miss, s in zip(misses, start, strict=True)])
    return steps


def mix_to_weights(
    docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], least: float = 0.0
) -> DataFrame:
    """The documents with ``tokens``, ``posteriors`` and ``rate``; same-named columns are replaced.

    ``weights`` gives each domain's share of all tokens; shares are scaled to a sum of 1.
    ``rate`` is how often a document should be seen, at least ``least``. Null and empty texts
    have no tokens and don't count, but get a rate like any text without telling words.
    Repeated rows count each. If the targets can't be met, the rates come as near as they can.
    """
    checkpoint_root(docs.sparkSession)
    domains = sorted(weights)
    shares = [weights[d] / sum(weights.values()) for d in domains]
    members = docs.withColumns({
        "tokens": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), "posteriors": domain_posteriors(docs, labelled, domains),
    })
    steps = fit_steps(members.select("tokens", "posteriors").checkpoint(), shares, least)
    return members.withColumn("rate", _rate(F.col("posteriors"), steps, least)).withColumn(
        "posteriors", F.map_from_arrays(F.array(*(F.lit(d) for d in domains)), "posteriors")
    )


def repeat_by_rate(docs: DataFrame) -> DataFrame:
    """Each document as often as its ``rate`` says, numbered from 1 in ``repeat``.

    The fraction of a rate is decided by a hash of ``doc_id``, so every run agrees.
    """
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    times = F.floor(F.col("rate") + chance).cast("int")
    return docs.select("*", F.posexplode(F.array_repeat(F.lit(True), times)).alias("repeat", "_seen")).drop("_seen").withColumn(
        "repeat", F.col("repeat") + 1
    )
