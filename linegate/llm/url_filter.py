"""URL filters: host and path rules, and character language models for all other URLs.

A rule such as ``example.org/en/`` covers a host with its subdomains and the paths that start
with the rule's. URLs that a rule covers also teach two Markov models over characters, one
for accepted and one for rejected URLs. A URL without a rule is judged by the difference of
its log-likelihoods under the two, per character.

The counts of both models are exact and stay in Spark. URLs are scored in blocks of bounded
size, and each block is joined with the values of its own n-grams, so that a common n-gram
costs one row a block.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.session import checkpoint_root

LONGEST_NGRAM = 6  # bytes, so an n-gram fits a long; the models look back at most five
BLOCK_URLS = 1_000  # mean number of URLs that are scored together
PRIOR_COUNT = 2.0  # weight of the next shorter context, in characters
BINS_PER_NAT = 50  # resolution of the calibrated threshold
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if absent."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if absent."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that covers a host and path, or null."""
    covered = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        covered = F.when(fits & path.startswith(slash + rest), rule).otherwise(covered)
    return covered


def _ngrams(url: str | None) -> np.ndarray:
    """The longest n-gram that ends at each byte and at the URL's end, as one number each.

    The URL is padded in front, so every byte has a full context.
    """
    codes = np.frombuffer(b"\n" * (LONGEST_NGRAM - 1) + (url or "").encode() + b"\n", np.uint8).astype(np.int64)
    count = len(codes) - LONGEST_NGRAM + 1
    return reduce(lambda grams, k: grams << 8 | codes[k : k + count], range(LONGEST_NGRAM), np.zeros(count, np.int64))


def ngram_log_ratios(counts: DataFrame) -> DataFrame:
    """How much likelier the last byte of each n-gram is under the accepting model.

    ``counts`` has one row per ``gram`` of the greatest length, with its number in
    ``rejected`` and in ``accepted`` URLs. Each order is smoothed by the next shorter one, and
    the shortest by an even chance of all bytes. Returns ``gram`` and ``log_ratio``.
    """
    models = ("rejected", "accepted")
    orders = [counts]
    for n in range(LONGEST_NGRAM - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit(256**n - 1)).alias("gram")
        orders.insert(0, orders[0].groupBy(shorter).agg(*(F.sum(m).alias(m) for m in models)))
    chances = None
    for n, grams in enumerate(orders, 1):
        grams = grams.withColumn("context", F.shiftright("gram", 8))
        contexts = grams.groupBy("context").agg(*(F.sum(m).alias(f"{m}_contexts") for m in models))
        grams = grams.join(contexts, "context")
        if chances is None:
            grams = grams.withColumns({f"{m}_shorter": F.lit(1 / 256) for m in models})
        else:
            shorter = chances.select(F.col("gram").alias("shorter"), *(F.col(m).alias(f"{m}_shorter") for m in models))
            grams = grams.withColumn("shorter", F.col("gram").bitwiseAND(F.lit(256 ** (n - 1) - 1))).join(shorter, "shorter")
        chances = grams.select(
            "gram",
            *(
                ((F.col(m) + PRIOR_COUNT * F.col(f"{m}_shorter")) / (F.col(f"{m}_contexts") + PRIOR_COUNT)).alias(m)
                for m in models
            ),
        )
    return chances.select("gram", (F.log("accepted") - F.log("rejected")).alias("log_ratio"))


def _score_block(urls: pa.Table, values: pa.Table) -> pa.Table:
    grams, ratios = values["gram"].to_numpy(), values["log_ratio"].to_numpy()
    order = np.argsort(grams)
    grams, ratios = grams[order], ratios[order]
    scores = [float(ratios[np.searchsorted(grams, _ngrams(url))].mean()) for url in urls["url"].to_pylist()]
    return urls.select(["page_id", "url"]).append_column("log_ratio", pa.array(scores, pa.float64()))


def score_urls(urls: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``log_ratio`` of every row, from models that these rows teach.

    ``urls`` has ``page_id``, ``url`` and a boolean ``accepted``, which is null for URLs that
    don't teach. ``log_ratio`` says how much likelier a URL is under the accepting model, per
    character (natural log). A null URL counts as an empty one.
    """

    @F.pandas_udf("array<long>")
    def ngrams_of(urls: pd.Series) -> pd.Series:
        return urls.map(_ngrams, na_action=None)

    checkpoint_root(urls.sparkSession)
    blocks = urls.count() // BLOCK_URLS + 1
    urls = urls.withColumn("block", F.pmod(F.xxhash64("page_id", "url"), F.lit(blocks)))
    held = (
        urls.select("block", "accepted", F.explode(ngrams_of("url")).alias("gram")).groupBy("block", "gram")
        .agg(F.count_if(~F.col("accepted")).alias("rejected"), F.count_if("accepted").alias("accepted"))
        .checkpoint()
    )
    counts = held.groupBy("gram").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted"))
    values = held.select("block", "gram").join(ngram_log_ratios(counts.checkpoint()), "gram")
    id_type = urls.schema["page_id"].dataType.simpleString()
    return (
        urls.select("block", "page_id", "url").groupBy("block").cogroup(values.groupBy("block"))
        .applyInArrow(_score_block, f"page_id {id_type}, url string, log_ratio double")
    )


def calibrate_threshold(scored: DataFrame) -> float:
    """The log ratio that best parts accepted from rejected URLs, both classes weighing alike.

    ``scored`` has ``log_ratio`` and ``accepted``. Only a histogram leaves Spark. With one
    class alone the threshold is 0.
    """
    bins = (
        scored.groupBy(F.floor(F.col("log_ratio") * BINS_PER_NAT).alias("bin"))
        .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        .toPandas().sort_values("bin")
    )
    if not bins["accepted"].sum() or not bins["rejected"].sum():
        return 0.0
    below = bins["rejected"].cumsum() / bins["rejected"].sum() - bins["accepted"].cumsum() / bins["accepted"].sum()
    best = int(below.to_numpy().argmax())
    around = bins["bin"].iloc[best : best + 2].to_numpy()  # the best bound lies between these bins
    return float((around[0] + 1 + around[-1]) / 2 / BINS_PER_NAT)


def filter_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """The verdict on every page's URL, one row per page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` maps a host and path to ``allow`` or
    ``block``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one),
    ``log_ratio`` and ``verdict``. A fifth of the covered URLs, chosen by hash, calibrates the
    threshold and doesn't teach the models. A null URL has no host, path or rule.
    """
    verdict = F.create_map(*(F.lit(x) for item in rules.items() for x in item))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    accepted = verdict[matching_rule(host, path, rules)] == "allow"
    calibrates = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    urls = pages.select("page_id", "url", F.when(~calibrates, accepted).alias("accepted"))
    scored = score_urls(urls).checkpoint()
    threshold = calibrate_threshold(
        scored.where(calibrates).select("log_ratio", accepted.alias("accepted")).where("accepted is not null")
    )
    return (
        scored.withColumns({"host": host, "path": path})
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id", "host", "path", "rule", "log_ratio",
            F.when(F.col("rule").isNotNull(), verdict[F.col("rule")])
            .otherwise(F.when(F.col("log_ratio") >= threshold, "allow").otherwise("block")).alias("verdict"),
        )
    )
