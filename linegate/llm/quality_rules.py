"""Quality rules: countable facts about a text and a language-likeness verdict.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets are counted, one over the whole corpus and one over trusted documents. The mean log
ratio of the two over a document's n-grams says how much more the document looks like
trusted text than like the corpus at large. Every document is judged by the same threshold;
nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.llm.ngrams import ngram_hashes, repeated, white_space, word_hashes

BUCKET_BITS = 16
PRIOR_NGRAMS = 20.0  # expected n-grams a bucket needs before its ratio carries half its weight
MIN_LOG_RATIO = -0.08  # kept documents have at least this mean log ratio
FILTER_BITS = 1 << 24  # of the filter that finds the texts of trusted documents
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_facts(text: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text.

    A repeated line has a word and equals an earlier line. A repeated word stands in a
    window of three words that the text holds at least twice.
    """
    codes = np.frombuffer(text, np.uint8)
    word_chars = np.count_nonzero(((codes & 0xC0) != 0x80) & ~white_space(codes))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = repeated(ngram_hashes(words, 3))
    covered = np.zeros(len(words), bool)
    if windows.any():
        for shift in range(3):
            covered[shift : shift + len(windows)] |= windows
    return (
        len(words),
        int(word_chars),
        int(np.count_nonzero(_SYMBOLS[codes])),
        len(lines) - len(set(lines)),
        int(np.count_nonzero(covered)),
    )


def _buckets(words: np.ndarray) -> np.ndarray:
    hashes = np.concatenate([words, ngram_hashes(words, 2)])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _texts(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for text in _texts(batch.column("text")):
            counts += np.bincount(_buckets(word_hashes(text)), minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _multinomial(docs: DataFrame) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    rows = docs.select("text").mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << BUCKET_BITS)
    for bucket, n in rows.toPandas().itertuples(index=False):
        counts[bucket] = n
    return counts


def _trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents whose id is in ``trusted``.

    Ids are hashed to ``FILTER_BITS`` bits, and documents without a trusted bit are dropped
    before the join, so that it shuffles few other texts. The filter's size is fixed: it is at
    most ``FILTER_BITS / 64`` numbers, however many ids there are.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    place = F.expr(f"shiftright(pmod(xxhash64(doc_id), {FILTER_BITS}), 6)").alias("place")
    known = trusted.select("doc_id").where("doc_id is not null").distinct()
    marks = known.select(place, F.expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {FILTER_BITS}) & 63))").alias("mark"))
    passes = marks.groupBy("place").agg(F.expr("bit_or(mark)").alias("marks"))
    likely = (
        docs.select("doc_id", "text", place).join(F.broadcast(passes), "place")
        .where(F.getbit("marks", bit.bitwiseAND(63).cast("int")) == 1)
    )
    return likely.join(known.hint("merge"), "doc_id").select("text")


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of the target and corpus multinomials for each hash bucket.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` has the ``doc_id`` of trusted
    documents. The target multinomial counts all of these, the corpus multinomial every
    document. Without trusted text all ratios are 0.
    """
    target = _multinomial(_trusted_texts(docs, trusted))
    if not target.any():
        return np.zeros(1 << BUCKET_BITS)
    corpus = _multinomial(docs)
    expected = corpus * (target.sum() / corpus.sum())
    return np.where(corpus > 0, np.log((target + PRIOR_NGRAMS) / (expected + PRIOR_NGRAMS)), 0.0)


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Facts and verdict of every document, one row each.

    Returns ``doc_id``, the five facts of :func:`text_facts`, ``base_failed`` (fewer than 50
    words, or more than half of them repeated), ``log_ratio`` (mean over the document's
    n-grams, 0 without words) and ``kept``. A null text counts as an empty one. Repeated rows
    are judged alike; other columns are ignored.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = ratios.value
        for batch in batches:
            facts, scores = [], []
            for text in _texts(batch.column("text")):
                words = word_hashes(text)
                facts.append(text_facts(text, words))
                scores.append(float(weights[_buckets(words)].mean()) if len(words) else 0.0)
            columns = list(zip(*facts, strict=True)) or [()] * len(_FACTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(scores, pa.float64())],
                names=["doc_id", *_FACTS, "log_ratio"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{c} long' for c in _FACTS)}, log_ratio double"
    judged = docs.select("doc_id", "text").mapInArrow(judge, schema)
    base_failed: Column = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")
    )
    return judged.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
    )
