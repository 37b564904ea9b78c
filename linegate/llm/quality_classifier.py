"""Quality classifier: a linear support vector machine on naive Bayes features.

A document's features are indicators of hashed character n-grams, and of runs of repeated
words. Each indicator is scaled by its log-count ratio between the two classes, then a
hinge-loss model is fitted by dual coordinate descent. A sigmoid fitted on labelled rows that
the model has not seen turns its margin into a score between 0 and 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.ngrams import word_hashes

BUCKET_BITS = 16
NGRAM_BYTES = 4
LONGEST_RUN = 8  # runs of this many equal words or more share one feature
SAMPLE_ROWS = 6_000  # most labelled documents that the model is fitted on
ACCEPT_SCORE = 0.7


def features(text: bytes) -> np.ndarray:
    """The hash buckets of a text's features, ascending; an empty text has none."""
    found = np.zeros((1 << BUCKET_BITS) + LONGEST_RUN, bool)
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    count = len(codes) - NGRAM_BYTES + 1
    if count > 0:
        grams = codes[:count].copy()
        for k in range(1, NGRAM_BYTES):
            grams |= codes[k : k + count] << np.uint32(8 * k)
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)] = True
    words = word_hashes(text)
    again = words[1:] == words[:-1]
    for run in range(LONGEST_RUN):
        if not again.any():
            break
        found[(1 << BUCKET_BITS) + run] = True
        again = again[1:] & again[:-1]
    return np.flatnonzero(found).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the slope and offset that turn a margin into a score."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(1, len(found))))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per feature, the log ratio of its share among good and among bad documents."""
    counts = np.ones((2, (1 << BUCKET_BITS) + LONGEST_RUN))
    for found, label in zip(rows, labels, strict=True):
        counts[label, found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge_loss(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, penalty: float = 1.0, passes: int = 12
) -> np.ndarray:
    """Weights that minimise the squared hinge loss, by dual coordinate descent.

    Each step solves one document's dual variable exactly. A loss counts as the inverse of
    its class size, so a rare class weighs as much as a common one.
    """
    weights = np.zeros_like(scale)
    signs = 2.0 * labels - 1
    slack = np.bincount(labels, minlength=2)[labels] / len(labels) / penalty
    alphas = np.zeros(len(rows))
    lengths = np.sqrt([max(1, len(found)) for found in rows])
    curvature = np.array([scale[found] @ scale[found] for found in rows]) / lengths**2 + slack
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = scale[rows[i]] / lengths[i]
            gradient = signs[i] * (weights[rows[i]] @ values) - 1 + slack[i] * alphas[i]
            alpha = max(0.0, alphas[i] - gradient / curvature[i])
            if alpha != alphas[i]:
                weights[rows[i]] += (alpha - alphas[i]) * signs[i] * values
                alphas[i] = alpha
    return weights * scale


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    goods = labels.sum()
    target = np.where(labels == 1, (goods + 1) / (goods + 2), 1 / (len(labels) - goods + 2))
    design, beta = np.stack([margins, np.ones_like(margins)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -500, 500)))
        hessian = (design * (p * (1 - p))) @ design.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (target - p) - 1e-6 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _pack(found: np.ndarray) -> bytes:
    """Features as a compressed bit map of at most some 8 kB, however long the text was."""
    held = np.zeros((1 << BUCKET_BITS) + LONGEST_RUN, bool)
    held[found] = True
    return zlib.compress(np.packbits(held).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))).astype(np.int32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_pack(features(text.as_py() or b"")) for text in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], names=["doc_id", "label", "found"]
        )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``, 1 for good
    and 0 for bad. Rows with a null id or label are left out. Of a repeated id the lowest
    label counts, and one of its texts. If only one class is labelled, all texts get its share
    as score. The same rows give the same model, however they are laid out in files.
    """
    sample = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "text", "label").mapInArrow(_feature_rows, f"doc_id {id_type}, label int, found binary")
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.min("found").alias("found"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").select("label", "found").toArrow()
    )
    found = [_unpack(row.as_py()) for row in rows["found"]]
    known = rows["label"].to_numpy().astype(np.int64)
    held_back = np.arange(len(found)) % 5 == 0
    fitted_on = [f for f, skip in zip(found, held_back, strict=True) if not skip]
    if len(set(known[~held_back])) < 2 or len(set(known[held_back])) < 2:
        share = (known.sum() + 1) / (len(known) + 2)
        return QualityModel(np.zeros((1 << BUCKET_BITS) + LONGEST_RUN), 0.0, float(np.log(share / (1 - share))))
    scale = log_count_ratios(fitted_on, known[~held_back])
    model = QualityModel(fit_hinge_loss(fitted_on, known[~held_back], scale), 1.0, 0.0)
    margins = np.array([model.margin(f) for f, unseen in zip(found, held_back, strict=True) if unseen])
    return QualityModel(model.weights, *fit_sigmoid(margins, known[held_back]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` with a ``score`` (0 to 1) and ``accepted`` (score at least 0.7).

    The score depends on the text alone. A null text counts as an empty one, which has no
    features and so gets the score of a zero margin. Equal texts get equal scores. Existing
    columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.score((text or "").encode()))

    return docs.withColumn("score", score("text")).withColumn("accepted", F.col("score") >= ACCEPT_SCORE)
