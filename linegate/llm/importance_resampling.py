"""Importance resampling: draw the documents that look most like a target collection.

All runs of one to three words are hashed into buckets. A bucket's gain is the log ratio of
its share in the target and in the corpus, and a document's weight is the sum of the gains of
its features. The sum is exact and uses no multiplication per bucket: the document's bucket
counts are cut into bit planes, each is ANDed with the bit planes of the gains, and the
number of common bits counts with the power of two that both planes stand for. A draw
without replacement adds a random term to each weight and takes the highest scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.session import checkpoint_root

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20  # shorter documents are never drawn
DRAWN_PERCENT = 5
GAIN_SCALE = 1000
SEED = "42"
CHUNK_TEXTS = 256  # texts that are hashed and weighed together
CHUNK_BYTES = 1_000_000  # and their bytes, unless a single text has more

_SPACE = 32
# A-Z become lower case; other ASCII characters that are no letters or digits become spaces.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else _SPACE for b in range(256)
)
_SHORT = 64  # words below this length take the direct way


def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (steps & np.uint32(1)))
    return steps


_STEPS = _crc_steps()


def _next_zero(state: np.ndarray) -> np.ndarray:
    return _STEPS[state & np.uint32(255)] ^ (state >> np.uint32(8))


def _shift_tables() -> np.ndarray:
    """What 0, 1, 2, ... appended bytes do to a checksum, by length and byte of the checksum."""
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_SHORT):
        tables.append(_next_zero(tables[-1]))
    return np.array(tables)


_SHIFTS = _shift_tables()


def _apply(tables: np.ndarray, lengths: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    out = np.zeros_like(values)
    for byte in range(4):
        out ^= tables[lengths, byte, (values >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


def _shift(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The checksums' share in those of longer strings, with this many bytes appended."""
    out = _apply(_SHIFTS, lengths % _SHORT, values)
    rest, table = lengths // _SHORT, _SHIFTS[_SHORT:]
    while rest.any():
        odd = np.flatnonzero(rest % 2)
        out[odd] = _apply(table, 0, out[odd])
        rest, table = rest // 2, np.stack([_apply(table, 0, row) for row in table[0]])[None]
    return out


def _word_checksums(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word, all words one byte at a time."""
    codes = np.frombuffer(text, np.uint8)
    order = np.argsort(-lengths, kind="stable")
    places, left = starts[order], lengths[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for at in range(min(int(left[0]), _SHORT) if len(left) else 0):
        active = np.searchsorted(-left, -at)  # words longer than ``at``
        state[:active] = _next_zero(state[:active] ^ codes[places[:active] + at])
    found = np.empty_like(state)
    found[order] = ~state
    for word in np.flatnonzero(lengths > _SHORT):
        found[word] = zlib.crc32(text[starts[word] : starts[word] + lengths[word]])
    return found


@dataclass(frozen=True)
class Features:
    """The features of some texts: the text and the bucket of each, and the words per text."""

    owners: np.ndarray
    buckets: np.ndarray
    n_words: np.ndarray


def find_features(texts: Sequence[bytes]) -> Features:
    """All runs of one to three consecutive words of each text, repeats included.

    A word is a run of ASCII letters and digits and non-ASCII characters, with A-Z in lower
    case. The words of a run are joined by one space; its bucket is the CRC-32 modulo 10,000.
    """
    text = b" ".join([*texts, b""]).translate(_NORMAL)
    inside = np.frombuffer(text, np.uint8) != _SPACE
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    owners = np.searchsorted(ends, starts, side="right")
    words = _word_checksums(text, starts, lengths)
    runs, found, at = words, [(owners, words)], 0
    for at in range(1, LONGEST_RUN):
        runs = ~_next_zero(~runs[: len(words) - at] ^ np.uint32(_SPACE))
        runs = _shift(runs, lengths[at:]) ^ words[at:]
        same = owners[: len(runs)] == owners[at:]
        found.append((owners[: len(runs)][same], runs[same]))
    return Features(
        np.concatenate([o for o, _ in found]), np.concatenate([r for _, r in found]) % np.uint32(BUCKETS),
        np.bincount(owners, minlength=len(texts)),
    )


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The batch's texts in chunks of bounded size, each with the row that it starts at."""
    start, chunk, size = 0, [], 0
    for row, value in enumerate(batch.column("text").cast(pa.binary())):
        text = value.as_py() or b""
        if chunk and (len(chunk) == CHUNK_TEXTS or size + len(text) > CHUNK_BYTES):
            yield start, chunk
            start, chunk, size = row, [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield start, chunk


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in _chunks(batch):
            counts += np.bincount(find_features(texts).buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket."""
    rows = (
        texts.select("text").mapInArrow(_count, "bucket long, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([
        math.floor(GAIN_SCALE * math.log((float(t) + 1) * all_corpus / ((float(s) + 1) * all_target)))
        for s, t in zip(corpus, target, strict=True)
    ], np.int64)


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """Rows of non-negative numbers as bit planes, lowest first, each row packed into 64-bit words."""
    padded = -values.shape[1] % 64
    planes = []
    for bit in range(int(values.max(initial=0)).bit_length()):
        packed = np.packbits((values & (1 << bit)) != 0, axis=1)
        full = np.pad(packed, ((0, 0), (0, (values.shape[1] + padded) // 8 - packed.shape[1])))
        planes.append(full.view(np.uint64))
    return planes


def _signed_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bit planes of the gains, each with the signed power of two that it stands for."""
    return [
        (sign << bit, plane[0])
        for sign in (1, -1)
        for bit, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)[None]))
    ]


def weigh(features: Features, texts: int, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Per text, the sum of its features' gains."""
    flat = features.owners * BUCKETS + features.buckets
    counts = np.bincount(flat, minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    weights = np.zeros(texts, np.int64)
    for bit, plane in enumerate(bit_planes(counts)):
        for power, gain in gains:
            weights += (power << bit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return weights


def _noise(seed: str) -> Column:
    """The random term of a document, from a digest of seed and id; it is the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))


def weigh_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs``.

    ``docs`` and ``target`` have ``text``. All texts of both are counted, then all of ``docs``
    are weighed; only the bucket totals reach the driver.
    """
    gains = _signed_planes(bucket_gains(bucket_counts(docs), bucket_counts(target)))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _chunks(batch):
                features = find_features(texts)
                n_features = np.bincount(features.owners, minlength=len(texts))
                columns = [features.n_words, n_features, weigh(features, len(texts), shared.value)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), *(pa.array(c, pa.int64()) for c in columns)], names=names
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh_all, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: str = SEED) -> DataFrame:
    """Every document with its ``weight``, its ``score`` and, if it is drawn, its ``rank``.

    ``docs`` has an orderable ``doc_id`` and ``text``, ``target`` has ``text``. Of the documents
    with at least 20 words, ``percent`` out of a hundred are drawn, those with the highest
    scores; ties go to the smaller id and null ids come last. Also returns ``n_features``. Null
    and empty texts have no features and weight 0. Repeated rows are weighed and drawn each.

    Ranks come from one distributed sort: a row's place in its part plus the rows before it.
    """
    checkpoint_root(docs.sparkSession)
    long_enough = F.col("n_words") >= MIN_WORDS
    ordered = (
        weigh_documents(docs, target).withColumn("score", F.col("weight") + _noise(seed))
        .checkpoint()  # a sort reads its input twice, first to find the bounds of its parts
        .orderBy(F.desc(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"))
        .withColumn("place", F.monotonically_increasing_id())
        .withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
        .checkpoint()
    )
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.count_if(long_enough).alias("long")).orderBy("part").collect()
    drawn = percent * sum(p["long"] for p in parts) // 100
    before = np.cumsum([0] + [p["n"] for p in parts]).tolist()
    offsets = docs.sparkSession.createDataFrame(
        [(p["part"], n) for p, n in zip(parts, before, strict=False)], "part long, before long"
    )
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(F.broadcast(offsets), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
