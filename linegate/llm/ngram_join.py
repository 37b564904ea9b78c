"""N-gram Jaccard join: which documents share most of their word n-grams.

Documents with the same n-gram set are copies and are compared once. MinHash signatures are
cut into bands, and documents that agree on a whole band share a bucket. In each bucket the
full n-gram sets of all members are compared, in blocks of bounded size, and only link
counts and a spanning forest leave the task. The texts of a bucket are sent once, however
large it is: pairs of blocks get the few n-grams in which near copies differ.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.llm.components import connected_components
from linegate.llm.ngrams import distinct, mix, ngram_hashes, word_hashes
from linegate.session import checkpoint_root

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
BLOCK_TEXTS = 1_000  # texts compared with each other in one task at a time
BLOCK_NGRAMS = 4_000_000  # and n-grams that these texts hold together
COLUMNS = 4096  # n-grams counted at once


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with this probability.

    Longer bands give fewer false candidates but need more bands; the longest that the number
    of hashes allows are taken.
    """
    choice = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1) if similarity < 1 else (1, 1)
    for rows in range(2, most_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance == 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows > most_hashes:
            break
        choice = (bands, rows)
    return choice


def ngram_set(text: bytes) -> np.ndarray:
    """The distinct n-grams of a text in ASCII lower case; a short text is one n-gram."""
    words = word_hashes(text.lower())
    return distinct(ngram_hashes(words, min(WORDS, max(1, len(words)))))


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(ngrams), 4096):
        hashes = mix(ngrams[start : start + 4096])[:, None] * factors
        np.minimum(lowest, hashes.min(axis=0), out=lowest)
    joined = np.arange(bands, dtype=np.uint64)
    for row in lowest.reshape(bands, rows).T:
        joined = mix(joined ^ row)
    return joined.view(np.int64)


def _signatures(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found, sizes = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                ngrams = ngram_set(text.as_py() or b"")
                keys.append(hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None)
                found.append(band_hashes(ngrams, bands, rows) if len(ngrams) else None)
                sizes.append(len(ngrams))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(keys, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())), pa.array(sizes, pa.int64()),
                ],
                names=["doc_id", "set_key", "bands", "ngrams"],
            )

    return sign


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    sizes = np.diff(np.append(starts, len(values)))
    columns = np.repeat(np.where(sizes > 1, np.cumsum(sizes > 1) - 1, -1), sizes)
    owners, columns = owners[columns >= 0], columns[columns >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(columns.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owners[part], columns[part] - first] = 1
        common += held @ held.T
    return common


class Member(NamedTuple):
    """A document in a bucket. ``differences`` are the n-grams that only one of the document
    and the bucket's leader has; without a leader they are the document's own."""

    doc_id: object
    copies: int
    ngrams: int
    differences: np.ndarray
    buckets: list[int]
    band: int
    block: int


def _links(members: list[Member], similarity: float, across: bool) -> Iterator[tuple]:
    """``(doc_id, links, root)`` of each linked member; ``root`` is the first that links lead to.

    Two members are linked here only if this is the first bucket that they share and, with
    ``across``, if they are of different blocks.
    """
    common = shared_ngrams([m.differences for m in members])
    sizes = np.array([m.ngrams for m in members])
    leftover = sizes - np.array([len(m.differences) for m in members])
    common += (leftover[:, None] + leftover) / 2
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    buckets = np.array([m.buckets for m in members])
    for earlier in range(members[0].band):
        column = buckets[:, earlier]
        linked &= (column[:, None] != column) | (column == 0)
    np.fill_diagonal(linked, False)
    if across:
        blocks = np.array([m.block for m in members])
        linked &= blocks[:, None] != blocks
    counts = linked @ np.array([m.copies for m in members], np.float64)
    first = np.arange(len(members))
    while True:
        near = np.where(linked, first, len(members)).min(axis=1, initial=len(members))
        lower = np.minimum(first, near)
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    for m, count, root in zip(members, counts, first, strict=True):
        if count:
            yield m.doc_id, int(count), members[root].doc_id


def _by_cell(work: Callable[[tuple, list[tuple]], Iterator[tuple]], keys: int, schema: Callable[[pa.DataType], pa.Schema]):
    """Apply ``work`` to the rows of each cell; the first ``keys`` columns name it and sort the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, out, form = None, [], [], None

        def written() -> pa.RecordBatch:
            columns = zip(*out, strict=True)
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, form, strict=True)], schema=form)
            out.clear()
            return batch

        for batch in batches:
            form = schema(batch.schema.field("doc_id").type)
            columns = [batch.column(i) for i in range(batch.num_columns)]
            for i, key in enumerate(zip(*(c.to_pylist() for c in columns[:keys]), strict=True)):
                if key != cell:
                    if rows:
                        out.extend(work(cell, rows))
                        if out:
                            yield written()
                    cell, rows = key, []
                rows.append(tuple(c[i].as_py() for c in columns[keys:]))
        if rows:
            out.extend(work(cell, rows))
            if out:
                yield written()

    return run


def _compare_texts(similarity: float):
    """Links of a bucket that is one block; of a larger one, how its members differ from its leader."""

    def work(cell: tuple, rows: list[tuple]) -> Iterator[tuple]:
        _, block, blocks = cell
        sets = [ngram_set(text) for _, _, text, _, _, _ in rows]
        members = [
            Member(doc_id, copies, len(s), s, buckets, band, own)
            for (doc_id, copies, _, buckets, band, own), s in zip(rows, sets, strict=True)
        ]
        if blocks == 1:
            for link in _links(members, similarity, across=False):
                yield *link, *[None] * 7
            return
        for m in members:  # the first is the leader, which is sent to every block
            if m.block == block:
                differences = np.setxor1d(m.differences, sets[0], assume_unique=True)
                yield m.doc_id, None, None, m.copies, m.ngrams, differences.tobytes(), m.buckets, m.band, block, blocks

    return _by_cell(work, 3, lambda id_type: pa.schema([
        ("doc_id", id_type), ("links", pa.int64()), ("root", id_type), ("copies", pa.int64()), ("ngrams", pa.int64()),
        ("differences", pa.binary()), ("buckets", pa.list_(pa.int64())), ("band", pa.int32()), ("block", pa.int32()),
        ("blocks", pa.int32()),
    ]))


def _compare_differences(similarity: float):
    """Links within a block, or between two blocks, of a large bucket."""

    def work(cell: tuple, rows: list[tuple]) -> Iterator[tuple]:
        _, low, high = cell
        members = [Member(*row[:3], np.frombuffer(row[3], np.uint64), *row[4:]) for row in rows]
        return _links(members, similarity, across=low != high)

    return _by_cell(work, 3, lambda id_type: pa.schema([("doc_id", id_type), ("links", pa.int64()), ("root", id_type)]))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``docs`` has a unique, orderable ``doc_id`` and ``text``. ``n_links`` counts the other
    documents whose n-gram sets have at least this Jaccard similarity; a pair at exactly the
    threshold is found with probability ``recall``, and closer pairs more often. ``class_id``
    is the smallest ``doc_id`` that a chain of links leads to. A text without words has no
    n-grams and no links. ``keep_one_of_each_class`` shows how to make repeated ids unique.
    """
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(
        _signatures(*choose_bands(similarity, recall)), f"doc_id {id_type}, set_key binary, bands array<long>, ngrams long"
    ).checkpoint()
    sets = (
        signed.where("set_key is not null").groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
            F.max("bands").alias("bands"), F.max("ngrams").alias("ngrams"),
        )
        .checkpoint()
    )
    members = sets.select("doc_id", "ngrams", F.posexplode("bands").alias("band", "bucket"))
    kept = (
        members.groupBy("band", "bucket")
        .agg(
            F.count("*").alias("size"), F.sum("ngrams").alias("ngrams"),
            F.expr("bit_xor(xxhash64(doc_id))").alias("who"), F.min("doc_id").alias("low"),
        )
        .where("size > 1")
        .withColumn("blocks", F.ceil(F.greatest(F.col("size") / BLOCK_TEXTS, F.col("ngrams") / BLOCK_NGRAMS)).cast("int"))
        # Very similar documents share many buckets; of buckets with the same members one is enough.
        .groupBy("size", "who", "low").agg(F.min(F.struct("band", "bucket", "blocks")).alias("b")).select("b.*", "low")
    )
    place = F.struct("bucket", "blocks", (F.col("doc_id") == F.col("low")).alias("leads"))
    placed = (
        members.join(kept, ["band", "bucket"]).groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("band", place))).alias("places"))
    )
    texts = placed.join(sets.select("doc_id", "copies"), "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    return _classes(signed, sets, _verify(texts, similarity, choose_bands(similarity, recall)[0], id_type))


def _verify(texts: DataFrame, similarity: float, bands: int, id_type: str) -> DataFrame:
    """Per document and bucket, the links found and one document that it is linked with.

    Each text is sent once to each of its buckets. If a bucket has several blocks, only the
    n-grams in which its members differ from its leader go on to every pair of blocks.
    """
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.coalesce(F.col("places")[b]["bucket"], F.lit(0))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("place.blocks")).cast("int")
    compared = (
        texts.withColumn("buckets", buckets)
        .select("doc_id", "copies", "text", "buckets", F.explode("places").alias("band", "place"))
        .withColumn("own", own)
        .withColumn("block", F.explode(
            F.when(F.col("place.leads"), F.sequence(F.lit(0), F.col("place.blocks") - 1)).otherwise(F.array("own"))
        ))
        .select(
            F.col("place.bucket").alias("bucket"), "block", F.col("place.blocks").alias("blocks"), "doc_id", "copies",
            F.col("text").cast("binary").alias("text"), "buckets", "band", "own",
        )
        .repartition("bucket", "block").sortWithinPartitions("bucket", "block", "doc_id")
        .mapInArrow(
            _compare_texts(similarity),
            f"doc_id {id_type}, links long, root {id_type}, copies long, ngrams long, differences binary, "
            "buckets array<long>, band int, block int, blocks int",
        )
        .checkpoint()
    )
    across = (
        compared.where("differences is not null")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("buckets")[F.col("band")].alias("bucket"), F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"), "doc_id", "copies", "ngrams", "differences", "buckets", "band", "block",
        )
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "doc_id")
        .mapInArrow(_compare_differences(similarity), f"doc_id {id_type}, links long, root {id_type}")
    )
    return compared.where("links is not null").select("doc_id", "links", "root").unionByName(across).checkpoint()


def _classes(signed: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    components = connected_components(found.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        sets.select("set_key", "doc_id", "copies")
        .join(links, "doc_id", "left")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .where("copies > 1 or links is not null")
        .select(
            "set_key", F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.select("doc_id", "set_key").join(classes, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all its columns.

    It is the row with the smallest ``doc_id``; a null counts as the largest. Ids may be null
    or repeated: rows are told apart by id and text, and of rows that have both in common one
    is kept.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    first = (
        join_similar(docs.select(key.alias("doc_id"), "text")).where("doc_id = class_id")
        .groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("rows")).checkpoint()
    )
    keyed = docs.withColumn("_key", key)
    single = keyed.join(first.where("rows = 1"), "_key", "left_semi")
    repeated = keyed.join(first.where("rows > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)
