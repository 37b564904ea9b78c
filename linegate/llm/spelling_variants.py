"""Spelling variant grouping: words that differ by one letter, found by permuterm rotations.

A word with an end mark is written in all its rotations. If the edited character of a pair is
rotated to the end, the rest is a common prefix: two words that differ in one character agree
in all but the last character of one rotation, and a word with one character more agrees
there with a whole rotation of the other. So the sorted rotations are grouped by that prefix.
A group has at most one member per character of the alphabet and one whole rotation, so no
group grows with the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.session import checkpoint_root

SHORTEST_WORD = 7
LEAST_COUNT = 2
FORM_FACTOR = 10  # a word's form occurs at least so many times as often
TYPO_RATE = 31  # one in so many words of a document loses a character
WORDS_HELD = 500_000  # distinct words that a task counts before it passes them on

_RUN = re.compile(rb"[a-z\xc0-\xff]{%d,}" % SHORTEST_WORD)  # in Latin-1


def text_words(doc_id: object, text: str, typo_rate: int = TYPO_RATE) -> Iterator[tuple[bytes, int]]:
    """The long words of a text in Latin-1, with A-Z in lower case, and how often each occurs.

    A checksum of document and word picks the words that lose a character in that document.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for run, count in Counter(_RUN.findall(text.encode("latin-1", "replace").lower())).items():
        chosen = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if typo_rate and chosen % typo_rate == 0:
            at = chosen % len(run)
            run = run[:at] + run[at + 1 :]
            if len(run) < SHORTEST_WORD:
                continue
        yield run, count


def count_words(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """``word`` and ``n`` for every word of 7 letters or more that occurs at least twice.

    ``docs`` has ``doc_id`` and ``text``. Letters are A-Z, a-z and U+00C0 to U+00FF. To
    measure how well variants are found, one in ``typo_rate`` words of each document loses a
    character; 0 leaves all as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                for word, n in text_words(doc_id.as_py(), text.as_py() or "", typo_rate):
                    counts[word] += n
                if len(counts) >= WORDS_HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return (
        docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    )


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix`` and what follows it, for each rotation of each word.

    A whole rotation follows its prefix by nothing. In the others one character follows;
    ``first`` tells that it isn't preceded by the same one, as deleting either of two equal
    neighbours gives the same word, which counts once.
    """
    marked = F.concat("word", F.lit("$"))
    length = F.char_length("word")

    def cut(at: Column) -> Column:
        char = F.substr("word", at, F.lit(1))
        return F.struct(
            F.concat(F.substr(marked, at + 1), F.substr(marked, F.lit(1), at - 1)).alias("prefix"),
            ((at == 1) | (char != F.substr("word", at - 1, F.lit(1)))).alias("first"),
            F.lit(False).alias("whole"),
        )

    def whole(at: Column) -> Column:
        return F.struct(
            F.concat(F.substr(marked, at), F.substr(marked, F.lit(1), at - 1)).alias("prefix"),
            F.lit(True).alias("first"), F.lit(True).alias("whole"),
        )

    rotations = F.concat(
        F.transform(F.sequence(F.lit(1), length), cut), F.transform(F.sequence(F.lit(1), length + 1), whole)
    )
    return words.select("word", "n", F.explode(rotations).alias("r")).select("word", "n", "r.*")


def _near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number and the most frequent of them, as ``best``."""
    # Members order by falling count, then by word, so the least one is the most frequent.
    member = F.struct((-F.col("n")).alias("order"), "word", "first", "whole")
    groups = _rotations(words).groupBy("prefix").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    one = F.col("one")

    def is_near(other: Column) -> Column:
        replaced = ~one["whole"] & ~other["whole"]
        inserted = (one["whole"] != other["whole"]) & one["first"] & other["first"]
        return (other["word"] != one["word"]) & (replaced | inserted)

    return (
        groups.select("members", F.explode("members").alias("one"))
        .select(one["word"].alias("word"), F.filter("members", is_near).alias("near")).where("size(near) > 0")
        .select("word", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    Each pass doubles the steps taken. Counts grow tenfold with each form, so chains are short.
    """
    reached = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left")
        if further.where("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with its frequent spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct words without ``$`` and their counts ``n``. ``n_near`` counts the
    words that differ by exactly one inserted, deleted or replaced character. ``form`` is the
    most frequent of these (ties go to the smallest word), if it occurs at least ten times as
    often, else null; ``form_n`` is its count. ``root`` follows the forms to the last one, and
    is the word itself without a form. Rows with a null word are dropped.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").where("word is not null").checkpoint()
    form_n = -F.col("best.order")
    taken = form_n >= FORM_FACTOR * F.col("n")
    judged = words.join(_near_words(words), "word", "left").select(
        "word", F.when(taken, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, form_n).alias("form_n"),
    ).checkpoint()
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
