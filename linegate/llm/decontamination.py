"""Benchmark decontamination: find test items that a document quotes, even with small edits.

A copy of an item with at most ``e`` edits leaves at least one of ``e + 1`` pieces of the item
intact. So each item is cut into that many pieces, one automaton finds exact hits of all
pieces in a document, and the text around a hit is verified with Myers' bit-parallel edit
distance. Case and the amount of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.session import fresh_dir

EDIT_SHARE = 0.08  # edits that a quote may have, per character of the item
SHORTEST_ITEM = 25  # characters, unless told otherwise; shorter items are common phrases that prove nothing
BLOCK_CHARS = 2_000_000  # item text that is sent to the executors at once


def normalize(text: str | None) -> str:
    """Lower case, with single spaces for all white space."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return int(EDIT_SHARE * len(item))


def cut(item: str, pieces: int) -> list[tuple[int, str]]:
    """The item in equal pieces, each with its offset."""
    bounds = [i * len(item) // pieces for i in range(pieces + 1)]
    return [(start, item[start:end]) for start, end in zip(bounds, bounds[1:], strict=False)]


def closest_distance(item: str, text: str) -> int:
    """Fewest edits between the item and any part of the text (Myers' bit vectors)."""
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    more, less, distance = full, 0, len(item)
    closest = distance
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | less
        horizontal = (((equal & more) + more) ^ more) | equal
        up = less | (full & ~(horizontal | more))
        down = more & horizontal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            closest = min(closest, distance)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (full & ~(vertical | up)), up & vertical
    return closest


class ItemFinder:
    """Finds quotes of a bounded list of items in one text after another."""

    def __init__(self, items: Sequence[str]):
        self.items = items
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for offset, piece in cut(item, edit_budget(item) + 1):
                pieces.setdefault(piece, []).append((number, offset))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The number of each quoted item with the fewest edits of its quotes."""
        found: dict[int, int] = {}
        tried = set()
        for end, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item = self.items[number]
                start = end + 1 - length - offset
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                budget = edit_budget(item)
                if start >= 0 and text.startswith(item, start):
                    distance = 0
                else:
                    distance = closest_distance(item, text[max(0, start - budget) : start + len(item) + budget])
                if distance <= min(budget, found.get(number, budget)):
                    found[number] = distance
        return found


def _item_blocks(items: DataFrame, shortest: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        text = normalize(text)
        if len(text) >= max(1, shortest):
            block.append((item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(docs: DataFrame, block: list[tuple[object, str]], id_type: str) -> DataFrame:
    """``docs`` without ``text``, one row per quoted item of the block."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf(f"array<struct<item_id: {id_type}, distance: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder([text for _, text in shared.value])
        for texts in batches:
            yield pd.Series([
                [{"item_id": shared.value[n][0], "distance": d} for n, d in sorted(finder.find(normalize(t)).items())]
                for t in texts
            ], dtype=object)

    return docs.withColumn("quote", F.explode(search("text"))).select(*(c for c in docs.columns if c != "text"), "quote.*")


def find_quotes(docs: DataFrame, items: DataFrame, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """One row per document and quoted item: ``doc_id``, ``item_id`` and ``distance``.

    ``items`` has ``item_id`` and ``text`` and may be of any size: its texts are matched in
    blocks of ``BLOCK_CHARS``, each against the whole ``text`` of every document, and the
    quotes of a block are written before the next one is sent out. Null and empty texts quote
    nothing. Null and empty items are not looked for, nor are those with fewer than
    ``shortest`` characters; 0 looks for all. Items and rows that repeat are reported each.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "quotes")
    docs, id_type = docs.select("doc_id", "text"), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {id_type}, distance int"
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in _item_blocks(items, shortest):
        _search(docs, block, id_type).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def drop_leaks(docs: DataFrame, items: DataFrame, shortest: int = SHORTEST_ITEM) -> DataFrame:
    """The documents that quote no item (see :func:`find_quotes`), with all their columns.

    Rows are told apart by a digest of their text, so ids may be null or repeated.
    """
    digest = F.md5("text")
    leaks = find_quotes(docs.select(digest.alias("doc_id"), "text"), items, shortest).select("doc_id").distinct()
    return docs.join(leaks, digest == leaks["doc_id"], "left_anti")
