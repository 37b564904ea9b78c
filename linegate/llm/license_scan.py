"""License scans: find licence phrases and notices in documents by diagonal voting.

Every pair of consecutive words of a text is joined by its hash with the word pairs of all
templates. A hit at word ``i`` of the text and word ``j`` of the template votes for the
diagonal ``i - j``. A verbatim copy puts all its votes on one diagonal; an inserted or
deleted word moves the rest of the copy to a neighbouring one, so these are merged. The words
behind each vote are compared, and the share of a template's pairs that a span holds decides.
Everything here is a DataFrame operation, and only votes are shuffled, never texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Template:
    """Text that stands for a licence. A phrase must stand word for word, a notice nearly so."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
)
MOST_WORDS = 64  # of a template, so that its word pairs fit the bits of one number
MERGED_SHIFT = 3  # words that may be inserted or deleted between two parts of a notice
MIN_VOTES = 2  # on a diagonal of a notice; fewer are chance hits of common word pairs
MIN_SHARE = 0.6  # of a notice's word pairs that a span must hold

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """Each word with the next one; the last word has none."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def _template_pairs(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """One row per word pair of each template, with its place there and the pairs of the template."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        if not 2 <= len(words) <= MOST_WORDS:
            raise ValueError(f"a template has 2 to {MOST_WORDS} words: {template.text!r}")
        rows += [
            (number, template.label, template.phrase, len(words) - 1, place, *pair)
            for place, pair in enumerate(zip(words, words[1:], strict=False))
        ]
    schema = "template int, label string, phrase boolean, pairs int, place int, t_word string, t_next string"
    return docs.sparkSession.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("t_word", "t_next"))


def _votes(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Every hit of a template's word pair, and the first word of each document in any case.

    ``bit`` marks the place in the template; it is 0 where only the hashes agree.
    """
    texts = docs.select("doc_id", _words(F.col("text")).alias("words")).withColumn("row", F.monotonically_increasing_id())
    pairs = texts.select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(_pairs(F.col("words"))).alias("at", "pair"),
    ).select("row", "doc_id", "n_words", "at", "pair.word", "pair.next")
    same = (F.col("word") == F.col("t_word")) & (F.col("next") == F.col("t_next"))
    return (
        pairs.withColumn("hash", F.xxhash64("word", "next"))
        .join(F.broadcast(_template_pairs(docs, templates)), "hash", "left")
        .where("template is not null or coalesce(at, 0) = 0")
        .select(
            "row", "doc_id", "n_words", "template", "label", "phrase", "pairs", "at",
            (F.col("at") - F.col("place")).alias("diagonal"),
            F.when(same, F.expr("shiftleft(1L, place)")).otherwise(F.lit(0)).alias("bit"),
        )
    )


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """One row per document with the licences that it names or quotes.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``n_base`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (the first and last of these
    places, counted in words from 0, else null), ``base_labels`` (labels of the phrases),
    ``labels`` (those of the notices too), both sorted and comma-joined, and ``score``, the
    largest share of a template that the text holds. A null text counts as an empty one,
    without words or licences. Repeated rows and ids are scanned row by row; other columns are
    ignored. The votes of one document are merged in one task.
    """
    document = ["row", "doc_id", "n_words"]
    template = ["template", "label", "phrase", "pairs"]
    held = F.bit_count("bits")
    enough = F.when(F.col("phrase"), F.col("pairs")).otherwise(F.least(F.col("pairs"), F.lit(MIN_VOTES)))
    diagonals = (
        _votes(docs, templates).repartition("row")
        .groupBy(*document, *template, "diagonal")
        .agg(F.expr("bit_or(bit)").alias("bits"), F.min("at").alias("start"))
        .withColumn("voted", F.coalesce(held >= enough, F.lit(False)))
    )
    in_order = Window.partitionBy("row", "template", "voted").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MERGED_SHIFT)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*document, *template, "voted", "span")
        .agg(F.expr("bit_or(bits)").alias("bits"), F.min("start").cast("long").alias("start"))
        .withColumn("share", F.when(F.col("voted"), held / F.col("pairs")).otherwise(F.lit(0.0)))
    )
    found = F.when(F.col("phrase"), F.col("share") == 1).otherwise(F.col("share") >= MIN_SHARE)
    base = F.col("phrase") & found

    def listed(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        listed(base).alias("base_labels"), listed(found).alias("labels"), F.max("share").alias("score"),
    ).drop("row")
