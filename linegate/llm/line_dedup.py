"""Line deduplication: delete later copies of passages that span whole lines.

The documents are sequences of line ids. Prefix doubling sorts all suffixes of these
sequences by their first 1, 2, 4, ... lines. Two suffixes belong to one interval of common
prefixes of a given length if they agree in the ranks of the first and of the last 2**k lines
of that prefix. All but the first passage of such an interval are later copies, unless they
overlap it. Everything here is a DataFrame operation; a line is shuffled only if it occurs more
than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linegate.session import checkpoint_root

MIN_WORDS = 50  # shorter passages, such as licence lines or greetings, may repeat


def _line_sequences(docs: DataFrame) -> DataFrame:
    """Per document, its non-blank lines as ``pos``, ``id`` and ``words``, and a key for copies."""
    lines = F.transform(
        F.split("text", "\n", -1),
        lambda line, pos: F.struct(
            pos.alias("pos"), F.shiftrightunsigned(F.xxhash64(line), 1).alias("id"),
            F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        ),
    )
    return (
        docs.where("text is not null").select("doc_id", F.filter(lines, lambda line: line["words"] > 0).alias("lines"))
        .withColumn("copy_key", F.struct(F.xxhash64("lines"), F.hash("lines"), F.size("lines")))
        .withColumn("words", F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"]))
    )


def _repeated_stretches(sequences: DataFrame, min_words: int) -> DataFrame:
    """Stretches of consecutive lines that all occur more than once, if they are long enough.

    Each line comes with its stretch and with the words of the stretch before and after it.
    """
    lines = sequences.select("doc_id", F.posexplode("lines").alias("i", "line")).select("doc_id", "i", "line.*")
    repeated = lines.groupBy("id").count().where("count > 1").select("id")
    in_order = Window.partitionBy("doc_id").orderBy("i")
    stretch = Window.partitionBy("doc_id", "stretch")
    return (
        lines.join(repeated, "id")
        .withColumn("stretch", F.col("i") - F.row_number().over(in_order))
        .withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
        .withColumn("upto", F.sum("words").over(stretch.orderBy("i")))
        .select("doc_id", "stretch", "i", "pos", (F.col("upto") - F.col("words")).alias("before"), "upto", F.array("id").alias("ranks"))
    )


def _double(suffixes: DataFrame, level: int) -> DataFrame:
    """Append to ``ranks`` the rank of each suffix by its first ``2 ** (level + 1)`` lines."""
    in_order = Window.partitionBy("doc_id", "stretch").orderBy("i")
    halves = suffixes.withColumn("first", F.col("ranks")[level]).withColumn(
        "second", F.coalesce(F.lead("first", 2**level).over(in_order), F.lit(-1))
    )
    ranked = (
        halves.select("first", "second").distinct()
        .repartitionByRange("first", "second").sortWithinPartitions("first", "second")
        .withColumn("rank", F.monotonically_increasing_id())
    )
    return halves.join(ranked, ["first", "second"]).select(
        *(c for c in suffixes.columns if c != "ranks"), F.array_append("ranks", F.col("rank")).alias("ranks")
    )


def _passages(suffixes: DataFrame, min_words: int) -> DataFrame:
    """The shortest passages of ``min_words`` that start, and that end, at each line.

    Every longer repeated passage is a union of these. ``size`` is a passage's number of
    lines and ``lines`` holds the ranks of each of them.
    """
    stretch = Window.partitionBy("doc_id", "stretch")
    found = None
    for frame in (
        stretch.orderBy("before").rangeBetween(0, min_words - 1),
        stretch.orderBy("upto").rangeBetween(1 - min_words, 0),
    ):
        passages = suffixes.select(
            "doc_id", F.min("pos").over(frame).alias("start"), F.max("pos").over(frame).alias("end"),
            (F.max("upto").over(frame) - F.min("before").over(frame)).alias("words"),
            F.collect_list("ranks").over(frame).alias("lines"),
        ).where(F.col("words") >= min_words)
        found = passages if found is None else found.union(passages)
    return found.withColumn("size", F.size("lines"))


def _interval(levels: int) -> list[Column]:
    """What names the interval of a passage: its size and the ranks of its first and last part."""
    level = F.lit(0)
    for k in range(1, levels):
        level = F.when(F.col("size") >= 2**k, k).otherwise(level)
    part = F.shiftleft(F.lit(1), 0) if levels == 1 else F.pow(F.lit(2), level).cast("int")
    return [
        F.col("size"), F.col("lines")[0][level].alias("head"),
        F.col("lines")[F.col("size") - part][level].alias("tail"),
    ]


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines that are copies of earlier lines.

    Returns ``doc_id``, ``start`` and ``end``, line numbers from 0 with both ends included. A
    run holds at least ``min_words`` words, and each of its lines lies in a passage of that
    size which also stands earlier, in a document with a lower ``doc_id`` or further up in
    the same one. Blank lines don't interrupt a passage. The first copy lies outside all runs:
    a copy that overlaps it, or whose first copy would lose lines to another run, is no run.
    Only a document that equals an earlier one as a whole always is.
    """
    checkpoint_root(docs.sparkSession)
    sequences = _line_sequences(docs).checkpoint()
    originals = sequences.groupBy("copy_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    copies = (
        sequences.where(F.col("words") >= min_words)
        .join(originals.where("copies > 1").withColumnRenamed("doc_id", "original"), "copy_key")
        .where("doc_id <> original")
        .select("doc_id", F.col("lines")[0]["pos"].alias("start"), F.element_at("lines", -1)["pos"].alias("end"))
    )
    suffixes = _repeated_stretches(
        sequences.where(F.col("words") >= min_words).join(originals.select("doc_id"), "doc_id", "left_semi"), min_words
    ).checkpoint()
    longest = _passages(suffixes, min_words).agg(F.max("size")).first()[0]
    if longest is None:
        return copies
    levels = int(longest).bit_length()  # at most 6 for 50 words, as each line has a word
    for level in range(levels - 1):
        suffixes = _double(suffixes, level).checkpoint()
    passages = _passages(suffixes, min_words).select("doc_id", "start", "end", *_interval(levels)).checkpoint()
    interval = ["size", "head", "tail"]
    firsts = passages.groupBy(*interval).agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    later = (
        passages.join(firsts, interval).where("doc_id <> first.doc_id or start > first.end")
        .select("doc_id", "start", "end", "first").checkpoint()
    )
    harmed = _harmed_firsts(later)
    return _merge(later.join(harmed, "first", "left_anti").select("doc_id", "start", "end")).union(copies)


def _harmed_firsts(later: DataFrame) -> DataFrame:
    """The first copies, as ``first``, that would lose a line if all later copies were deleted."""
    runs = _merge(later.select("doc_id", "start", "end")).select(
        "doc_id", F.col("start").alias("at"), F.col("end").alias("upto"), F.lit(None).cast(later.schema["first"].dataType).alias("first")
    )
    firsts = later.select("first").distinct().select(
        F.col("first.doc_id").alias("doc_id"), F.col("first.end").alias("at"), F.lit(None).cast("int").alias("upto"), "first"
    )
    # Runs don't overlap, so only the last one that starts before a first copy ends can reach into it.
    before = Window.partitionBy("doc_id").orderBy("at", F.col("first").isNotNull())
    reach = F.max("upto").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return runs.union(firsts).withColumn("reach", reach).where("reach >= first.start").select("first")


def _merge(passages: DataFrame) -> DataFrame:
    """Unite passages of a document that overlap or touch."""
    above = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        passages.withColumn("gap", F.coalesce(F.col("start") > F.max("end").over(above) + 1, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("gap").over(upto))
        .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated passages.

    ``docs`` has a unique, orderable ``doc_id`` and ``text``. Its columns stay, with the rest
    of each text in ``text``, and ``dropped_lines`` is added (or replaced). The first copy of
    every passage stays, as do null texts, unique lines and repeats of fewer than
    ``min_words`` words. A full copy of an earlier document keeps its row with an empty text.
    """
    runs = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("_runs")
    )
    lines = F.split("text", "\n", -1)
    kept = F.filter(
        lines, lambda line, pos: ~F.exists("_runs", lambda run: (run["start"] <= pos) & (pos <= run["end"]))
    )
    dropped = F.aggregate("_runs", F.lit(0), lambda n, run: n + run["end"] - run["start"] + 1)
    return (
        docs.drop("dropped_lines").join(runs, F.col("doc_id") == F.col("_id"), "left")
        .withColumns({
            "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            "dropped_lines": F.coalesce(dropped, F.lit(0)),
        })
        .drop("_id", "_runs")
    )
