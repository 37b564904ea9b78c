"""Token counts of the documents in flat token files that have no index.

A flat file holds the token ids of one document after another, each document followed by a
separator id. Blocks of every file are searched for separators in parallel. A document that
crosses block bounds is stitched together by a prefix scan over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linegate.session import checkpoint_root

BLOCK_TOKENS = 8_000_000


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def _find_separators(separator: int, token_type: str):
    width = np.dtype(token_type).itemsize

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, tokens in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(tokens * width, start * width), token_type)
                ends = np.flatnonzero(ids == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path]), pa.array([start], pa.int64()), pa.array([tokens], pa.int64()),
                        pa.array([ends], pa.list_(pa.int64())),
                    ],
                    names=["path", "start", "tokens", "ends"],
                )

    return find


def count_document_tokens(
    spark: SparkSession, folder: str, separator: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: ``path``, ``doc_no`` (from 0 in each file), ``start`` and ``n_tokens``.

    ``folder`` holds the files and nothing else; ``token_type`` is the numpy type of an id. The
    separator doesn't count. Two separators in a row enclose an empty document. Tokens after
    the last separator of a file form a last document; an empty file has none. A file whose
    size is no whole number of ids is an error.
    """
    checkpoint_root(spark)
    width = np.dtype(token_type).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    whole = F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("the file ends within a token: "), "path"))
    ).cast("long")
    blocks = (
        files.select("path", whole.alias("total"))
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long"))))
        .select("path", "start", F.least(F.lit(block_tokens), F.col("total") - F.col("start")).alias("tokens"))
        .repartition("path", "start")
        .mapInArrow(_find_separators(separator, token_type), "path string, start long, tokens long, ends array<long>")
        .checkpoint()
    )
    above = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last_first = Window.partitionBy("path").orderBy(F.desc("start"))
    scanned = (
        blocks.select("path", "start", "tokens", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
        .withColumns({
            "doc_no": F.coalesce(F.sum("n").over(above), F.lit(0)),
            "opened": F.coalesce(F.max("last").over(above) + 1, F.lit(0)),
            "is_last": F.row_number().over(last_first) == 1,
        })
    )
    ended = (
        blocks.select("path", "start", "ends").join(scanned.select("path", "start", "doc_no", "opened"), ["path", "start"])
        .select("path", "doc_no", "opened", "ends", F.posexplode("ends").alias("i", "end"))
        .select(
            "path", (F.col("doc_no") + F.col("i")).alias("doc_no"),
            F.when(F.col("i") == 0, F.col("opened")).otherwise(F.get("ends", F.col("i") - 1) + 1).alias("start"), "end",
        )
    )
    unfinished = scanned.where("is_last").select(
        "path", (F.col("doc_no") + F.col("n")).alias("doc_no"),
        F.coalesce(F.col("last") + 1, "opened").alias("start"), (F.col("start") + F.col("tokens")).alias("end"),
    ).where("end > start")
    return ended.union(unfinished).select("path", "doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
