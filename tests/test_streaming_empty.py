"""Streams whose epochs have nothing to report."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from linegate.schema import TARGET_SCHEMA
from linegate.streaming import jobs


def _folders(*names):
    work = tempfile.mkdtemp(prefix="stream-empty-")
    return [os.path.join(work, n) for n in names]


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).parquet(path)


def test_top_orders_after_an_epoch_of_single_line_orders(spark):
    src, top, state = _folders("src", "top", "checkpoint")
    schema = "order_id long, row_id long"
    for rows, want in (([(1, 1), (2, 2)], []), ([(1, 3)], [(1, 2)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        jobs.stream_top_orders(_stream(spark, src, schema), top, state)
        assert [tuple(r) for r in jobs.read_top_orders(spark, top).collect()] == want


def test_no_late_rows(spark):
    src, out, state, checkpoint = _folders("src", "late", "marks", "checkpoint")
    schema = "batch_id long, row_id long, received_at timestamp"
    spark.createDataFrame([(1, 10), (1, 11)], "batch_id long, row_id long").withColumn(
        "received_at", F.lit("2013-01-01").cast("timestamp")
    ).write.parquet(src)
    jobs.stream_late_rows(_stream(spark, src, schema), 5, out, state, checkpoint)
    assert jobs.read_late_rows(spark, out).isEmpty()


def test_only_rejected_files(spark):
    src, landing, processed, checkpoint = _folders("src", "landing", "processed", "checkpoint")
    schema = "file_id long, file_name string, received_at timestamp, content binary"
    # An invented file without the order-line header.
    spark.createDataFrame([(1, "a.csv", b"x,y\n1,2\n")], "file_id long, file_name string, content binary").withColumn(
        "received_at", F.lit("2013-01-01").cast("timestamp")
    ).select("file_id", "file_name", "received_at", "content").write.parquet(src)
    jobs.stream_transform_export_files(_stream(spark, src, schema), landing, processed, checkpoint)
    lines = jobs.read_transformed(spark, processed)
    assert lines.isEmpty() and lines.columns == [*TARGET_SCHEMA.names, "file_id"]
