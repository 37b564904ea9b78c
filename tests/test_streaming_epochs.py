"""What the streams over staged batches read and write per epoch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linegate.operators import keys, quality
from linegate.streaming import jobs as S


def _batches(spark, folder):
    """40 made-up batches of one line."""
    lines = spark.range(40).select(
        F.col("id").alias("batch_id"), F.lit("1/2/2013").alias("order_date"), F.lit("1/3/2013").alias("ship_date"),
        F.lit(0.1).alias("discount"), F.lit("x").alias("product_name"),
    )
    lines.coalesce(1).write.parquet(folder)
    return spark.readStream.schema(lines.schema).parquet(folder)


def test_the_gate_writes_a_folder_per_epoch_and_gets_its_columns_only(spark, tmp_path, monkeypatch):
    got, gate = [], quality.gate_report
    monkeypatch.setattr(quality, "gate_report", lambda df, *rest: got.append(df.columns) or gate(df, *rest))
    S.stream_quality_gate(_batches(spark, f"{tmp_path}/in"), f"{tmp_path}/report", f"{tmp_path}/ckpt")
    assert got == [["batch_id", "order_date", "ship_date", "discount"]]
    assert [d for d in os.listdir(f"{tmp_path}/report") if "=" in d] == ["epoch=0"]
    report = S.read_gate_report(spark, f"{tmp_path}/report")
    assert report.count() == 160 and report.where("batch_passed").count() == 160


def test_late_rows_get_their_columns_only(spark, tmp_path, monkeypatch):
    got, below = [], keys.rows_below_prior
    monkeypatch.setattr(keys, "rows_below_prior", lambda df, *rest: got.append(df.columns) or below(df, *rest))
    lines = spark.createDataFrame([(1, 5, "x"), (2, 3, "y")], "batch_id long, row_id long, product_name string")
    lines = lines.withColumn("received_at", F.timestamp_seconds(F.col("batch_id") * 86_400))
    lines.coalesce(1).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/in")
    S.stream_late_rows(stream, 0, f"{tmp_path}/late", f"{tmp_path}/marks", f"{tmp_path}/ckpt")
    assert got == [["batch_id", "row_id", "received_at"]]
    assert [tuple(r) for r in S.read_late_rows(spark, f"{tmp_path}/late").collect()] == [(2, 3, 5)]
