"""State of the running counts: its size follows the cluster, and the session keeps its settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linegate.streaming import jobs as S

SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, "37")
    yield spark
    spark.conf.set(SETTING, before)


def _lines(spark, folder):
    """Made-up lines: order n has n lines, each sent twice."""
    lines = spark.range(1, 6).select(F.col("id").alias("order_id"), F.explode(F.sequence(F.lit(1), "id")).alias("n"))
    lines = lines.select("order_id", (F.col("order_id") * 100 + F.col("n")).alias("row_id"))
    lines.unionByName(lines).write.parquet(folder)
    return spark.readStream.schema(lines.schema).parquet(folder)


def test_distinct_orders_keep_one_state_partition_per_core(many_partitions, tmp_path):
    spark = many_partitions
    query = S.stream_distinct_orders(_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    states = query.lastProgress["stateOperators"]
    assert [s["numShufflePartitions"] for s in states] == [spark.sparkContext.defaultParallelism]
    assert spark.conf.get(SETTING) == "37"
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_top_orders_keep_one_state_partition_per_core(many_partitions, tmp_path):
    spark = many_partitions
    query = S.stream_top_orders(_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/top", f"{tmp_path}/ckpt", 2)
    states = query.lastProgress["stateOperators"]
    assert {s["numShufflePartitions"] for s in states} == {spark.sparkContext.defaultParallelism}
    assert spark.conf.get(SETTING) == "37"
    assert [tuple(r) for r in S.read_top_orders(spark, f"{tmp_path}/top").collect()] == [(5, 5), (4, 4)]
