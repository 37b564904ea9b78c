"""Approximate distinct orders and heavy orders, for when exact answers cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linegate.operators import sketches
from linegate.sources.tables import staged_lines, target


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders across staged lines and the target together (within 5%), one pass."""
    ids = staged_lines(spark, tables_dir).select("order_id").unionByName(target(spark, tables_dir).select("order_id"))
    return ids.agg(sketches.approx_distinct("order_id").alias("distinct_orders_estimate"))


def approx_distinct_orders_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per staged batch (within 5%)."""
    s = staged_lines(spark, tables_dir)
    return s.groupBy("batch_id").agg(sketches.approx_distinct("order_id").alias("distinct_orders_estimate"))


def approx_top_multi_line_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the most target lines, estimated within 0.05% of the row count."""
    return sketches.approx_top_keys(target(spark, tables_dir), "order_id", 10, capacity=2000)
