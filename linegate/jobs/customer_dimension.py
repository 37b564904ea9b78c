"""The customer dimension: where each customer belonged, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linegate.functions.dates import parse_mdy_date
from linegate.operators.dimensions import attribute_history
from linegate.session import checkpoint_root, fresh_dir
from linegate.sources.tables import all_staged_lines, target

ATTRIBUTES = ["customer_segment", "province"]


def write_customer_history(loaded: DataFrame, staged: DataFrame, table: str) -> DataFrame:
    """Write the dimension of the customers in loaded and staged lines as a new Parquet table at
    this path, and return it.

    Staged lines count whether or not their batch passes the quality gate, but only with an
    order date that can be read."""
    spark = loaded.sparkSession
    checkpoint_root(spark)
    columns = ["customer_name", *ATTRIBUTES, "row_id"]
    lines = loaded.select("order_date", *columns).unionByName(
        staged.select(parse_mdy_date("order_date").alias("order_date"), *columns)
    )
    attribute_history(lines, "customer_name", ATTRIBUTES, "order_date", "row_id").write.parquet(table)
    return spark.read.parquet(table)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's segment and province with the dates between which they held, from the
    target and all staged lines. The dimension is written under a new folder."""
    return write_customer_history(
        target(spark, tables_dir), all_staged_lines(spark, tables_dir), fresh_dir(spark, "customer-history")
    )
