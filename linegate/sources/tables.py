"""Reading the pipeline's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGED_TABLE = "order_lines"
NEXT_YEAR_TABLE = "order_lines_2014"
TARGET_TABLE = "sales_target"
EXPORT_TABLE = "export_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged raw order lines, one export batch after another."""
    return read_table(spark, tables_dir, STAGED_TABLE)


def target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded target table."""
    return read_table(spark, tables_dir, TARGET_TABLE)


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export files as delivered: one row per file with its bytes."""
    return read_table(spark, tables_dir, EXPORT_TABLE)


def all_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged raw order lines, those of the following year included."""
    return staged_lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, NEXT_YEAR_TABLE))
