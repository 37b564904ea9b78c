"""Erasing one customer's name on request from the raw files, the staged lines and the target."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions.erasure import ERASED, erase_name
from linegate.functions.names import matching_key, matching_text, trimmed
from linegate.session import fresh_dir
from linegate.sources.tables import EXPORT_TABLE, NEXT_YEAR_TABLE, STAGED_TABLE, TARGET_TABLE, read_table, table_path

FILE_TABLES = [EXPORT_TABLE, "batch_files"]
LINE_TABLES = [TARGET_TABLE, STAGED_TABLE, NEXT_YEAR_TABLE]


def most_frequent_name(lines: DataFrame, column: str = "customer_name") -> str | None:
    """The name on the most lines, in its smallest stored spelling; null if there is none.

    Lines are counted per spelling first, so only distinct spellings are normalised."""
    spellings = lines.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("key", matching_key(column))
    names = spellings.where("key is not null").groupBy("key").agg(F.sum("n").alias("n"), F.min(column).alias("name"))
    first = names.orderBy(F.desc("n"), "name").first()
    return first["name"] if first else None


def erase_from_lines(tables: list[DataFrame], name: str | None, column: str = "customer_name") -> list[DataFrame]:
    """The tables with ``ERASED`` for the name, in whatever case, Unicode form or outer blanks.

    The driver takes the name's spellings without outer blanks, which differ only in case and
    Unicode form. With them each table is rewritten in one pass without a shuffle."""
    texts = reduce(DataFrame.union, [t.select(trimmed(column).alias("text")) for t in tables]).distinct()
    spellings = [r["text"] for r in texts.where(matching_key("text") == F.lit(matching_text(name))).collect()]
    is_named = trimmed(column).isin(spellings)
    return [t.withColumn(column, F.when(is_named, F.lit(ERASED)).otherwise(F.col(column))) for t in tables]


def erase_customer(
    spark: SparkSession, tables_dir: str, name: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write all tables that can hold a customer's name anew, without that name; the given tables stay.

    Without a name, the customer with the most lines in the target is erased; without a folder,
    a new one is taken. Returns one row per raw file: ``source`` (its table), ``file_id``,
    ``content`` and ``erased``, the number of fields erased. The written file tables have that
    last column too. Fields that only contain the name stay. The name itself is written nowhere."""
    name = name or most_frequent_name(read_table(spark, tables_dir, TARGET_TABLE))
    folder = folder or fresh_dir(spark, "erased")
    lines = [read_table(spark, tables_dir, table) for table in LINE_TABLES]
    for table, rows in zip(LINE_TABLES, erase_from_lines(lines, name)):
        rows.write.parquet(table_path(folder, table))
    for table in FILE_TABLES:
        files = read_table(spark, tables_dir, table)
        done = files.withColumn("_done", erase_name("content", matching_text(name)))
        done.select(
            *[F.col("_done.content").alias(c) if c == "content" else c for c in files.columns], "_done.erased"
        ).write.parquet(table_path(folder, table))
    return reduce(DataFrame.union, [
        read_table(spark, folder, table).select(F.lit(table).alias("source"), "file_id", "content", "erased")
        for table in FILE_TABLES
    ])
