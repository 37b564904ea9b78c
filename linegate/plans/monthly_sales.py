"""A monthly sales summary that is kept in step with the target table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.sources.target_table import TargetTable, list_dirs

MONTHLY_COLUMNS = ["month", "region", "product_category", "n_orders", "n_lines", "quantity", "sales", "profit"]
MONTHLY_SCHEMA = (
    "month date, region string, product_category string, n_orders long, n_lines long, quantity long, "
    "sales decimal(38,10), profit decimal(38,10)"
)


def _month() -> Column:
    return F.trunc("order_date", "month")


def summarise_months(lines: DataFrame) -> DataFrame:
    """Orders, lines, quantity, sales and profit per month, region and product category."""
    return lines.groupBy(_month().alias("month"), "region", "product_category").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("order_quantity").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    )


def read_monthly_sales(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The summary; empty before the first refresh."""
    if not list_dirs(spark, summary_dir):
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(summary_dir).select(*MONTHLY_COLUMNS)


def stale_months(target: TargetTable, summary_dir: str) -> list[dt.date | None]:
    """The months whose number of lines differs between target and summary.

    The target only grows, so this finds every month that a load touched since the last
    refresh, also if that refresh was interrupted. One date per month reaches the driver."""
    held = read_monthly_sales(target.spark, summary_dir).groupBy("month").agg(F.sum("n_lines").alias("held"))
    now = target.read().groupBy(_month().alias("month")).agg(F.count(F.lit(1)).alias("now"))
    same = now["month"].eqNullSafe(held["month"]) & (F.col("now") == F.col("held"))
    return [r["month"] for r in now.join(held, on=same, how="left_anti").collect()]


def refresh_monthly_sales(target: TargetTable, summary_dir: str, above: int | None = None) -> list[dt.date | None]:
    """Bring the summary in ``summary_dir`` up to date and return the months rewritten.

    There is one folder per month, and only those of stale months are replaced. After a load,
    ``above`` is the mark before it: then only the rows above it are read to find the months,
    and not the whole target."""
    if above is None:
        months = stale_months(target, summary_dir)
    else:
        added = target.read().where(F.col(target.key) > above)
        months = [r["month"] for r in added.select(_month().alias("month")).distinct().collect()]
    if months:
        dated = [m for m in months if m]
        touched = _month().isin(dated)
        if dated:  # bounds on the plain column reach the Parquet scan
            touched &= F.col("order_date").between(min(dated), max(dated) + dt.timedelta(days=31))
        if None in months:
            touched |= F.col("order_date").isNull()
        (
            summarise_months(target.read().where(touched)).repartition("month")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(summary_dir)
        )
    return months
