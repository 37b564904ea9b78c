"""Audits of what arrives and what the mark-based load leaves out: how late batches
come, and how much the corrections it ignores would change order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions.dates import parse_mdy_date
from linegate.functions.numbers import to_target_decimal
from linegate.jobs.sql_snippets import parse_date_sql, to_decimal_sql
from linegate.operators.audit import collect_mark
from linegate.operators.keys import within_keys_of
from linegate.sources.tables import staged_lines, target


def _utc_date(ts: str):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def batch_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: arrival time, its earliest and latest parseable order dates, and
    the days from the latest order date to the arrival date in UTC (one aggregation)."""
    s = staged_lines(spark, tables_dir)
    od = parse_mdy_date("order_date")
    per_batch = s.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min(od).alias("first_order_date"),
        F.max(od).alias("last_order_date"),
    )
    return per_batch.select(
        "batch_id",
        "received_at",
        "lines",
        "first_order_date",
        "last_order_date",
        F.datediff(_utc_date("received_at"), F.col("last_order_date")).cast("long").alias("lag_days"),
    )


BATCH_ARRIVAL_LAG_SQL = f"""
SELECT batch_id, received_at, lines, first_order_date, last_order_date,
       CAST(date_diff('day', last_order_date, CAST(received_at AS DATE)) AS BIGINT) AS lag_days
FROM (SELECT batch_id, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS lines,
             min({parse_date_sql('order_date')}) AS first_order_date,
             max({parse_date_sql('order_date')}) AS last_order_date
      FROM order_lines GROUP BY batch_id)
"""


def order_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: target lines re-sent with a different sales or profit value, and how
    the order's sales and profit totals would move if the latest re-sent values (by
    arrival, then batch) replaced the loaded ones.

    Staged lines are reduced to their latest version per row_id before the join with the
    target's keys and values (read only within the staged key range), and the target is
    aggregated per order before the final join."""
    t = target(spark, tables_dir).select("row_id", "order_id", "sales", "profit")
    s = staged_lines(spark, tables_dir).where(F.col("row_id") <= F.lit(collect_mark(t)))
    latest = s.groupBy("row_id").agg(
        F.max(
            F.struct(
                "received_at", "batch_id",
                to_target_decimal("sales").alias("sales"), to_target_decimal("profit").alias("profit"),
            )
        ).alias("v")
    )
    joined = within_keys_of(t, s).join(latest, on="row_id", how="inner")
    d_sales = F.coalesce(F.col("v.sales"), F.lit(0)) - F.coalesce(F.col("sales"), F.lit(0))
    d_profit = F.coalesce(F.col("v.profit"), F.lit(0)) - F.coalesce(F.col("profit"), F.lit(0))
    changed = ~F.col("v.sales").eqNullSafe(F.col("sales")) | ~F.col("v.profit").eqNullSafe(F.col("profit"))
    drift = (
        joined.where(changed & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("changed_lines"),
            F.sum(d_sales).alias("sales_drift"),
            F.sum(d_profit).alias("profit_drift"),
        )
    )
    totals = t.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("sales").alias("target_sales"), F.sum("profit").alias("target_profit")
    )
    return drift.join(totals, on="order_id", how="inner").select(
        "order_id", "changed_lines", "target_sales", "sales_drift", "target_profit", "profit_drift"
    )


ORDER_TOTALS_DRIFT_SQL = f"""
WITH v AS (
  SELECT row_id, received_at, batch_id, {to_decimal_sql('sales')} AS s_sales, {to_decimal_sql('profit')} AS s_profit
  FROM order_lines WHERE row_id IS NOT NULL),
latest AS (
  SELECT row_id, s_sales, s_profit FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, batch_id DESC,
                                 s_sales DESC NULLS LAST, s_profit DESC NULLS LAST) AS rn FROM v)
  WHERE rn = 1),
drift AS (
  SELECT t.order_id, CAST(count(*) AS BIGINT) AS changed_lines,
         sum(coalesce(l.s_sales, 0) - coalesce(t.sales, 0)) AS sales_drift,
         sum(coalesce(l.s_profit, 0) - coalesce(t.profit, 0)) AS profit_drift
  FROM sales_target t JOIN latest l ON t.row_id = l.row_id
  WHERE t.order_id IS NOT NULL AND (l.s_sales IS DISTINCT FROM t.sales OR l.s_profit IS DISTINCT FROM t.profit)
  GROUP BY t.order_id),
totals AS (
  SELECT order_id, sum(sales) AS target_sales, sum(profit) AS target_profit
  FROM sales_target WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT d.order_id, d.changed_lines, t.target_sales, d.sales_drift, t.target_profit, d.profit_drift
FROM drift d JOIN totals t ON d.order_id = t.order_id
"""
