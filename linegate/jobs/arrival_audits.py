"""Audits of staged batches against everything that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linegate.jobs.sql_snippets import conformed_lines_sql
from linegate.operators.asof import last_value_before
from linegate.operators.conform import conform_to_schema
from linegate.operators.distributions import distribution_gaps
from linegate.operators.key_sets import new_keys_by_unit
from linegate.sources.tables import all_staged_lines, target

DRIFT_COLUMNS = ["order_quantity", "sales", "discount", "profit", "unit_price", "shipping_cost"]


def new_keys_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch, its row_ids, those never seen before, and those among them that lie
    below an earlier one, which a mark-based load can lose."""
    staged = all_staged_lines(spark, tables_dir).select("row_id", "batch_id", "received_at")
    return new_keys_by_unit(staged, target(spark, tables_dir).select("row_id"), "row_id", "batch_id", "received_at")


NEW_KEYS_BY_BATCH_SQL = """
WITH s AS (SELECT row_id, batch_id, received_at FROM order_lines
           UNION ALL SELECT row_id, batch_id, received_at FROM order_lines_2014),
b AS (SELECT batch_id, min(received_at) AS received_at, max(row_id) AS top FROM s GROUP BY batch_id),
p AS (SELECT *, row_number() OVER (ORDER BY received_at, batch_id) AS place,
             greatest(max(top) OVER (ORDER BY received_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      (SELECT max(row_id) FROM sales_target), 0) AS mark FROM b),
k AS (SELECT DISTINCT p.batch_id, p.place, p.mark, s.row_id FROM s JOIN p USING (batch_id) WHERE s.row_id > 0),
f AS (SELECT *, place = min(place) OVER (PARTITION BY row_id)
                AND row_id NOT IN (SELECT row_id FROM sales_target) AS is_new FROM k)
SELECT p.batch_id, p.received_at, count(f.row_id) AS n_keys, count(*) FILTER (WHERE f.is_new) AS new_keys,
       count(*) FILTER (WHERE f.is_new AND f.row_id < p.mark) AS new_below
FROM p LEFT JOIN f USING (batch_id) GROUP BY ALL
"""


def price_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged line's unit price next to the last earlier price of its product, over the
    target and all staged lines, to spot price changes and mistakes."""
    columns = ["row_id", "product_name", "order_date", "unit_price"]
    staged = conform_to_schema(all_staged_lines(spark, tables_dir), keep=["batch_id"]).select("batch_id", *columns)
    known = target(spark, tables_dir).select(*columns).unionByName(staged.select(*columns))
    return last_value_before(staged, known, "product_name", "order_date", "unit_price", "row_id").withColumnRenamed(
        "last_value", "last_price"
    )


PRICE_AT_ORDER_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT batch_id, row_id, product_name, order_date, unit_price
  FROM ({conformed_lines_sql()} UNION ALL {conformed_lines_sql('order_lines_2014')})),
a AS (SELECT row_id, product_name, order_date, unit_price FROM s
      UNION ALL SELECT row_id, product_name, order_date, unit_price FROM sales_target),
q AS (SELECT product_name, order_date, unit_price FROM a
      WHERE product_name IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_name, order_date
                                 ORDER BY row_id DESC NULLS LAST, unit_price DESC) = 1)
SELECT s.batch_id, s.row_id, s.product_name, s.order_date, s.unit_price,
       q.order_date AS last_date, q.unit_price AS last_price
FROM s ASOF LEFT JOIN q ON s.product_name = q.product_name AND s.order_date > q.order_date
"""


def batch_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the numbers of each staged batch are distributed differently from the target's,
    to catch wrong units or shifts that pass the quality rules. ``gap`` is exact to 0.005."""
    staged = conform_to_schema(all_staged_lines(spark, tables_dir), keep=["batch_id"])
    return distribution_gaps(staged, target(spark, tables_dir), "batch_id", DRIFT_COLUMNS)
