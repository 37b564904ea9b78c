"""What customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linegate.operators.baskets import frequent_pairs
from linegate.sources.tables import all_staged_lines, target


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers often order together, and how much more often than by chance."""
    columns = ["order_id", "product_name"]
    lines = target(spark, tables_dir).select(*columns).unionByName(all_staged_lines(spark, tables_dir).select(*columns))
    return frequent_pairs(lines, "order_id", "product_name").toDF(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both", "lift"
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT order_id, product_name FROM sales_target UNION SELECT order_id, product_name FROM order_lines
           UNION SELECT order_id, product_name FROM order_lines_2014),
n AS (SELECT count(DISTINCT order_id) AS n FROM l),
h AS (SELECT * FROM l WHERE order_id IS NOT NULL AND product_name IS NOT NULL),
c AS (SELECT product_name, count(*) AS orders FROM h GROUP BY product_name),
p AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_both
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_name < b.product_name GROUP BY ALL)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, orders_both,
       CAST(orders_both * n AS DOUBLE) / (a.orders * b.orders) AS lift
FROM p JOIN c a ON product_a = a.product_name JOIN c b ON product_b = b.product_name, n
WHERE orders_both >= 2 AND orders_both >= n / 5000
"""
