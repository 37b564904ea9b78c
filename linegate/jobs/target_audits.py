"""Audits of the target table: repeated orders, key uniqueness and range, profile, gaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linegate.operators import audit
from linegate.sources.tables import target
from linegate.sources.target_table import TargetTable

log = logging.getLogger(__name__)

TOP_K = 10


def order_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the target and its distinct orders: orders repeat across lines."""
    return audit.row_and_distinct_count(target(spark, tables_dir), "order_id", "distinct_orders")


ORDER_LINE_COUNTS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM sales_target
"""


def multi_line_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with more than one line, with its line count (null orders as one)."""
    return audit.duplicate_keys(target(spark, tables_dir), ["order_id"])


MULTI_LINE_ORDERS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS cnt
FROM sales_target GROUP BY order_id HAVING COUNT(*) > 1
"""


def top_multi_line_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten orders with the most lines; ties by order_id ascending, nulls last."""
    return audit.top_duplicate_keys(target(spark, tables_dir), ["order_id"], TOP_K)


TOP_MULTI_LINE_ORDERS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS cnt
FROM sales_target GROUP BY order_id HAVING COUNT(*) > 1
ORDER BY cnt DESC, order_id ASC NULLS LAST LIMIT 10
"""


def inspect_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of the most repeated order, by order date (nulls last) then row_id.

    The order to inspect comes from the top-k as a one-row DataFrame joined back
    (broadcast, bounded by ``limit(1)``), so no value travels through the driver."""
    t = target(spark, tables_dir)
    first = audit.top_duplicate_keys(t, ["order_id"], 1).select("order_id")
    return audit.inspect_order_by(audit.semi_join_key(t, "order_id", first), "order_date", "row_id")


INSPECT_ORDER_SQL = """
WITH top AS (
  SELECT order_id FROM sales_target GROUP BY order_id HAVING COUNT(*) > 1
  ORDER BY COUNT(*) DESC, order_id ASC NULLS LAST LIMIT 1)
SELECT * FROM sales_target WHERE order_id = (SELECT order_id FROM top)
ORDER BY order_date ASC NULLS LAST, row_id
"""


def row_id_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count next to the distinct row_id count: equal only for a unique, non-null key."""
    return audit.row_and_distinct_count(target(spark, tables_dir), "row_id", "distinct_rows")


ROW_ID_UNIQUENESS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT row_id) AS BIGINT) AS distinct_rows
FROM sales_target
"""


def row_id_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest row_id."""
    return audit.key_range(target(spark, tables_dir), "row_id")


ROW_ID_RANGE_SQL = """
SELECT MIN(row_id) AS min_row_id, MAX(row_id) AS max_row_id FROM sales_target
"""


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load mark: highest row_id, 0 for an empty target."""
    return audit.high_water_mark(target(spark, tables_dir), "row_id", 0)


HIGH_WATER_MARK_SQL = """
SELECT CAST(COALESCE(MAX(row_id), 0) AS BIGINT) AS mark FROM sales_target
"""


def target_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of each target column."""
    return audit.profile_columns(target(spark, tables_dir))


TARGET_COLUMN_PROFILE_SQL = """
SELECT column_name, data_type, null_count FROM (
  UNPIVOT (SELECT
    {counts}
  FROM sales_target) ON COLUMNS(*) INTO NAME column_name VALUE null_count
) u JOIN (VALUES {types}) t(column_name, data_type) USING (column_name)
"""


def lines_per_order_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have each number of lines."""
    return audit.group_size_histogram(target(spark, tables_dir), "order_id", "n_lines", "n_orders")


LINES_PER_ORDER_HISTOGRAM_SQL = """
SELECT n_lines, CAST(COUNT(*) AS BIGINT) AS n_orders
FROM (SELECT order_id, CAST(COUNT(*) AS BIGINT) AS n_lines FROM sales_target GROUP BY order_id)
GROUP BY n_lines
"""


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id values that are null or repeated; empty when row_id can be the primary key.

    To declare the key as well, or fail, use :func:`declare_primary_key`."""
    return audit.primary_key_violations(target(spark, tables_dir), "row_id")


def declare_primary_key(table: TargetTable) -> DataFrame:
    """Record a catalog table's key as its property ``primary_key`` if no value is null or
    repeated, and return the empty list of violations.  Otherwise log the first violations
    and fail."""
    rows = table.read()
    try:
        audit.enforce_primary_key(rows, table.key)
    except audit.PrimaryKeyViolation as e:
        log.error("%s", e)
        raise
    table.spark.sql(f"ALTER TABLE {table.table_name} SET TBLPROPERTIES ('primary_key' = '{table.key}')")
    return audit.primary_key_violations(rows, table.key)


PRIMARY_KEY_CHECK_SQL = """
SELECT row_id, CAST(COUNT(*) AS BIGINT) AS cnt FROM sales_target
GROUP BY row_id HAVING row_id IS NULL OR COUNT(*) > 1
"""


def row_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of row_ids missing between the smallest and largest row_id."""
    return audit.key_gaps(target(spark, tables_dir), "row_id")


ROW_ID_GAPS_SQL = """
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing FROM (
  SELECT row_id AS a, LEAD(row_id) OVER (ORDER BY row_id) AS b
  FROM (SELECT DISTINCT row_id FROM sales_target WHERE row_id IS NOT NULL))
WHERE b > a + 1
"""


def _profile_sql(table: str, schema) -> str:
    counts = ",\n    ".join(
        f"CAST(COUNT(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS {f.name}" for f in schema.fields
    )
    types = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in schema.fields)
    return (
        TARGET_COLUMN_PROFILE_SQL.replace("sales_target", table).replace("{counts}", counts).replace("{types}", types)
    )


def target_column_profile_sql() -> str:
    from linegate.schema import TARGET_SCHEMA

    return _profile_sql("sales_target", TARGET_SCHEMA)

