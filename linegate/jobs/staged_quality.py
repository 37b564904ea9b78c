"""Quality checks over staged order lines: date parsing, the four rules per batch,
violating lines, column profile and typing as the target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions.dates import parse_mdy_date
from linegate.jobs.sql_snippets import (
    conformed_lines_sql,
    gate_counts_sql,
    parse_date_sql,
    rule_flags_sql,
)
from linegate.operators import audit, quality
from linegate.operators.conform import conform_to_schema
from linegate.schema import STAGED_COLUMNS
from linegate.sources.tables import staged_lines

log = logging.getLogger(__name__)


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order and ship dates next to their parsed values (null when unparseable)."""
    s = staged_lines(spark, tables_dir)
    return s.select(
        "batch_id",
        "row_id",
        F.col("order_date").alias("order_date_raw"),
        parse_mdy_date("order_date").alias("order_date"),
        F.col("ship_date").alias("ship_date_raw"),
        parse_mdy_date("ship_date").alias("ship_date"),
    )


PARSE_ORDER_DATES_SQL = f"""
SELECT batch_id, row_id, order_date AS order_date_raw, {parse_date_sql('order_date')} AS order_date,
       ship_date AS ship_date_raw, {parse_date_sql('ship_date')} AS ship_date
FROM order_lines
"""


def staged_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every staged column after date parsing."""
    s = staged_lines(spark, tables_dir)
    parsed = s.withColumns({"order_date": parse_mdy_date("order_date"), "ship_date": parse_mdy_date("ship_date")})
    return audit.profile_columns(parsed.select(*STAGED_COLUMNS))


def staged_column_profile_sql() -> str:
    from linegate.schema import STAGED_SCHEMA

    types = {f.name: f.dataType.simpleString() for f in STAGED_SCHEMA.fields}
    types["order_date"] = types["ship_date"] = "date"
    parts = []
    for c in STAGED_COLUMNS:
        expr = parse_date_sql(c) if c in ("order_date", "ship_date") else c
        parts.append(
            f"SELECT '{c}' AS column_name, '{types[c]}' AS data_type, "
            f"CAST(count(*) FILTER (WHERE {expr} IS NULL) AS BIGINT) AS null_count FROM order_lines"
        )
    return "\nUNION ALL\n".join(parts)


def _check(spark: SparkSession, tables_dir: str, rule_no: int) -> DataFrame:
    rule = quality.staged_rules()[rule_no - 1]
    counts = quality.rule_counts(staged_lines(spark, tables_dir), [rule], ["batch_id"])
    v = F.col(f"v{rule_no}")
    return counts.select("batch_id", v.alias("violating_rows"), (v > 0).alias("failed"))


def check_order_date_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines whose order date is missing or unparseable."""
    return _check(spark, tables_dir, 1)


def check_ship_date_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines whose ship date is missing or unparseable."""
    return _check(spark, tables_dir, 2)


def check_discount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines whose discount is missing, NaN or outside [0, 1]."""
    return _check(spark, tables_dir, 3)


def check_ship_not_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines shipped before they were ordered (both dates present)."""
    return _check(spark, tables_dir, 4)


def _check_sql(rule_no: int) -> str:
    return f"""
SELECT batch_id, c{rule_no} AS violating_rows, c{rule_no} > 0 AS failed FROM ({gate_counts_sql()})
"""


CHECK_ORDER_DATE_NOT_NULL_SQL = _check_sql(1)
CHECK_SHIP_DATE_NOT_NULL_SQL = _check_sql(2)
CHECK_DISCOUNT_RANGE_SQL = _check_sql(3)
CHECK_SHIP_NOT_BEFORE_ORDER_SQL = _check_sql(4)


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule's violations per batch and whether the batch passes, in one pass.

    Failing batches raise an error that lists their failed messages; it is logged, and the
    report is still returned."""
    report = quality.gate_report(staged_lines(spark, tables_dir), quality.staged_rules(), ["batch_id"])
    try:
        quality.raise_on_failures(report, ["batch_id"])
    except quality.DataQualityError as e:
        log.warning("%s", e)
    return report


QUALITY_GATE_REPORT_SQL = f"""
WITH c AS ({gate_counts_sql()})
SELECT batch_id, rule_no, message, violating_rows, violating_rows > 0 AS failed, passed AS batch_passed
FROM (
  SELECT batch_id, 1 AS rule_no, 'order_date contains NULL values' AS message, c1 AS violating_rows, passed FROM c
  UNION ALL SELECT batch_id, 2, 'ship_date contains NULL values', c2, passed FROM c
  UNION ALL SELECT batch_id, 3, 'discount out of range [0,1]', c3, passed FROM c
  UNION ALL SELECT batch_id, 4, 'ship_date earlier than order_date', c4, passed FROM c)
"""


def rule_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged line with each rule it breaks, for investigating failed batches."""
    s = staged_lines(spark, tables_dir)
    return quality.violation_rows(
        s,
        quality.staged_rules(),
        [
            F.col("batch_id"),
            F.col("row_id"),
            F.col("order_date").alias("order_date_raw"),
            F.col("ship_date").alias("ship_date_raw"),
            F.col("discount"),
        ],
    ).select("batch_id", "row_id", F.col("rule_no").cast("int"), "order_date_raw", "ship_date_raw", "discount")


RULE_VIOLATION_ROWS_SQL = f"""
WITH f AS ({rule_flags_sql()})
SELECT batch_id, row_id, rule_no, order_date AS order_date_raw, ship_date AS ship_date_raw, discount FROM (
  SELECT *, 1 AS rule_no FROM f WHERE v1
  UNION ALL SELECT *, 2 FROM f WHERE v2
  UNION ALL SELECT *, 3 FROM f WHERE v3
  UNION ALL SELECT *, 4 FROM f WHERE v4)
"""


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw date strings that do not parse, per column, with their counts."""
    s = staged_lines(spark, tables_dir)
    pairs = F.array(
        F.struct(F.lit("order_date").alias("column_name"), F.col("order_date").alias("raw_value")),
        F.struct(F.lit("ship_date").alias("column_name"), F.col("ship_date").alias("raw_value")),
    )
    raw = s.select(F.inline(pairs))
    bad = raw.where(F.col("raw_value").isNotNull() & parse_mdy_date("raw_value").isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("cnt"))


DATE_PARSE_FAILURES_SQL = f"""
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS cnt FROM (
  SELECT 'order_date' AS column_name, order_date AS raw_value FROM order_lines
  WHERE order_date IS NOT NULL AND {parse_date_sql('order_date')} IS NULL
  UNION ALL
  SELECT 'ship_date', ship_date FROM order_lines
  WHERE ship_date IS NOT NULL AND {parse_date_sql('ship_date')} IS NULL)
GROUP BY column_name, raw_value
"""


def conform_to_target_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged line typed as the target (by name), plus batch_id; no gate applied."""
    return conform_to_schema(staged_lines(spark, tables_dir), keep=["batch_id"])


CONFORM_TO_TARGET_SCHEMA_SQL = conformed_lines_sql()


def distinct_orders_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: arrival time, line count and exact distinct orders."""
    s = staged_lines(spark, tables_dir)
    return s.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


DISTINCT_ORDERS_BY_BATCH_SQL = """
SELECT batch_id, min(received_at) AS received_at, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM order_lines GROUP BY batch_id
"""
