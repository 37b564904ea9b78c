"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

from __future__ import annotations


def parse_date_sql(x: str) -> str:
    """Raw month/day/year text to DATE, null when it does not parse."""
    t = f"trim({x}, ' \t')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND NOT ends_with({t}, '/0000') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def bad_discount_sql(x: str) -> str:
    return f"(NOT coalesce({x} BETWEEN 0 AND 1 AND NOT isnan({x}), false))"


def to_decimal_sql(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) AND NOT isinf({x}) THEN TRY_CAST({x} AS DECIMAL(28,10)) END)"


def conformed_lines_sql(src: str = "order_lines") -> str:
    """The staged lines typed as the target, plus batch_id."""
    od = parse_date_sql("order_date")
    sd = parse_date_sql("ship_date")
    dec = to_decimal_sql
    return f"""
SELECT row_id, order_id, {od} AS order_date, order_priority,
       TRY_CAST(order_quantity AS INTEGER) AS order_quantity,
       {dec('sales')} AS sales, {dec('discount')} AS discount, ship_mode, {dec('profit')} AS profit,
       {dec('unit_price')} AS unit_price, {dec('shipping_cost')} AS shipping_cost,
       customer_name, province, region, customer_segment, product_category,
       product_sub_category, product_name, product_container,
       {dec('product_base_margin')} AS product_base_margin, {sd} AS ship_date, batch_id
FROM {src}"""


def rule_flags_sql(src: str = "order_lines") -> str:
    """Each staged line with its four rule flags v1..v4."""
    od = parse_date_sql("order_date")
    sd = parse_date_sql("ship_date")
    return f"""
SELECT *, (od IS NULL) AS v1, (sd IS NULL) AS v2, {bad_discount_sql('discount')} AS v3,
       coalesce(sd < od, false) AS v4
FROM (SELECT *, {od} AS od, {sd} AS sd FROM {src})"""


def gate_counts_sql(src: str = "order_lines") -> str:
    """One row per batch: the violation count of each rule and whether it passes."""
    return f"""
SELECT batch_id,
       CAST(count(*) FILTER (WHERE v1) AS BIGINT) AS c1,
       CAST(count(*) FILTER (WHERE v2) AS BIGINT) AS c2,
       CAST(count(*) FILTER (WHERE v3) AS BIGINT) AS c3,
       CAST(count(*) FILTER (WHERE v4) AS BIGINT) AS c4,
       (count(*) FILTER (WHERE v1 OR v2 OR v3 OR v4)) = 0 AS passed
FROM ({rule_flags_sql(src)}) GROUP BY batch_id"""
