"""Schemas of the order-line tables and the names the pipeline relies on."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(28, 10)

# The 21 columns of the target table, in table order, with their types.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("order_quantity", T.IntegerType()),
        T.StructField("sales", DECIMAL),
        T.StructField("discount", DECIMAL),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("profit", DECIMAL),
        T.StructField("unit_price", DECIMAL),
        T.StructField("shipping_cost", DECIMAL),
        T.StructField("customer_name", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_container", T.StringType()),
        T.StructField("product_base_margin", DECIMAL),
        T.StructField("ship_date", T.DateType()),
    ]
)

TARGET_COLUMNS: list[str] = [f.name for f in TARGET_SCHEMA.fields]

# Staged order lines: the 21 columns as a CSV reader hands them over (dates still text),
# plus the export batch they arrived in.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_container", T.StringType()),
        T.StructField("product_base_margin", T.DoubleType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STAGED_COLUMNS: list[str] = [f.name for f in STAGED_SCHEMA.fields]

KEY = "row_id"
ORDER_KEY = "order_id"
BATCH = "batch_id"
ARRIVAL = "received_at"
FILE_ID = "file_id"

# Raw date format of the export files: month/day/year.
RAW_DATE_FORMAT = "M/d/yyyy"
