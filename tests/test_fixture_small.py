"""The six-line hand fixture: parsing, header names, the gate's cases and messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linegate.operators import quality
from linegate.operators.conform import HeaderCollision, normalize_column_names
from linegate.schema import TARGET_COLUMNS

# made-up order lines for the test
HEADER = (
    "Row ID,Order ID,Order Date,Order Priority,Order Quantity, Sales ,Discount,Ship Mode,Profit,"
    "Unit Price,Shipping Cost,Customer Name,Province,Region,Customer Segment,Product Category,"
    "Product Sub-Category,Product Name,Product Container,Product Base Margin,Ship Date"
)
LINES = [
    "1,10,1/5/2011,Low,2,20.00,0,Air,4.50,10.00,1.25,Buyer A,P1,East,Consumer,Office,Paper,Plain pad,Small Box,0.35,1/5/2011",
    '2,10,1/5/2011,Low,1,0.00,1,Air,-8.00,8.00,1.25,Buyer A,P1,East,Consumer,Office,Paper,"Pad 8"" x 11"", ruled",Small Box,,1/7/2011',
    "3,11,2/29/2012,High,3,142.50,0.05,Truck,30.10,50.00,9.00,Buyer B,P2,West,Corporate,Furniture,Chairs,Café stool,Large Box,0.60,3/2/2012",
    "4,24132,12/31/2011,Medium,4,36.00,0.1,Air,6.00,10.00,2.00,Buyer C,P3,North,Consumer,Office,Pens,Blue pen,Bag,NA,1/2/2012",
    "5,24132,12/30/2011,Medium,1,99.99,0,Air,12.3456,99.99,4.00,Buyer C,P3,North,Consumer,Technology,Phones,Desk phone,Small Box,0.55,1/3/2012",
    "7,24132,12/31/2011,Medium,5,23.75,0.05,Air,-1.20,5.00,0.50,Buyer C,P3,North,Consumer,Office,Labels,White labels,Bag,0.38,1/1/2012",
]


def _file(spark, lines, header=HEADER):
    text = "\n".join([header, *lines]) + "\n"
    return spark.createDataFrame([(1, bytearray(text.encode()))], "file_id long, content binary")


def _change(field_no: int, value: str, line: int = 0) -> list[str]:
    lines = list(LINES)
    parts = lines[line].split(",")
    parts[field_no] = value
    lines[line] = ",".join(parts)
    return lines


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`A - B` int, `Cost.USD` int")
    assert normalize_column_names(df).columns == ["a___b", "cost.usd"]
    with pytest.raises(HeaderCollision):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int"))


def test_lookup_by_key_and_parse_dates(spark, tiny_dir):
    from linegate.operators.audit import lookup_by_key
    from linegate.operators.conform import parse_dates
    from linegate.sources.tables import staged_lines

    staged = staged_lines(spark, tiny_dir)
    some = staged.where("order_id IS NOT NULL").first().order_id
    assert lookup_by_key(staged, "order_id", some).count() == staged.where(F.col("order_id") == some).count()
    assert lookup_by_key(staged, "order_id", None).count() == 0
    parsed = parse_dates(staged, ["order_date", "ship_date"])
    assert dict(parsed.dtypes)["order_date"] == "date" and dict(parsed.dtypes)["ship_date"] == "date"
    assert parsed.count() == staged.count()
