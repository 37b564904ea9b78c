"""Shortcuts of the file transform give the same values, and many folders are listed once."""

import tempfile

from pyspark.sql import functions as F

from linegate.functions.text import normalize_newlines
from linegate.sources.export_files import split_fields


def test_fields_with_and_without_inner_quotes(spark):
    """A made-up record with every kind of quoting."""
    record = '"a,b","","c""d","e"f,g"h",",i""","""",j,"k'
    fields = spark.createDataFrame([(record,)], "r string").select(split_fields(F.col("r"))).first()[0]
    assert fields == ["a,b", "", 'c"d', "ef", 'g"h"', ',i"', '"', "j", '"k']


def test_line_ends(spark):
    """Made-up texts with mixed line ends."""
    texts = ["a\r\r\nb\r\n\rc\n\r", "é\r", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(normalize_newlines("t")).collect()] == ["a\n\nb\n\nc\n\n", "é\n", "", None]
