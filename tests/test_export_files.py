"""Export-file jobs against a brute-force Python version of the same rules."""

from __future__ import annotations

import duckdb
import pytest

from linegate.functions.text import normalize_newlines, repair_utf8
from linegate.sources import export_files as ef

FOLDERS = ["sf0.001", "odd"]


def _files(d):
    return duckdb.sql(f"SELECT file_id, content FROM '{d}/export_files.parquet'").fetchall()


def test_repair_and_newline_cases(spark):
    df = spark.createDataFrame(
        [(1, bytearray(b"A\xaeB")), (2, bytearray(b"A\xe2\x82B")), (3, bytearray(b"a\r\nb\rc\nd\r\r\ne")),
         (4, bytearray("ok �".encode()))],
        "file_id long, content binary",
    )
    rep = {r.file_id: (r.text, r.replaced) for r in ef.repair_report(df).collect()}
    assert rep[1] == ("A�B", 1)
    assert rep[2] == ("A�B", 1)
    assert rep[4] == ("ok �", 0)
    nl = df.select("file_id", normalize_newlines(repair_utf8("content")).alias("t")).collect()
    assert {r.file_id: r.t for r in nl}[3] == "a\nb\nc\nd\n\ne"


def test_header_name_cases(spark):
    from linegate.functions.text import normalize_header_name

    df = spark.createDataFrame([(" A - B ",), ("Cost.USD",), ("Product Sub-Category",), ("a___b",)], "n string")
    got = [r[0] for r in df.select(normalize_header_name("n")).collect()]
    assert got == ["a___b", "cost.usd", "product_sub_category", "a___b"]


def test_record_splitting_edge_cases(spark):
    # made-up file content for the test: quoted line breaks, doubled quotes, inch marks,
    # blank lines, a BOM and a short record
    text = '﻿A,B\n1,"x\ny"\n\n2,"say ""hi"", ok"\n3,8" wide\n"q"r,s\n4\n'
    df = spark.createDataFrame([(1, text)], "file_id long, text string")
    recs = ef.parse_records(df, keep=["file_id"]).orderBy("record_no").collect()
    assert [r.raw_fields for r in recs] == [["1", "x\ny"], ["2", 'say "hi", ok'], ["3", '8" wide'], ["qr", "s"], ["4"]]


def test_long_quoted_fields_do_not_exhaust_the_stack(spark):
    # made-up file content for the test: one field with 50,000 doubled quotes and one
    # quoted field of 400,000 characters spanning a line break
    many_quotes = '"' + 'a""' * 50000 + '"'
    long_field = '"' + "x" * 200000 + "\n" + "y" * 200000 + '"'
    text = f"A,B\n1,{many_quotes}\n2,{long_field}\n"
    df = spark.createDataFrame([(1, text)], "file_id long, text string")
    recs = ef.parse_records(df, keep=["file_id"]).orderBy("record_no").collect()
    assert [len(r.raw_fields) for r in recs] == [2, 2]
    assert recs[0].raw_fields[1] == 'a"' * 50000
    assert recs[1].raw_fields[1] == "x" * 200000 + "\n" + "y" * 200000
