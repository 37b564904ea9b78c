"""Laws of the text and date functions, checked on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linegate.functions.dates import parse_mdy_date
from linegate.functions.text import normalize_header_name, normalize_newlines, repair_utf8

BYTES = st.lists(st.binary(max_size=40), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(BYTES)
def test_repair_matches_python_and_is_idempotent(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    once = df.select("i", repair_utf8("b").alias("t"))
    twice = once.select("i", "t", repair_utf8(F.encode("t", "UTF-8")).alias("t2"))
    for r in twice.collect():
        want = blobs[r.i].decode("utf-8", errors="replace")
        assert r.t == want
        assert r.t2 == r.t


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ab\r\n ", max_size=30), min_size=1, max_size=40))
def test_newlines_have_no_cr_and_are_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", normalize_newlines("t").alias("n")).select("i", "n", normalize_newlines("n").alias("n2"))
    for r in out.collect():
        assert "\r" not in r.n and r.n == r.n2
        assert r.n == texts[r.i].replace("\r\n", "\n").replace("\r", "\n")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="Ab -_.\t", max_size=12), min_size=1, max_size=30))
def test_header_normalisation_is_idempotent(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    out = df.select("i", normalize_header_name("n").alias("a")).select("i", "a", normalize_header_name("a").alias("b"))
    for r in out.collect():
        assert r.a == r.b


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)), min_size=1, max_size=50))
def test_mdy_text_of_a_date_parses_back(spark, dates):
    rows = [(i, f"{d.month}/{d.day}/{d.year:04d}", f"{d.month:02d}/{d.day:02d}/{d.year:04d}") for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    for r in df.select("i", parse_mdy_date("a").alias("x"), parse_mdy_date("b").alias("y")).collect():
        assert r.x == dates[r.i] and r.y == dates[r.i]


def test_unparseable_dates_are_null(spark):
    raw = ["2/30/2011", "13/5/2012", "2012-03-04", "TBD", "", None, "1/5/0000", "001/5/2011", "1/5/12345", " 4/5/2012 "]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, r string")
    got = {r.i: r.d for r in df.select("i", parse_mdy_date("r").alias("d")).collect()}
    assert [got[i] for i in range(len(raw))] == [None] * 9 + [dt.date(2012, 4, 5)]
