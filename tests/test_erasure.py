"""Erasing a customer: other bytes stay, and the files read as before but for the name."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linegate.functions.erasure import ERASED, erase_in_file, erase_name
from linegate.functions.names import matching_text
from linegate.jobs import erasure
from linegate.sources.tables import read_table, table_path
from tests.brute_force_files import NULL_TOKENS, records
from tests.oracle import duck


@pytest.mark.parametrize("before, after, erased", [
    # made-up files
    (b"Name,X\nAnn Lee,1\n", b"Name,X\nERASED,1\n", 1),
    (b"\xef\xbb\xbf\r\nAnn Lee,Ann Lee\r\n ANN LEE ,\"ann lee\"\r\r\n", b"\xef\xbb\xbf\r\nAnn Lee,Ann Lee\r\nERASED,ERASED\r\r\n", 2),
    (b'a,b\n"Ann Lee, Jr",x Ann Lee\n"Ann Lee" ,\xff,,Ann Lee', b'a,b\n"Ann Lee, Jr",x Ann Lee\nERASED,\xff,,ERASED', 2),
    (b'a\n"x\nAnn Lee\n",Ann Lee\xe9\n"Ann ""Lee"""\n"\r\nAnn Lee"', b'a\n"x\nAnn Lee\n",Ann Lee\xe9\n"Ann ""Lee"""\nERASED', 1),
    (b'a\n"Ann Lee\nAnn Lee,2', b'a\n"Ann Lee\nERASED,2', 1),
    (b"", b"", 0), (b"Ann Lee", b"Ann Lee", 0), (b"\n\n", b"\n\n", 0),
])
def test_made_up_files(before, after, erased):
    assert erase_in_file(before, "ann lee") == (after, erased)
    assert erase_in_file(after, "ann lee") == (after, 0)


def test_unicode_forms_and_null_tokens():
    name = unicodedata.normalize("NFD", "JOSÉ STRAUSS").encode()
    assert erase_in_file(b"a\n" + name + b",Jos\xe9 Strauss", matching_text("José Strauß")) == (b"a\nERASED,Jos\xe9 Strauss", 1)
    assert erase_in_file(b"a\nNA,Na", "na") == (b"a\nNA,ERASED", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, tmp_path, folder):
    d, out = f"{data_root}/{folder}", str(tmp_path / "out")
    counts, spellings = Counter(), {}
    for name, n in duck(d, "SELECT customer_name, count(*) FROM sales_target GROUP BY 1")[1]:
        if key := matching_text(name):
            counts[key] += n
            spellings[key] = min(spellings.get(key, name), name)
    key = min(counts, key=lambda k: (-counts[k], spellings[k]))
    name = erasure.most_frequent_name(read_table(spark, d, "sales_target"))
    assert name == spellings[key]

    got = {(r.source, r.file_id): r for r in erasure.erase_customer(spark, d, name, out).collect()}
    total = 0
    for table in erasure.FILE_TABLES:
        for row in read_table(spark, d, table).collect():
            header, data = records(bytes(row.content))
            hits = [[f not in NULL_TOKENS and matching_text(f) == key for f in r] for r in data]
            want = [[ERASED if hit else f for f, hit in zip(r, h)] for r, h in zip(data, hits)]
            after = got.pop((table, row.file_id))
            assert records(bytes(after.content)) == (header, want)
            assert after.erased == sum(map(sum, hits))
            assert after.erased or after.content == row.content
            total += after.erased
    assert total > 0 and not got

    for table in erasure.LINE_TABLES:
        before, after = read_table(spark, d, table), spark.read.parquet(table_path(out, table))
        assert after.schema == before.schema
        others = [c for c in before.columns if c != "customer_name"]
        digest = F.sum(F.xxhash64(*others).cast("decimal(38,0)"))
        assert before.agg(digest).first() == after.agg(digest).first()
        want = Counter()
        for text, n in before.groupBy("customer_name").count().collect():
            want[ERASED if matching_text(text) == key else text] += n
        assert dict(after.groupBy("customer_name").count().collect()) == want


def test_nobody_to_erase(spark):
    lines = spark.createDataFrame([(None,), (" ",)], "customer_name string")
    assert erasure.most_frequent_name(lines) is None
    assert erasure.erase_from_lines([lines], None)[0].collect() == lines.collect()


def test_a_worker_holds_few_files_at_once(spark):
    files = spark.createDataFrame([(b"a\nAnn Lee",), (None,)], "content binary")  # made up
    done = files.select(erase_name("content", "ann lee").alias("d")).select("d.*")
    assert [tuple(r) for r in done.collect()] == [(b"a\nERASED", 1), (None, 0)]
    assert "ArrowEvalPython" not in done._jdf.queryExecution().executedPlan().toString()
