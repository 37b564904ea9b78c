"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("1e-10")) if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    names, drows = duck(tables_dir, sql)
    assert [n.lower() for n in names] == [c.lower() for c in spark_df.columns], (names, spark_df.columns)
    srows = rows_of_spark(spark_df)
    drows = rows_of_duck(drows)
    if ordered:
        assert srows == drows
    else:
        cs, cd = Counter(srows), Counter(drows)
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        assert cs == cd, f"spark-only {only_s} duck-only {only_d} (n={len(srows)} vs {len(drows)})"
    return srows
