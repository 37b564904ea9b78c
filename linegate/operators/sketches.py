"""Approximate answers with stated error bounds, in one pass over the data.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): relative
  standard deviation ``rsd`` (default 1%), so a 5% bound holds with a wide margin.
* Heavy hitters use Misra-Gries summaries (mergeable summaries): each partition counts
  its own keys with pandas and keeps at most ``capacity`` counters, subtracting the
  (capacity+1)-th largest count from all; partition summaries are then summed by key.
  Every estimate is an underestimate by at most N / (capacity + 1), N the row count, and
  no row is shuffled, only at most ``capacity`` counters per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd).cast("double")


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Reduce exact counts to at most ``capacity`` counters (Misra-Gries)."""
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, key: str, capacity: int = 2000) -> DataFrame:
    """Estimated counts ``(key, est_cnt)`` of the keys that survive the summaries; any key
    whose true count exceeds N / (capacity + 1) survives.  Null keys are ignored."""
    key_type = df.schema[key].dataType
    out_schema = T.StructType([T.StructField(key, key_type), T.StructField("est_cnt", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            vc = pdf[key].dropna().value_counts()
            total = vc if total is None else total.add(vc, fill_value=0)
            if len(total) > 4 * capacity:
                total = _misra_gries(total, 4 * capacity)
        if total is not None:
            total = _misra_gries(total, capacity)
            yield pd.DataFrame({key: total.index.to_numpy(), "est_cnt": total.to_numpy().astype("int64")})

    # Without nulls pandas keeps whole-number keys as integers, so large ids stay exact.
    summaries = df.select(key).where(F.col(key).isNotNull()).mapInPandas(summarise, out_schema)
    return summaries.groupBy(key).agg(F.sum("est_cnt").alias("est_cnt"))


def approx_top_keys(df: DataFrame, key: str, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The k keys with the largest estimated counts, among estimates above 1 (so a key
    seen once is never reported: estimates never exceed true counts)."""
    hh = heavy_hitters(df, key, capacity)
    top = hh.where(F.col("est_cnt") > 1).orderBy(F.desc("est_cnt"), F.asc(key)).limit(k)
    return top.select(key, F.col("est_cnt").cast("double").alias("est_cnt"))
