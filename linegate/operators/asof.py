"""As-of joins: each row with the last value that was known before its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 1024  # parts over which rows are dealt that can't match


def last_value_before(
    rows: DataFrame, known: DataFrame, key: str, day: str, value: str, rank: str
) -> DataFrame:
    """``rows`` with ``last_date`` and ``last_value``: the latest day before the row's own on
    which ``known`` has a value for its key, and that value.

    Of a day's differing values the one with the highest ``rank`` counts (null ranks last, ties
    to the higher value). Both are null if there is no such day or the row has no key or day.

    ``known`` is first reduced to one value per key and day, within each task before the
    shuffle. So a key that holds a large share of the rows has one row per calendar day when
    the days are put in order. Rows without key or day are dealt out evenly."""
    dated = known.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    daily = dated.groupBy(key, day).agg(F.max(F.when(F.col(value).isNotNull(), F.struct(rank, value))).alias("_best"))
    earlier = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    quote = F.when(F.col("_best").isNotNull(), F.struct(F.col(day).alias("date"), F.col(f"_best.{value}").alias("value")))
    before = (
        daily.withColumn("_last", F.last(quote, ignorenulls=True).over(earlier)).where("_last is not null")
        .select(F.col(key).alias("_key"), F.col(day).alias("_day"), F.lit(-1).alias("_part"), "_last")
    )
    without = F.col(key).isNull() | F.col(day).isNull()
    part = F.when(without, F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")).otherwise(F.lit(-1))
    spread = rows.withColumn("_row_part", part)
    same = (spread[key] == before["_key"]) & (spread[day] == before["_day"]) & (spread["_row_part"] == before["_part"])
    return spread.join(before, same, "left").select(
        *rows.columns, F.col("_last.date").alias("last_date"), F.col("_last.value").alias("last_value")
    )
