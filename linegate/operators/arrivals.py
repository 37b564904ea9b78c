"""Running totals over batches or files in the order of their arrival."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plus(a: Column, b: Column) -> Column:
    """The sum of two totals; a null one counts as 0."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def over_earlier(
    units: DataFrame, total: Callable[[Column | str], Column], combine: Callable[[Column, Column], Column],
    value: str, arrival: str, unit: str,
) -> DataFrame:
    """``units`` with ``earlier``: the total of ``value`` over all units that arrived before.

    ``total`` is an aggregate such as ``F.max`` and ``combine`` joins two of its results, either
    of which may be null. A unit without arrival comes first. Units are put in order within their day of arrival only, and one
    row per day carries the total onwards, so no task sees all units."""
    above = (Window.unboundedPreceding, -1)
    dated = units.withColumn("_day", F.coalesce(F.to_date(arrival), F.make_date(F.lit(1), F.lit(1), F.lit(1))))
    days = dated.groupBy("_day").agg(total(value).alias("_total")).select(
        "_day", total("_total").over(Window.orderBy("_day").rowsBetween(*above)).alias("_days")
    )
    same_day = Window.partitionBy("_day").orderBy(arrival, unit).rowsBetween(*above)
    return (
        dated.withColumn("_same", total(value).over(same_day)).join(days, on="_day", how="inner")
        .withColumn("earlier", combine(F.col("_days"), F.col("_same"))).drop("_day", "_same", "_days")
    )
