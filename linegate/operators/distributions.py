"""Distances between distributions of numbers, from small mergeable quantile summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 250  # quantiles kept per distribution; each holds this share of its values
ACCURACY = 10_000  # a quantile's rank is off by at most one in so many values


def _quantiles(column: str) -> Column:
    """The quantiles of the column's values at 1/STEPS, 2/STEPS, ..., 1; null without values."""
    return F.percentile_approx(F.col(column).cast("double"), [k / STEPS for k in range(1, STEPS + 1)], ACCURACY)


def distribution_gaps(units: DataFrame, reference: DataFrame, unit: str, columns: list[str]) -> DataFrame:
    """Per unit and column, how far its values are distributed differently from the reference's.

    Returns ``unit``, ``column_name``, ``n_values`` (non-null values, exact) and ``gap``, the
    largest difference over all numbers x between the shares of values up to x (the
    Kolmogorov-Smirnov distance). ``gap`` is null if either side has no value, and within
    ``1 / STEPS + 2 / ACCURACY`` of the exact one (0.0042).

    Each side is read once. Its summaries are built in the tasks and merged, so a unit with a
    large share of the rows sends a few summaries over the network and not its values."""

    def summaries(keys: list[str], rows: DataFrame) -> DataFrame:
        per_column = rows.groupBy(*keys).agg(
            *(F.struct(F.count(c).alias("n"), _quantiles(c).alias("q")).alias(c) for c in columns)
        )
        named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in columns))
        return per_column.select(*keys, F.inline(named))

    base = summaries([], reference).select("column_name", F.col("s.q").alias("base"))
    both = summaries([unit], units).join(F.broadcast(base), "column_name").select(  # one row per column
        unit, "column_name", F.col("s.n").alias("n_values"), F.col("s.q").alias("own"), "base"
    )

    def steps(quantiles: str, up: int) -> Column:
        return F.transform(quantiles, lambda x: F.struct(x.alias("x"), F.lit(up).alias("up")))

    key = [unit, "column_name", "n_values"]
    upto = Window.partitionBy(*key).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.select(*key, F.inline_outer(F.concat(steps("own", 1), steps("base", -1))))
        .groupBy(*key, "x").agg(F.sum("up").alias("up"))
        .withColumn("apart", F.abs(F.sum("up").over(upto)) / F.lit(float(STEPS)))
        .groupBy(*key).agg(F.max("apart").alias("gap"))
    )
