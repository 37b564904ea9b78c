"""Audits of a loaded table: counts, key checks, repeated keys, profiles and gaps.

Every function takes a DataFrame and column names and returns a lazy DataFrame, so the
caller decides when to run it; only the search for gaps runs a first pass at once.
Aggregates use Spark's partial (map-side) aggregation, so only one row per key and
partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.session import checkpoint_root


def row_and_distinct_count(
    df: DataFrame, key: str, distinct_alias: str, total_alias: str = "total_rows"
) -> DataFrame:
    """One row: the row count and the exact count of distinct non-null ``key`` values."""
    return df.agg(
        F.count(F.lit(1)).alias(total_alias),
        F.count_distinct(F.col(key)).alias(distinct_alias),
    )


def key_range(df: DataFrame, key: str, prefix: str | None = None) -> DataFrame:
    """One row: smallest and largest non-null key; both null when there is none."""
    p = prefix or key
    return df.agg(F.min(key).alias(f"min_{p}"), F.max(key).alias(f"max_{p}"))


def high_water_mark(df: DataFrame, key: str = "row_id", default: int = 0) -> DataFrame:
    """One row, column ``mark``: the largest non-null key, or ``default`` when none.

    On Parquet this is answered from footers when aggregate pushdown is on."""
    return df.agg(F.coalesce(F.max(key), F.lit(default).cast("long")).alias("mark"))


def collect_mark(df: DataFrame, key: str = "row_id", default: int = 0) -> int:
    """The high-water mark as a Python int (a single scalar reaches the driver)."""
    return int(high_water_mark(df, key, default).first()["mark"])


def key_counts(df: DataFrame, keys: list[str], count_alias: str = "cnt") -> DataFrame:
    """Rows per key value; null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_alias))


def duplicate_keys(df: DataFrame, keys: list[str], count_alias: str = "cnt") -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return key_counts(df, keys, count_alias).where(F.col(count_alias) > 1)


def top_duplicate_keys(df: DataFrame, keys: list[str], k: int = 10, count_alias: str = "cnt") -> DataFrame:
    """The ``k`` most repeated key values: count descending, then key ascending with nulls
    last, so the cut is deterministic.  Planned as a top-k (TakeOrderedAndProject): each
    partition keeps ``k`` rows, so nothing large reaches one task."""
    order = [F.desc(count_alias)] + [F.asc_nulls_last(c) for c in keys]
    return duplicate_keys(df, keys, count_alias).orderBy(*order).limit(k)


def top_duplicate_keys_from_counts(counts: DataFrame, keys: list[str], k: int = 10, count_alias: str = "cnt") -> DataFrame:
    """The top-k ordering of :func:`top_duplicate_keys` over counts already computed."""
    order = [F.desc(count_alias)] + [F.asc_nulls_last(c) for c in keys]
    return counts.where(F.col(count_alias) > 1).orderBy(*order).limit(k)


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` (a literal; a null value matches nothing)."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(key) == F.lit(value))


def semi_join_key(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Rows whose ``key`` is among the values of a small DataFrame (broadcast).

    Only use with a ``keys_df`` whose size is bounded by construction (e.g. after limit)."""
    joined = df.join(F.broadcast(keys_df.select(key)), on=key, how="left_semi")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns])


def inspect_order_by(df: DataFrame, order_by: str, tie_breaker: str) -> DataFrame:
    """Ascending with nulls last on ``order_by``, then ``tie_breaker``."""
    return df.orderBy(F.asc_nulls_last(order_by), F.asc_nulls_last(tie_breaker))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: column_name, data_type (Spark type name) and null_count.

    All null counts come from one aggregate pass; the result is unpivoted afterwards."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def group_size_histogram(df: DataFrame, key: str, size_alias: str = "n_lines", groups_alias: str = "n_orders") -> DataFrame:
    """How many key groups (nulls as one) have each row count."""
    sizes = key_counts(df, [key], size_alias)
    return sizes.groupBy(size_alias).agg(F.count(F.lit(1)).alias(groups_alias))


def primary_key_violations(df: DataFrame, key: str = "row_id", count_alias: str = "cnt") -> DataFrame:
    """Key values that stop ``key`` from being a primary key: null, or held by more
    than one row (exact copies included)."""
    counts = key_counts(df, [key], count_alias)
    return counts.where(F.col(key).isNull() | (F.col(count_alias) > 1))


class PrimaryKeyViolation(ValueError):
    """Raised when a key that must be unique and non-null is not."""


def enforce_primary_key(df: DataFrame, key: str = "row_id") -> None:
    """Fail when any value of ``key`` is null or repeated.  Only the first few offending
    values reach the driver, for the message."""
    bad = primary_key_violations(df, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} x{r['cnt']}" for r in bad)
        raise PrimaryKeyViolation(f"{key} cannot be a primary key: {shown}")


# Bits per level when finding successors; each window group holds at most 2**SHIFT values.
_SHIFT = 20
_LEVELS = (20, 40, 60)


def _successor_of_buckets(buckets: DataFrame, level: int) -> DataFrame:
    """For a set of distinct bucket ids ``b``, the next larger bucket id ``b_next``.

    Buckets are grouped by ``b >> SHIFT`` so each window sees a bounded number of rows;
    the last bucket of each group gets the smallest bucket of the next non-empty group,
    found by the same method one level up."""
    if level >= len(_LEVELS) - 1:
        # the top level holds at most 16 ids (the top bits of a 64-bit key), one window
        return buckets.withColumn("b_next", F.lead("b").over(Window.orderBy("b"))).select("b", "b_next")
    g = buckets.withColumn("g", F.shiftright("b", _SHIFT))
    within = g.withColumn("b_next", F.lead("b").over(Window.partitionBy("g").orderBy("b")))
    group_min = g.groupBy("g").agg(F.min("b").alias("gmin"))
    next_group = _successor_of_buckets(group_min.select(F.col("g").alias("b")), level + 1)
    next_group_min = next_group.join(
        group_min.select(F.col("g").alias("b_next"), F.col("gmin").alias("next_min")), on="b_next", how="left"
    ).select(F.col("b").alias("g"), "next_min")
    return within.join(next_group_min, on="g", how="left").select(
        "b", F.coalesce("b_next", "next_min").alias("b_next")
    )


def successor(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values ``v`` of ``col`` with ``v_next``, the next larger value.

    A single global sort window would put every value in one task; instead values are
    bucketed by their high bits, successors are found inside buckets with bounded windows,
    and bucket boundaries are stitched with the same method applied to bucket ids."""
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    vals = vals.withColumn("b", F.shiftright("v", _SHIFT))
    within = vals.withColumn("v_next", F.lead("v").over(Window.partitionBy("b").orderBy("v")))
    # One row per 2**SHIFT values, used several times below.
    checkpoint_root(df.sparkSession)
    bucket_min = vals.groupBy("b").agg(F.min("v").alias("bmin")).checkpoint()
    next_bucket = _successor_of_buckets(bucket_min.select("b"), 0)
    next_min = next_bucket.join(
        bucket_min.select(F.col("b").alias("b_next"), F.col("bmin").alias("next_min")), on="b_next", how="left"
    ).select("b", "next_min")
    return within.join(next_min, on="b", how="left").select(
        "v", F.coalesce("v_next", "next_min").alias("v_next")
    )


def key_gaps(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Ranges of integers missing between consecutive distinct key values."""
    s = successor(df, key)
    gaps = s.where(F.col("v_next") > F.col("v") + 1)
    return gaps.select(
        (F.col("v") + 1).alias("gap_start"),
        (F.col("v_next") - 1).alias("gap_end"),
        (F.col("v_next") - F.col("v") - 1).alias("missing"),
    )
