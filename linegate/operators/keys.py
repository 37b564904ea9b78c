"""Reconciling staged lines with the target by key: new, late, re-sent and repeated keys.

Joins against the target always aggregate or project the target to ``row_id`` first,
so only keys cross the shuffle; the mark is one scalar pushed into scans as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.operators.arrivals import over_earlier
from linegate.schema import TARGET_COLUMNS


def key_bounds(df: DataFrame, key: str = "row_id") -> tuple[int | None, int | None]:
    """Smallest and largest non-null key (one small aggregate; two scalars reach the
    driver)."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def within_keys_of(target: DataFrame, other: DataFrame, key: str = "row_id") -> DataFrame:
    """``target`` restricted to the key range of ``other``, as literals the Parquet scan can
    use: the target is appended in increasing key order, so its row groups are clustered
    by key and everything outside the range is skipped from footer statistics instead of
    being read and shuffled into the join."""
    lo, hi = key_bounds(other, key)
    if lo is None:
        return target.where(F.lit(False))
    return target.where(F.col(key).between(F.lit(lo), F.lit(hi)))


def filter_new_rows(df: DataFrame, mark: int, key: str = "row_id") -> DataFrame:
    """Rows whose key is strictly above the mark; nulls never pass.  The comparison with a
    literal is pushed down to the Parquet scan (row groups below the mark are skipped)."""
    return df.where(F.col(key) > F.lit(mark))


def late_rows(staged: DataFrame, target: DataFrame, mark: int, key: str = "row_id") -> DataFrame:
    """Staged rows with 0 < key <= mark whose key is absent from the target: a mark-based
    load skips them for good.  Anti join on the key only."""
    candidates = staged.where((F.col(key) > 0) & (F.col(key) <= F.lit(mark)))
    return candidates.join(within_keys_of(target.select(key), candidates, key), on=key, how="left_anti")


def differing_columns(left: str, right: str, columns: list[str]) -> Column:
    """Names of the columns whose values differ between two aliased sides, in the given
    order; null equals null and text is compared exactly."""
    flags = [
        F.when(~F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")), F.lit(c)) for c in columns
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def resent_changes(
    staged_typed: DataFrame, target: DataFrame, key: str = "row_id", extra: list[str] | None = None
) -> DataFrame:
    """Staged rows whose key is in the target, with ``changed`` and ``changed_columns``.

    ``staged_typed`` must already be typed as the target (see ``conform_to_schema``)."""
    extra = extra or []
    compare = [c for c in TARGET_COLUMNS if c != key]
    s = staged_typed.alias("s")
    t = within_keys_of(target.select(*TARGET_COLUMNS), staged_typed, key).alias("t")
    joined = s.join(t, on=F.col(f"s.{key}") == F.col(f"t.{key}"), how="inner")
    diff = differing_columns("s", "t", compare)
    return joined.select(
        *[F.col(f"s.{c}") for c in extra],
        F.col(f"s.{key}").alias(key),
        (F.size(diff) > 0).alias("changed"),
        diff.alias("changed_columns"),
    )


def key_status(
    staged_typed: DataFrame, target: DataFrame, mark: int, key: str = "row_id", extra: list[str] | None = None
) -> DataFrame:
    """Each staged row with one status: 'no key', 'new', 'resent same', 'resent changed'
    or 'late'.  Only rows with 0 < key <= mark are joined with the target."""
    extra = extra or []
    k = F.col(key)
    no_key = k.isNull() | (k <= 0)
    outside = staged_typed.where(no_key | (k > F.lit(mark))).select(
        *[F.col(c) for c in extra],
        k.alias(key),
        F.when(no_key, F.lit("no key")).otherwise(F.lit("new")).alias("status"),
    )
    inside = staged_typed.where((k > 0) & (k <= F.lit(mark)))
    compare = [c for c in TARGET_COLUMNS if c != key]
    s = inside.alias("s")
    t = within_keys_of(target.select(*TARGET_COLUMNS), inside, key).alias("t")
    joined = s.join(t, on=F.col(f"s.{key}") == F.col(f"t.{key}"), how="left")
    diff = differing_columns("s", "t", compare)
    status = (
        F.when(F.col(f"t.{key}").isNull(), F.lit("late"))
        .when(F.size(diff) > 0, F.lit("resent changed"))
        .otherwise(F.lit("resent same"))
    )
    matched = joined.select(*[F.col(f"s.{c}") for c in extra], F.col(f"s.{key}").alias(key), status.alias("status"))
    return outside.unionByName(matched)


def repeated_new_keys(df: DataFrame, mark: int, group: list[str], key: str = "row_id") -> DataFrame:
    """Per group, keys above the mark held by more than one row, with their count."""
    new = filter_new_rows(df, mark, key)
    counts = new.groupBy(*group, key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") > 1)


def row_digest(columns: list[str]) -> Column:
    """A 64-bit digest of a row's values that also tells which of them are null."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*values, *(v.isNull() for v in values))


def key_violation_summary(
    df: DataFrame, key: str, group: str, value_columns: list[str], groups_alias: str = "n_batches"
) -> DataFrame:
    """Key values that are null or repeated: count, distinct groups, and whether all
    their rows agree on ``value_columns`` (null equals null), told by a digest of them."""
    values = row_digest(value_columns)
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_distinct(group).alias(groups_alias),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    out = agg.where(F.col(key).isNull() | (F.col("cnt") > 1))
    return out.withColumn("same_values", F.col("_lo").eqNullSafe(F.col("_hi"))).drop("_lo", "_hi")


def exact_copies(df: DataFrame, key: str, value_columns: list[str], group: str, arrival: str) -> DataFrame:
    """Groups of rows equal on all ``value_columns`` with more than one row: their key,
    copies, distinct groups, and the group id of the earliest copy (ties to the smaller id).

    Rows are grouped by their key and a digest, so only narrow rows are shuffled."""
    first = F.min(F.struct(F.col(arrival), F.col(group)))
    agg = df.groupBy(key, row_digest(value_columns).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(group).alias("n_batches"),
        first.alias("_first"),
    )
    return agg.where(F.col("copies") > 1).select(
        key, "copies", "n_batches", F.col(f"_first.{group}").alias(f"first_{group}")
    )


def _summary_with_prior(staged: DataFrame, target_max: int, key: str, batch: str, arrival: str) -> DataFrame:
    """One row per batch: its arrival, key range, rows without a usable key, and ``prior_max``, the
    highest positive key of the target and all earlier batches."""
    k = F.col(key)
    positive = F.when(k > 0, k)
    summary = staged.groupBy(batch).agg(
        F.min(arrival).alias(arrival),
        F.min(positive).alias(f"min_{key}"),
        F.max(positive).alias(f"max_{key}"),
        F.count_if(k.isNull() | (k <= 0)).cast("long").alias("nonpositive_or_null"),
    )
    return over_earlier(summary, F.max, F.greatest, f"max_{key}", arrival, batch).withColumn(
        "prior_max", F.greatest(F.coalesce("earlier", F.lit(0)), F.lit(max(target_max, 0))).cast("long")
    )


def batch_key_ranges(
    staged: DataFrame, target_max: int, key: str = "row_id", batch: str = "batch_id", arrival: str = "received_at"
) -> DataFrame:
    """Per batch in arrival order: key range over positive keys, the highest positive key
    seen before it (target and earlier batches), rows at or below that prior maximum, and
    rows without a usable key.

    Batches are summarised first (partial aggregation), so the running maximum is taken
    over one row per batch; the per-row comparison with the prior maximum is a
    join of the lines with that small per-batch table."""
    k = F.col(key)
    with_prior = _summary_with_prior(staged, target_max, key, batch, arrival)
    priors = with_prior.select(batch, "prior_max")
    below = (
        staged.where(k > 0)
        .select(batch, key)
        .join(priors, on=batch, how="inner")
        .where(k <= F.col("prior_max"))
        .groupBy(batch)
        .agg(F.count(F.lit(1)).alias("below_prior"))
    )
    return with_prior.join(below, on=batch, how="left").select(
        batch,
        arrival,
        f"min_{key}",
        f"max_{key}",
        "prior_max",
        F.coalesce("below_prior", F.lit(0)).cast("long").alias("below_prior"),
        "nonpositive_or_null",
    )


def rows_below_prior(
    staged: DataFrame, target_max: int, key: str = "row_id", batch: str = "batch_id", arrival: str = "received_at"
) -> DataFrame:
    """The staged rows with 0 < key <= the prior maximum of their batch."""
    priors = _summary_with_prior(staged, target_max, key, batch, arrival).select(batch, "prior_max")
    k = F.col(key)
    return (
        staged.where(k > 0)
        .select(batch, key)
        .join(priors, on=batch, how="inner")
        .where(k <= F.col("prior_max"))
        .select(batch, key, "prior_max")
    )


def split_orders(target: DataFrame, staged: DataFrame, mark: int, order_key: str = "order_id", key: str = "row_id") -> DataFrame:
    """Orders present in both tables, with line counts on each side and staged lines
    above the mark.  Both sides are aggregated per order before the join."""
    t = target.where(F.col(order_key).isNotNull()).groupBy(order_key).agg(F.count(F.lit(1)).alias("target_lines"))
    s = (
        staged.where(F.col(order_key).isNotNull())
        .groupBy(order_key)
        .agg(
            F.count(F.lit(1)).alias("staged_lines"),
            F.count_if(F.col(key) > F.lit(mark)).cast("long").alias("new_staged_lines"),
        )
    )
    return t.join(s, on=order_key, how="inner")
