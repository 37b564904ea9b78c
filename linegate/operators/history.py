"""Versions of rows that come again with other values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.operators.keys import row_digest


def line_versions(
    loaded: DataFrame, later: DataFrame, key: str = "row_id", batch: str = "batch_id", arrival: str = "received_at"
) -> DataFrame:
    """Every version of each row, with ``version`` (from 1), ``valid_from`` and ``valid_to``.

    ``loaded`` has one row per key, which is its first version and has no ``valid_from``.
    ``later`` has the same columns with ``batch`` and ``arrival``. A row that differs from the
    latest version of its key starts the next one; an equal row adds nothing. A batch that
    holds differing rows of one key adds no version of it (see ``conflicting_rows``). Null and
    non-positive keys in ``later`` are left out.

    Rows are shuffled once, into ranges of the key. There they are combined per key and batch
    before they are put in order, so a key that is sent very often takes one row per batch in
    its window. The result stays in these ranges."""
    values = [c for c in loaded.columns if c != key]
    types = dict(later.dtypes)
    rows = loaded.select(
        "*", F.lit(None).cast(types[batch]).alias(batch), F.lit(None).cast(types[arrival]).alias(arrival)
    ).unionByName(later.where(F.col(key) > 0))
    digest = row_digest(values)
    sent = (
        rows.repartitionByRange(key).groupBy(key, arrival, batch)
        .agg(F.min(digest).alias("_digest"), F.max(digest).alias("_other"), F.first(F.struct(*values)).alias("_row"))
        .where("_digest = _other")
    )
    in_order = Window.partitionBy(key).orderBy(arrival, batch)
    return (
        sent.withColumn("_before", F.lag("_digest").over(in_order))
        .where(~F.col("_digest").eqNullSafe(F.col("_before")))
        .select(
            key, "_row.*", F.row_number().over(in_order).alias("version"), F.col(arrival).alias("valid_from"),
            F.lead(arrival).over(in_order).alias("valid_to"),
        )
        .select(*loaded.columns, "version", "valid_from", "valid_to")
    )


def conflicting_rows(rows: DataFrame, values: list[str], key: str = "row_id", batch: str = "batch_id") -> DataFrame:
    """Positive keys for which one batch holds differing rows: key, batch and ``n_rows``."""
    digest = row_digest(values)
    sent = rows.where(F.col(key) > 0).groupBy(key, batch).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(digest).alias("_lo"), F.max(digest).alias("_hi")
    )
    return sent.where("_lo <> _hi").drop("_lo", "_hi")
