"""Which keys arrive for the first time, counted with bitmaps instead of rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.operators.arrivals import over_earlier
from linegate.operators.audit import collect_mark


def new_keys_by_unit(lines: DataFrame, known: DataFrame, key: str, unit: str, arrival: str) -> DataFrame:
    """Per unit of arrival (a batch or file), its keys and those never seen before.

    Returns ``unit``, ``arrival`` (of its first row), ``n_keys``, ``new_keys`` and
    ``new_below``, the new keys that are smaller than the highest key of ``known`` and all
    earlier units. Units are taken by arrival, then by id. Keys are positive whole numbers;
    others, nulls and repeats don't count, and a unit without keys keeps its row.

    The key space is cut into ranges of 32,768 keys. A unit's keys in a range are one bitmap,
    built before the shuffle, and new keys are what it adds to the union of all earlier ones.
    Keys above everything seen form a bitmap of their own, so the rest tells ``new_below``."""
    highest = F.lit(collect_mark(known.where(F.col(key) > 0), key))
    units = lines.groupBy(unit).agg(F.min(arrival).alias(arrival), F.max(key).alias("_top"))
    marks = over_earlier(units, F.max, F.greatest, "_top", arrival, unit).select(
        unit, arrival, F.greatest(highest, "earlier").alias("_mark")
    )
    unit_range = [unit, arrival, "_above", F.bitmap_bucket_number(key).alias("_range")]
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("_bits")
    sent = (
        lines.where(F.col(key) > 0).select(unit, key).join(marks, unit)
        .withColumn("_above", F.col(key) > F.col("_mark")).groupBy(*unit_range).agg(bits)
    )
    loaded = known.where(F.col(key) > 0).groupBy(unit_range[-1]).agg(bits)
    in_order = Window.partitionBy("_range").orderBy(F.col("_loaded").desc(), arrival, unit, "_above")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = (
        sent.withColumn("_loaded", F.lit(False))
        .unionByName(loaded.withColumn("_loaded", F.lit(True)), allowMissingColumns=True)
        .withColumn("_seen", F.bitmap_count(F.bitmap_or_agg("_bits").over(upto)))
        .withColumn("_new", F.col("_seen") - F.coalesce(F.lag("_seen").over(in_order), F.lit(0)))
        .where(~F.col("_loaded")).groupBy(unit)
        .agg(
            F.sum(F.bitmap_count("_bits")).alias("n_keys"), F.sum("_new").alias("new_keys"),
            F.sum(F.when(F.col("_above"), 0).otherwise(F.col("_new"))).alias("new_below"),
        )
    )
    counts = ["n_keys", "new_keys", "new_below"]
    return marks.join(added, unit, "left").select(unit, arrival, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
