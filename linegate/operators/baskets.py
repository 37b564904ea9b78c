"""Items that often occur together in one group, such as products in an order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.session import checkpoint_root

BLOCK_ITEMS = 256  # items of one group that are paired in one place


def frequent_pairs(lines: DataFrame, group: str, item: str, least: int = 2, one_in: int = 5000) -> DataFrame:
    """Pairs of items that at least ``least`` groups, and one in ``one_in`` of all, hold both.

    Returns ``a``, ``b`` (``a`` < ``b``), ``groups_a``, ``groups_b``, ``groups_both`` and
    ``lift``, how much more often they meet than chance would have it. Rows with a null group
    are left out; a null item is none. Repeated lines don't matter.

    A pair is never more frequent than its items, so rare items are dropped before any pair is
    formed. The items of a very large group are dealt into blocks, and each two blocks are
    paired in a task of their own."""
    checkpoint_root(lines.sparkSession)
    held = lines.where(F.col(group).isNotNull()).select(F.col(group).alias("g"), F.col(item).alias("item")).distinct().checkpoint()
    n = held.agg(F.count_distinct("g")).first()[0]
    support = max(least, math.ceil(n / one_in))
    items = held.where("item is not null").groupBy("item").agg(F.count("*").alias("groups")).where(F.col("groups") >= support)
    kept = held.join(items, "item")
    sizes = kept.groupBy("g").agg(F.ceil(F.count("*") / BLOCK_ITEMS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = kept.join(sizes, "g").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = ["g", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"]
    first = dealt.select(*cell, F.col("item").alias("a"), F.col("groups").alias("groups_a"))
    second = dealt.select(*cell, F.col("item").alias("b"), F.col("groups").alias("groups_b")).withColumnRenamed("block", "block_b")
    together = first.join(second, ["g", "low", "high"]).where("a < b and (block <> block_b or low = high)")
    return (
        together.groupBy("a", "b", "groups_a", "groups_b").agg(F.count("*").alias("groups_both"))
        .where(F.col("groups_both") >= support)
        .withColumn("lift", F.col("groups_both") * F.lit(float(n)) / (F.col("groups_a") * F.col("groups_b")))
    )
