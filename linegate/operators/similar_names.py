"""Names that differ by a few edits, found through what is left when characters are deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(text: Column, at: Column) -> Column:
    """The text without its character at this place; place 0 leaves it as it is."""
    return F.when(at == 0, text).otherwise(F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)))


def _remainders(names: DataFrame, chars_per_edit: int) -> DataFrame:
    """Each name with the hash of itself and of what is left of it without one or, if it is
    long enough, two characters."""
    length, zero = F.char_length("name"), F.lit(0)
    first = F.when(length >= chars_per_edit, length).otherwise(zero)
    second = F.when(length >= 2 * chars_per_edit, F.greatest(F.col("i") - 1, zero)).otherwise(zero)
    return (
        names.select("name", F.explode(F.sequence(zero, first)).alias("i"))
        .select("name", "i", F.explode(F.sequence(zero, second)).alias("j"))
        .select("name", F.xxhash64(_without(_without(F.col("name"), F.col("i")), F.col("j"))).alias("part"))
    )


def pairs_within_edits(names: DataFrame, column: str, chars_per_edit: int = 5) -> DataFrame:
    """Pairs of different names with at most two edits: ``a``, ``b`` (``a`` < ``b``) and ``edits``.

    ``names`` holds distinct, non-null names. An edit inserts, deletes or replaces one
    character, and the shorter name needs ``chars_per_edit`` characters for each.

    Two names within two edits have a remainder in common after at most two deletions in each.
    So each name is listed under its remainders' hashes, and only names that meet there are
    compared. A remainder is nearly the whole name; common first or last names alone bring no
    two together, and no pair of names is formed otherwise."""
    # A name has some 200 remainders, so the few names are dealt to all cores first.
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = _remainders(names.select(F.col(column).alias("name")).repartition(parts, "name"), chars_per_edit)
    a, b = listed.withColumnRenamed("name", "a"), listed.withColumnRenamed("name", "b")
    return (
        a.join(b, "part").where("a < b").select("a", "b").distinct().withColumn("edits", F.levenshtein("a", "b", 2))
        .where(F.col("edits").between(1, 2))
        .where(F.least(F.char_length("a"), F.char_length("b")) >= chars_per_edit * F.col("edits"))
    )
