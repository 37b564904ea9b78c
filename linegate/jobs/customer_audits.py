"""Audits of customer names: spellings of one customer that differ only by blanks, case
or Unicode form, which split one customer into several in any per-customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegate.functions.names import canonical_name, matching_key, outer_blanks_off
from linegate.operators.similar_names import pairs_within_edits
from linegate.session import checkpoint_root
from linegate.sources.tables import all_staged_lines, staged_lines, target


def name_variants(lines: DataFrame, column: str = "customer_name") -> DataFrame:
    """Canonical names written in more than one way: canonical_name, n_variants, variants
    (raw spellings, sorted) and n_lines.

    Lines are first counted per raw spelling (partial aggregation, so a customer holding
    a large share of lines is combined per task); only distinct spellings reach the
    canonicalising UDF."""
    spellings = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    canon = spellings.withColumn("canonical_name", canonical_name(column))
    grouped = canon.groupBy("canonical_name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sort_array(F.collect_list(column)).alias("variants"),
        F.sum("n").alias("n_lines"),
    )
    return grouped.where(F.col("n_variants") > 1)


def customer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names of staged lines and the target together that are one customer
    written in several ways."""
    names = staged_lines(spark, tables_dir).select("customer_name").unionByName(
        target(spark, tables_dir).select("customer_name")
    )
    return name_variants(names)


def inconsistent_customers(lines: DataFrame) -> DataFrame:
    """Customers with more than one segment or province: customer_name, segments, provinces.

    Texts are equal if they differ only in outer blanks, case or Unicode form, and are shown
    in their smallest spelling.  Blank values don't count.  Only distinct combinations of the
    three texts are normalised and grouped by customer."""
    texts = {"customer_name": "name", "customer_segment": "segment", "province": "province"}
    known = lines.select(*texts).distinct().select("*", *(matching_key(c).alias(f"{k}_key") for c, k in texts.items()))
    named = known.where("name_key is not null").select("name_key", "segment_key", "province_key")
    for column, kind in texts.items():
        spelling = known.groupBy(f"{kind}_key").agg(F.min(column).alias(kind)).where(f"{kind}_key is not null")
        named = named.join(spelling, f"{kind}_key", "left")
    return (
        named.groupBy(F.col("name").alias("customer_name"))
        .agg(
            F.sort_array(F.collect_set("segment")).alias("segments"),
            F.sort_array(F.collect_set("province")).alias("provinces"),
        )
        .where((F.size("segments") > 1) | (F.size("provinces") > 1))
    )


def customer_segment_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that carry more than one segment or province across the target and all
    staged lines, those of the following year included."""
    columns = ["customer_name", "customer_segment", "province"]
    lines = target(spark, tables_dir).select(*columns).union(all_staged_lines(spark, tables_dir).select(*columns))
    return inconsistent_customers(lines)


def misspelt_names(lines: DataFrame, column: str = "customer_name") -> DataFrame:
    """Pairs of names with one or two edits: name_a, name_b, edits, lines_a and lines_b.

    Edits are counted on names without outer blanks, case or Unicode form, and need five
    characters each. Names are shown in their largest spelling, the smaller one first. Lines
    are counted per raw spelling first, so only distinct spellings are normalised."""
    spellings = lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    names = (
        spellings.withColumns({"key": matching_key(column), "shown": outer_blanks_off(column)}).where("key is not null")
        .groupBy("key").agg(F.max("shown").alias("name"), F.sum("n").alias("lines")).checkpoint()
    )
    a, b = (names.select(F.col("key").alias(x), F.struct("name", "lines").alias(f"name_{x}")) for x in "ab")
    pairs = pairs_within_edits(names.select("key"), "key").join(a, "a").join(b, "b")
    first, second = F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
    return pairs.select(
        first["name"].alias("name_a"), second["name"].alias("name_b"), "edits",
        first["lines"].alias("lines_a"), second["lines"].alias("lines_b"),
    )


def customer_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the target and all staged lines that are probably one customer with a
    misspelt name."""
    checkpoint_root(spark)
    lines = target(spark, tables_dir).select("customer_name").union(all_staged_lines(spark, tables_dir).select("customer_name"))
    return misspelt_names(lines)
