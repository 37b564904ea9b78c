"""Slowly changing attributes of a name, found from dated rows that carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegate.functions.names import matching_key, outer_blanks_off


def shown_spellings(rows: DataFrame, column: str, shown: str) -> DataFrame:
    """Each stored spelling of a text column with the one to show for it, as ``shown``.

    Spellings that differ only in outer blanks, case or Unicode form are one text, shown
    without outer blanks in its largest spelling. Null and blank spellings are left out."""
    spellings = rows.select(column).distinct()
    keyed = spellings.withColumns({"_key": matching_key(column), "_text": outer_blanks_off(column)})
    return keyed.where("_key is not null").select(
        column, F.max("_text").over(Window.partitionBy("_key")).alias(shown)
    )


def attribute_history(rows: DataFrame, name: str, attributes: list[str], day: str, order: str) -> DataFrame:
    """The values that each name's attributes had, with the dates between which they held:
    the name, the attributes, ``valid_from`` and ``valid_to`` (null for the latest values).

    On each day an attribute has the value on the row with the highest ``order`` (null is
    lowest, ties go to the largest value). A day without a value keeps the one before. Rows
    without a name or day add nothing but spellings.

    Rows are read once and combined per name, day and values before anything is joined, so a
    name with a large share of all rows takes one row per day in its window."""
    columns = [name, *attributes]
    combined = rows.groupBy(day, *columns).agg(F.max(order).alias(order)).checkpoint()
    seen = combined.where(F.col(day).isNotNull())
    for column in columns:
        spellings = shown_spellings(combined, column, f"_{column}")
        seen = seen.join(spellings, on=column, how="inner" if column == name else "left")
    days = seen.groupBy(F.col(f"_{name}").alias(name), day).agg(*[
        F.max(F.when(F.col(f"_{a}").isNotNull(), F.struct(order, f"_{a}")))[f"_{a}"].alias(a) for a in attributes
    ])
    in_order = Window.partitionBy(name).orderBy(day)
    kept = days.withColumns({a: F.last(a, ignorenulls=True).over(in_order) for a in attributes})
    values = F.struct(*attributes)
    return (
        kept.withColumns({"_before": F.lag(values).over(in_order), "_values": values})
        .where(~F.col("_values").eqNullSafe(F.col("_before")))
        .select(*columns, F.col(day).alias("valid_from"), F.lead(day).over(in_order).alias("valid_to"))
    )
