"""Typing staged order lines as the target: parse dates, cast numbers, bind by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linegate.functions.dates import parse_mdy_date
from linegate.functions.numbers import to_target_decimal, to_target_int
from linegate.schema import TARGET_SCHEMA


class SchemaMismatch(ValueError):
    """Columns do not match the target by name."""


def _cast_to(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DateType):
        return c if isinstance(source, T.DateType) else parse_mdy_date(c)
    if isinstance(target, T.DecimalType):
        if source == target:
            return c
        if isinstance(source, T.DecimalType):
            return c.try_cast(target)
        return to_target_decimal(c.try_cast("double"))
    if isinstance(target, T.IntegerType):
        return to_target_int(c)
    if isinstance(target, T.LongType):
        return c.try_cast("long")
    return c.cast(target)


def conform_to_schema(df: DataFrame, schema: T.StructType = TARGET_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Select the schema's columns by name, each cast to its target type.

    Dates are parsed as month/day/year, doubles become decimal(28,10) rounded half up
    (NaN to null), whole numbers become int; text is unchanged.  A missing column raises
    ``SchemaMismatch``; columns in ``keep`` are passed through after the schema's."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    cols = [
        _cast_to(F.col(f"`{f.name}`"), present[f.name], f.dataType).alias(f.name) for f in schema.fields
    ]
    return df.select(*cols, *[F.col(k) for k in (keep or [])])


def parse_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace raw date columns by parsed dates (null when unparseable)."""
    return df.withColumns({c: parse_mdy_date(c) for c in columns})


def normalize_name(name: str) -> str:
    """Strip surrounding white space, lower-case, then each space and hyphen becomes '_'."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


class HeaderCollision(ValueError):
    """Two column names become the same name after normalisation."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name` (metadata only, no data pass).

    Raises ``HeaderCollision`` when two names clash, e.g. 'A B' together with 'a-b'."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, n in zip(df.columns, names):
        if n in seen:
            raise HeaderCollision(f"{seen[n]!r} and {raw!r} both normalise to {n!r}")
        seen[n] = raw
    return df.toDF(*names)
