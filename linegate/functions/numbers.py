"""Casting staged numbers to the target's types."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from linegate.schema import DECIMAL


def to_target_decimal(c: Column | str) -> Column:
    """A double as decimal(28,10), its exact binary value rounded half up at 10 places; NaN,
    infinities and values too large for the type become null instead of failing the job.

    A cast would round the shortest decimal text of the double, which can lie on the other
    side of a tie.  Here the fraction is split into two halves of at most 27 bits, so that
    their products with 10**10 are exact."""
    c = F.col(c) if isinstance(c, str) else c
    # Only the innermost step is conditional. Spark computes repeated parts of an expression once
    # only outside conditions, and a method that repeats them grows too long to be compiled.
    size = F.when(F.abs(c) < 1e18, F.abs(c))
    fraction = size - F.floor(size)
    shifted = fraction * F.lit(float(2**27 + 1))
    high = shifted - (shifted - fraction)
    low = fraction - high
    units = F.floor(fraction * 1e10)
    up = F.floor((high * 1e10 - units - 0.5) + low * 1e10) + 1  # 1 from a half on, else 0
    rounded = F.floor(size).cast("decimal(19,0)") + (units + up).cast("decimal(11,0)") * F.lit(Decimal("1e-10"))
    return (rounded * F.signum(c).cast("decimal(1,0)")).try_cast(DECIMAL)


def to_target_int(c: Column | str) -> Column:
    """A whole number as int; out-of-range values become null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")
