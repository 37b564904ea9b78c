"""Parsing raw month/day/year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linegate.schema import RAW_DATE_FORMAT

# month and day of one or two digits, a four-digit year from 0001 to 9999
_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"


def parse_mdy_date(raw: Column | str) -> Column:
    """Raw ``M/d/yyyy`` text to a date; anything unparseable gives null.

    Surrounding blanks are trimmed.  The shape check rejects ISO dates, three-digit
    fields and year 0000 before the strict parser rejects impossible days such as
    ``2/30/2011`` or month 13.  Pure JVM expression, so it stays in whole-stage codegen.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    t = F.btrim(c, F.lit(" \t"))
    return F.when(t.rlike(_MDY_SHAPE), F.try_to_date(t, RAW_DATE_FORMAT))
