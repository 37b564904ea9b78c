"""Canonical forms of free-text names (customer names), for finding spelling variants."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_BLANKS = re.compile(r"\s+")


def canonical_text(s: str | None) -> str | None:
    """NFC-normalised, case-folded, blanks trimmed and collapsed to one space."""
    if s is None:
        return None
    return _BLANKS.sub(" ", unicodedata.normalize("NFC", s)).strip().casefold()


@pandas_udf(T.StringType())
def _canonical(names: pd.Series) -> pd.Series:
    return names.map(canonical_text, na_action="ignore")


def canonical_name(c: Column | str) -> Column:
    """Column form of :func:`canonical_text` (Arrow-batched; Spark has no Unicode
    normalisation of its own).  Apply it to distinct values, not to every row."""
    return _canonical(F.col(c) if isinstance(c, str) else c)


def matching_text(s: str | None) -> str | None:
    """What equals for texts that differ only in outer blanks, case or Unicode form; null if
    nothing but blanks is left."""
    folded = unicodedata.normalize("NFD", s or "").strip().casefold()
    return unicodedata.normalize("NFC", folded) or None


@pandas_udf(T.StringType())
def matching_key(texts: pd.Series) -> pd.Series:
    """Column form of :func:`matching_text`.  Apply it to distinct values, not to every row."""
    return texts.map(matching_text)


@pandas_udf(T.StringType())
def outer_blanks_off(texts: pd.Series) -> pd.Series:
    """Texts without surrounding white space of any kind.  Apply it to distinct values."""
    return texts.str.strip()


# White space that Python's str.strip takes off; Spark's trim takes off blanks only.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def trimmed(c: Column | str) -> Column:
    """Like :func:`outer_blanks_off`, in compiled code, for use on every row."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))
