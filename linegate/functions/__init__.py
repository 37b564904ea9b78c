"""Column expressions used by the pipeline.  All run inside the JVM except the Unicode
canonical name (``names.canonical_name``), an Arrow-batched pandas UDF meant for distinct values."""

from linegate.functions.dates import parse_mdy_date
from linegate.functions.numbers import to_target_decimal, to_target_int
from linegate.functions.text import (
    count_char,
    count_replacement_chars,
    normalize_header_name,
    normalize_newlines,
    repair_utf8,
)

__all__ = [
    "parse_mdy_date",
    "to_target_decimal",
    "to_target_int",
    "count_char",
    "count_replacement_chars",
    "normalize_header_name",
]
