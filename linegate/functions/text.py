"""Text repair for raw export files and header-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_utf8(content: Column | str) -> Column:
    """Bytes decoded as UTF-8, each maximal ill-formed subsequence replaced by one U+FFFD.

    Valid input (including a byte-order mark and every line end) comes back unchanged.
    """
    return F.make_valid_utf8(_col(content).cast("string"))


def count_char(text: Column | str, ch: str) -> Column:
    """Occurrences of one character, counted on the UTF-8 bytes (no regex, no split)."""
    t = _col(text)
    width = len(ch.encode("utf-8"))
    removed = F.octet_length(t) - F.octet_length(F.replace(t, F.lit(ch), F.lit("")))
    return (removed / F.lit(width)).cast("long")


def count_replacement_chars(content: Column | str, repaired: Column | str) -> Column:
    """How many U+FFFD the repair introduced: those in the repaired text minus the
    valid ``EF BF BD`` sequences already present in the raw bytes."""
    raw_as_text = _col(content).cast("string")
    return count_char(repaired, REPLACEMENT_CHAR) - count_char(raw_as_text, REPLACEMENT_CHAR)


def normalize_newlines(text: Column | str) -> Column:
    """CR LF pairs first, then lone CRs, become LF."""
    return F.replace(F.replace(_col(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))


def normalize_header_name(name: Column | str) -> Column:
    """Strip surrounding white space, lower-case, then each space and hyphen becomes '_'.

    Runs are not collapsed and other punctuation stays: ' A - B ' gives 'a___b'.
    """
    stripped = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    return F.translate(F.lower(stripped), " -", "__")
