"""Raw export files: landing (UTF-8 repair, LF line ends) and CSV parsing.

Every export file is one row holding its bytes, so each step here is a per-row column
expression: regexes split the landed text into records and records into fields, and
array higher-order functions bind header names and evaluate per-file checks.  Nothing
shuffles, nothing leaves the JVM, and files are processed in parallel across tasks.

CSV rules: comma separator; a field that starts with a double quote runs to the matching
quote, with ``""`` standing for one quote, and may hold commas and line breaks; an
unquoted field is taken as written (a quote inside it is literal, blanks are kept);
blank lines are skipped; a leading byte-order mark is dropped; the first record is the
header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.functions.text import (
    count_char,
    count_replacement_chars,
    normalize_header_name,
    normalize_newlines,
    repair_utf8,
)
from linegate.schema import TARGET_COLUMNS

# Values a reader turns into null, matched exactly (case and blanks matter).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One CSV field inside landed text: quoted (with optional trailing characters) or plain.
_FIELD = r'"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+'
# One record: fields separated by commas; it starts at the text start or after a newline.
RECORD_PATTERN = r"(?:^|(?<=\n))(?:" + _FIELD + r")(?:,(?:" + _FIELD + r"))*+"
# One field inside a record; it starts at the record start or after a comma.
FIELD_PATTERN = r'(?:^|(?<=,))(?:"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"'
BOM = "﻿"


def land(files: DataFrame, content: str = "content") -> DataFrame:
    """Repaired UTF-8 text with LF line ends per file, plus ``n_lines`` (LF count).

    Other columns are kept; ``content`` is replaced by ``text``."""
    text = normalize_newlines(repair_utf8(content))
    others = [c for c in files.columns if c != content]
    landed = files.select(*others, text.alias("text"))
    return landed.withColumn("n_lines", count_char("text", "\n"))


def repair_report(files: DataFrame, content: str = "content") -> DataFrame:
    """Per file: the repaired text and how many replacement characters were introduced."""
    repaired = repair_utf8(content)
    return files.select("file_id", repaired.alias("text"), count_replacement_chars(content, repaired).alias("replaced"))


def unquote(field: Column) -> Column:
    """A quoted field without its quotes, ``""`` read as one quote, trailing text kept;
    an unquoted (or unterminated) field as written.

    A field whose only quotes are its first and last character needs no pattern."""
    bare = F.replace(field, F.lit('"'), F.lit(""))
    two_quotes = field.endswith('"') & (F.octet_length(field) - F.octet_length(bare) == 2)
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    tail = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*+)$', 1)
    return (
        F.when(~field.startswith('"'), field).when(two_quotes, bare)
        .when(field.rlike(_QUOTED), F.concat(inner, tail)).otherwise(field)
    )


def split_fields(record: Column) -> Column:
    """A record's fields, unquoted, in file order."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0), unquote)


def to_null(field: Column) -> Column:
    """Null when the value is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def parse_headers(landed: DataFrame, text: str = "text") -> DataFrame:
    """Per file: ``header`` (raw names), ``names`` (normalised), ``n_header`` and ``_data``
    (the data records as raw text).  Other columns are kept, ``text`` is dropped.

    Blank records are dropped before the header is taken, so the header is the first
    non-blank record."""
    body = F.regexp_replace(F.col(text), "^" + BOM, "")
    recs = F.filter(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0), lambda r: r != F.lit(""))
    others = [c for c in landed.columns if c != text]
    with_recs = landed.select(*others, recs.alias("_recs"))
    header = F.coalesce(split_fields(F.element_at("_recs", 1)), F.array().cast("array<string>"))
    data = F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))
    files = with_recs.select(*others, header.alias("header"), data.alias("_data"))
    return files.withColumns(
        {"names": F.transform("header", normalize_header_name), "n_header": F.size("header")}
    )


def parse_records(
    landed: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    file_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per data record (files without data records give one row with a null
    record): the kept file columns, ``names``, ``n_header``, ``record_no`` (1-based),
    ``raw_fields`` and ``fields`` (null tokens as null).

    File-level values (and ``file_columns``, expressions over ``names`` and ``n_header``)
    are computed once per file before the explode; per-record work then uses only
    the record's own columns."""
    files = parse_headers(landed, text)
    file_columns = file_columns or {}
    if file_columns:
        files = files.withColumns(file_columns)
    keep = (keep if keep is not None else [c for c in landed.columns if c != text]) + list(file_columns)
    recs = files.select(*keep, "names", "n_header", F.posexplode_outer("_data").alias("_p", "_record"))
    raw = split_fields(F.col("_record"))
    with_raw = recs.select(
        *keep,
        "names",
        "n_header",
        (F.col("_p") + 1).cast("long").alias("record_no"),
        F.when(F.col("_record").isNotNull(), raw).alias("raw_fields"),
    )
    return with_raw.withColumn("fields", F.transform("raw_fields", to_null))


def header_ok(names: Column, expected: list[str] = TARGET_COLUMNS) -> Column:
    """Normalised names are unique and, as a set, equal to ``expected``."""
    exp = F.array(*[F.lit(c) for c in expected])
    unique = F.size(F.array_distinct(names)) == F.size(names)
    same_set = (F.size(F.array_except(names, exp)) == 0) & (F.size(F.array_except(exp, names)) == 0)
    return unique & same_set


def field_position(names: Column, name: str) -> Column:
    """1-based position of ``name`` among the header names, 0 when absent."""
    return F.array_position(names, F.lit(name)).cast("int")


def field_at(fields: Column, pos: Column) -> Column:
    """The field at a 1-based position, null when the position is 0 or out of range."""
    return F.when(pos > 0, F.try_element_at(fields, pos))
