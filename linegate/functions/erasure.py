"""Erasing a name from raw CSV files without touching any other byte."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import udf

from linegate.functions.names import matching_text
from linegate.sources.export_files import NULL_TOKENS

ERASED = "ERASED"

# One CSV field, quoted or plain, as bytes. No byte of a longer UTF-8 character is a quote, comma
# or line end, so fields can be told apart before anything is decoded.
_FIELD = rb'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*+" + _FIELD + rb"(?:," + _FIELD + rb")*+")
_DATA_FIELD = re.compile(_FIELD)
_QUOTED = re.compile(r'"((?:[^"]++|"")*+)"(.*)', re.DOTALL)


def field_value(raw: bytes) -> str:
    """A field's text: repaired UTF-8, line feeds as line ends, without its quotes."""
    text = raw.decode("utf-8", "replace")
    if not text.startswith('"'):
        return text
    text = re.sub("\r\n?", "\n", text)
    quoted = _QUOTED.fullmatch(text)
    return quoted[1].replace('""', '"') + quoted[2] if quoted else text


def _is_named(raw: bytes, key: str) -> bool:
    value = field_value(raw)
    return matching_text(value) == key and value not in NULL_TOKENS


def erase_in_file(content: bytes, key: str) -> tuple[bytes, int]:
    """The file with every data field that equals the name replaced by ``ERASED``, and how many
    there were. ``key`` is the name's :func:`matching_text`; the header stays."""
    start = _HEADER.match(content).end()
    data = content[start:]
    named = {raw for raw in set(_DATA_FIELD.findall(data)) if _is_named(raw, key)}
    if not named:
        return content, 0
    erased = 0

    def replace(field: re.Match) -> bytes:
        nonlocal erased
        if field[0] not in named:
            return field[0]
        erased += 1
        return ERASED.encode()

    return content[:start] + _DATA_FIELD.sub(replace, data), erased


def erase_name(content: Column | str, key: str | None) -> Column:
    """Column form of :func:`erase_in_file`, a struct of ``content`` and ``erased``. Without a
    key, or for a null file, nothing is erased.

    This is a plain function of one file: a Python worker holds a hundred files at once, where
    an Arrow batch would hold thousands, or all files of a task."""

    def erase(file: bytes | None) -> tuple[bytes | None, int]:
        return erase_in_file(bytes(file), key) if key and file is not None else (file, 0)

    return udf(erase, "content binary, erased long", useArrow=False)(content)
