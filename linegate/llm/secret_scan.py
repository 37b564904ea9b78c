"""Secret scans: credentials in texts, by their form and by how badly a tokenizer packs them.

Three patterns find assigned credentials, access keys and long hexadecimal runs. Random
strings of any other form are found by token efficiency: a byte-pair vocabulary covers
ordinary words with a few long tokens, but needs a token for every two characters or so of
a random string.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 2.2
TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ASSIGN_STARTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-fA-F]{2}){12,}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_RESULT = (
    "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"
)


@functools.cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=TOKEN_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of what the three patterns match, in text order.

    Offsets count code points and the end is exclusive. An assigned value needs 6 characters,
    an access key 20 and a hexadecimal run 24.
    """
    spans = []
    lowered = text.lower()
    if any(start in lowered for start in _ASSIGN_STARTS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def is_identifier(candidate: str) -> bool:
    """Whether a string is a digest, a UUID, a number, a path or a plain compound word."""
    if _DIGEST.fullmatch(candidate) or _UUID.fullmatch(candidate):
        return True
    parts = [p for p in re.split(r"[/_=+-]", candidate) if p]
    return all(p.isdigit() or (p.isalpha() and (p[1:].islower() or p.isupper() or len(p) == 1)) for p in parts)


def random_spans(text: str, taken: list[tuple[int, int, int]], ranks: bytes) -> list[tuple[int, int, int]]:
    """Spans of strings with few characters per token that no pattern has found already.

    ``taken`` holds what the patterns found, in text order.
    """
    spans = []
    passed, upto = 0, 0  # found spans that start before the candidate ends, and their furthest end
    for m in _CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][0] < m.end():
            upto = max(upto, taken[passed][2])
            passed += 1
        if upto > m.start() or is_identifier(m[0]):
            continue
        if len(m[0]) <= MAX_CHARS_PER_TOKEN * len(_encoding(ranks).encode_ordinary(m[0])):
            spans.append((m.start(), 3, m.end()))
    return spans


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document with the number and place of its secrets.

    ``vocabulary`` is the path of a byte-pair rank file, read once where the job is started.
    Returns ``doc_id``, a count per kind, ``base_sha256`` (digest of the pattern matches as
    ``kind:start:end``, comma-joined) and ``spans`` (all matches, joined alike). Null and
    empty texts have no secrets; repeated rows are scanned alike.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(_RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            found = base_spans(text)
            more = random_spans(text, found, ranks.value)
            kinds = [kind for _, kind, _ in found]
            rows.append((
                *(kinds.count(k) for k in range(3)),
                len(more),
                hashlib.sha256(_listed(found).encode()).hexdigest(),
                _listed(sorted(found + more)),
            ))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _RESULT.split(", ")])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
