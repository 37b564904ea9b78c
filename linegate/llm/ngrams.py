"""Hashes of words and n-grams of a text, as numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, LF, VT, FF, CR) in the
UTF-8 text. Equal words have equal 64-bit hashes on every machine and in every run; two
different words share one with a probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np

EMPTY = np.zeros(0, np.uint64)

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        for k, base in enumerate((_STEP, _BACK)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers


def white_space(codes: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (codes == 32) | (codes - np.uint8(9) < 5)


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of each word, in text order."""
    codes = np.frombuffer(text, np.uint8)
    inside = ~white_space(codes)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return EMPTY
    step, back = _powers_up_to(len(codes))
    sums = np.add.reduceat((codes * inside) * step[: len(codes)], starts)
    return mix(sums * back[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each window of ``n`` words; none if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return EMPTY
    hashes = words[:count]
    for k in range(1, n):
        hashes = hashes * np.uint64(_STEP) + words[k : k + count]
    return mix(hashes) if n > 1 else hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def repeated(values: np.ndarray) -> np.ndarray:
    """Which elements have a value that occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(values, twice) if len(twice) else np.zeros(len(values), bool)
