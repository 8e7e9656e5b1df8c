"""Word and shingle hashes of whole Arrow text columns.

A word is a run of bytes other than space and the five ASCII control spaces
(``[^\\x20\\x09-\\x0D]+``).  Hashes are 64-bit and the same in every process, so
they can be joined across tasks.  A batch is worked through in slices of about
a megabyte of text, which bounds memory whatever the batch holds; only a longer
single text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = _steps(256, 7)
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        base = _BASE
        _POWERS[:] = [np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and UTF-8 bytes of a string column; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def word_hashes(texts: pa.Array, lower: bool = True, separators: bytes = WHITE_SPACE,
                stem: int | None = None) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; A-Z count as a-z if ``lower``.

    Other ``separators`` cut texts into other units, such as lines that aren't empty.
    With ``stem``, only so many first bytes of each word count.
    """
    at, data = text_buffer(texts)
    separator = np.zeros(256, bool)
    separator[list(separators)] = True
    values, first = _byte_values(lower), 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        part = data[at[first] : at[last]]
        bounds = at[first : last + 1] - at[first]
        n = len(part)
        word = ~separator[part]
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | edge[1:n]
        ends[:-1] &= ~word[1:] | edge[1:n]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if stem:
            end = np.minimum(end, start + stem)
        power, inverse = _powers(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[part] * power[:n], out=total[1:])
        hashes = mix((total[end] - total[start]) * inverse[start])
        cuts = np.searchsorted(start, bounds)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]
        first = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; of a shorter text, one hash of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    factors = _steps(size, 99) | np.uint64(1)
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k : k + n] * factors[k]
    return mix(total)


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long."""
    return hashes.view(np.int64)
