"""Words and shingles of whole texts, hashed for many documents at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Texts stay in their Arrow buffers; a word's hash is a difference of prefix sums over the
buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_IS_SIGN = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_HASH = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_HASH_LOWER = _BYTE_HASH[_LOWER]
_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(way: str, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        factors = np.full(max(n, SLICE_BYTES), _STEP if way == "up" else pow(_STEP, -1, 2**64), np.uint64)
        factors[0] = 1
        _powers[way] = np.cumprod(factors)
    return _powers[way][:n]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of each text in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts with about ``limit`` bytes, so memory does not follow the batch size."""
    _, bounds = buffers(column) if len(column) else (None, np.zeros(1, np.int64))
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def word_bounds(data: np.ndarray, bounds: np.ndarray, signs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in ``data``; words never reach across ``bounds``.

    Without ``signs``, ASCII characters other than letters and digits part words as blanks do.
    """
    blank = (_IS_BLANK if signs else _IS_SIGN)[data]
    before, after = np.empty_like(blank), np.empty_like(blank)
    before[:1], after[-1:] = True, True
    before[1:], after[:-1] = blank[:-1], blank[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner], after[inner - 1] = True, True
    return np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_HASH_LOWER if lower else _BYTE_HASH)[data] * _power("up", len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words in them."""
    data, bounds = buffers(column)
    starts, ends = word_bounds(data, bounds)
    return spans_hash(data, starts, ends, lower), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs in them.

    A text with fewer words has its whole sequence as its only run; a text without words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k : k + len(words)] * weights[k]
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    keep = left >= size
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        begin, n = first[d], counts[d]
        total[begin] = (words[begin : begin + n] * weights[:n]).sum(dtype=np.uint64) + np.uint64(n)
        keep[begin] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[first]
