"""Hashing of all words of many texts at once, on the bytes of Arrow columns.

A byte class table says what a word is: bytes of class 0 separate words, and a
word is a longest run of bytes of one other class within one text.  ASCII
letters are hashed in lower case.  Every word gets a 64-bit hash from prefix
sums of a polynomial over the bytes, so no Python code runs per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20  # texts hashed together; a longer text forms a block of its own
_ROWS_AT_ONCE = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)

_WHITE = [0x20, *range(0x09, 0x0E)]

# Words between white space.
SPACED = np.ones(256, np.uint8)
SPACED[_WHITE] = 0

# Runs of letters, digits and non-ASCII characters, and runs of symbols.
LETTERS_AND_SYMBOLS = np.full(256, 2, np.uint8)
LETTERS_AND_SYMBOLS[_WHITE] = 0
LETTERS_AND_SYMBOLS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1),
                     *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = 1

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s) for s in steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every span; values are small positive numbers."""
    n = len(values)
    power, inverse = _power_tables(max(n, 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as (first row, end row, bytes, byte offsets).

    NULL is read as the empty text.
    """
    for start in range(0, len(column), _ROWS_AT_ONCE):
        part = pc.fill_null(column[start:start + _ROWS_AT_ONCE].cast(pa.large_string()), "")
        _, where, values = part.buffers()
        offsets = np.frombuffer(where, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
        first = 0
        while first < len(part):
            end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            end = min(max(end, first + 1), len(part))
            yield (start + first, start + end, data[offsets[first]:offsets[end]],
                   offsets[first:end + 1] - offsets[first])
            first = end


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each text's first word).

    The second array has one more entry than there are texts: text i has the
    words ``hashes[first[i]:first[i + 1]]``.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = classes[data]
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[offsets < n]] = True
    edges = np.flatnonzero(edge)
    is_word = kind[edges] > 0
    starts, ends = edges[is_word], np.append(edges[1:], n)[is_word]
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):  # in pieces, as hashing takes several numbers per byte
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        a = starts[first]
        hashes[first:last] = hash_spans(_LOWER[data[a:ends[last - 1]]], starts[first:last] - a, ends[first:last] - a)
        first = last
    return hashes, np.searchsorted(starts, offsets)


def hash_runs(hashes: np.ndarray, length: int) -> list[np.ndarray]:
    """For 1 to ``length`` words in a row, the hashes of all such runs in order."""
    runs = [hashes]
    for n in range(1, length):
        runs.append(mix(runs[-1][:-1] * _BASE + hashes[n:]))
    return runs


def hash_pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with its successor; one entry fewer than words."""
    return hash_runs(hashes, 2)[1]
