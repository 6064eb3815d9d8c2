"""Words, shingles and n-grams of many texts at once, as 64-bit codes in NumPy arrays.

Python loops over words are the slow part of text jobs.  These helpers work on the bytes of a
whole Arrow batch: a word is a run of bytes other than space and 0x09-0x0D, its code depends on
its bytes alone, and no word or shingle crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes and rows of text that are worked on at once; a longer text is worked on alone.
CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 2000

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and keeps all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Like LOWER, and maps every ASCII byte that is no letter or digit to a space.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the table is kept and grows by doubling."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 4 * CHUNK_BYTES:
            _powers[int(base)] = table
    return table[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of up to CHUNK_ROWS rows of about ``size`` bytes."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, row + CHUNK_ROWS)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the range of its words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    ink = ~SPACES[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = ink[begins]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = ink[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each span of bytes; equal spans have equal codes wherever they stand."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_FACTOR, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def window_codes(data: np.ndarray, width: int) -> np.ndarray:
    """A code for the ``width`` bytes from each position on that has as many."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_FACTOR, len(data)), out=total[1:])
    codes = (total[width:] - total[:-width]) * _powers_of(_INVERSE, len(data) + 1 - width)
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0x9FB21C651E98DF25)
    return codes


def word_run_codes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A code for the ``width`` words from each start on, from the words' codes."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers_of(_FACTOR, len(words)), out=total[1:])
    return mix((total[starts + width] - total[starts]) * _powers_of(_INVERSE, len(words) + 1)[starts])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every word, and for each text the range of its words."""
    starts, ends, bounds = word_spans(data, offsets)
    return span_codes(data, starts, ends), bounds


def shingle_codes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words, and for each text the range of its runs.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    codes, factor = np.zeros(n, np.uint64), np.uint64(1)
    begins, ends = bounds[:-1], bounds[1:]
    short = np.flatnonzero((ends - begins < width) & (ends > begins))
    small = np.zeros(len(short), np.uint64)
    for i in range(width):
        codes += padded[i:i + n] * factor
        inside = begins[short] + i < ends[short]
        small += np.where(inside, padded[np.minimum(begins[short] + i, n)] * factor, np.uint64(0))
        factor = np.uint64(int(factor) * int(_FACTOR) % (1 << 64))
    codes[begins[short]] = small + (ends - begins)[short].astype(np.uint64)
    keep = np.ones(n, dtype=bool)
    for i in range(1, width):
        at = ends - i
        keep[at[at > begins]] = False
    before = np.concatenate([[0], np.cumsum(keep)])
    return mix(codes[keep]), before[bounds]


def distinct_by_text(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes of each text, and for each text their range."""
    parts = [np.unique(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])
