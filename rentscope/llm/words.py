"""Words, lines and shingles of whole Arrow text columns, as 64-bit hashes.

Tokenising works on the column's bytes at once instead of on Python strings:
a word's hash is a difference of prefix sums, so a batch costs a few array
passes however many words it holds. Multi-byte characters need no decoding,
because every separator is an ASCII byte. Equal words always have equal
hashes, on every machine; different ones collide with probability 2**-64.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
PIECE = 1 << 17  # bytes hashed at a time, which bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def not_alphanumeric() -> bytes:
    """The ASCII bytes other than digits and letters."""
    return bytes(b for b in range(128) if not chr(b).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@cache
def _byte_values(lower: bool) -> np.ndarray:
    """A fixed pseudo-random value per byte; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    step = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(size, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the hash of every run of bytes other than
    ``separators``, in order, and the index of each row's first run (with one
    more entry for the end). Runs never cross rows."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values, found, places = _byte_values(lower), [], []
    low, size = 0, len(data)
    while low < size:
        high = min(size, low + PIECE)
        while high < size and inside[data[high - 1]]:  # end the piece at a separator
            tail = data[high : high + 4096]
            gaps = np.flatnonzero(~inside[tail])
            high += int(gaps[0]) + 1 if len(gaps) else len(tail)
        piece = data[low:high]
        word = inside[piece]
        new_row = np.zeros(len(piece) + 1, bool)
        new_row[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low] = True
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | new_row[1:-1]
        ends[:-1] &= ~word[1:] | new_row[1:-1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        room = 1 << max(16, int(len(piece) - 1).bit_length())
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * _powers(room, False)[: len(piece)], out=total[1:])
        found.append(mix((total[ends + 1] - total[begins]) * _powers(room, True)[begins]))
        places.append(begins + low)
        low = high
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring words; entry i starts at
    word i. Runs that would cross rows are included; callers slice by row."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * _U(_BASE) + hashes[k : k + count]
    return mix(out)


def shingle_sets(column: pa.Array, width: int, separators: bytes = WHITESPACE, lower: bool = True):
    """Yield each row's distinct ``width``-word shingles as a sorted array. A
    row with fewer words has its whole word sequence as its only shingle; a row
    without words, or NULL, has none."""
    hashes, first = split(*buffers(column), separators, lower)
    runs = windows(hashes, width)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= width:
            yield np.unique(runs[low : high - width + 1])
        else:
            yield windows(hashes[low:high], high - low) if high > low else hashes[:0]


def per_row(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``weights`` (256 small counts) over the bytes of each row."""
    out = np.zeros(len(offsets) - 1, np.int64)
    for low in range(0, len(data), PIECE):
        piece = weights[data[low : low + PIECE]].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(piece)])
        edges = np.clip(offsets - low, 0, len(piece))
        out += total[edges[1:]] - total[edges[:-1]]
    return out


def byte_set(characters: str | bytes) -> np.ndarray:
    """Weights for ``per_row`` that count the given ASCII characters."""
    out = np.zeros(256, np.uint8)
    out[list(characters.encode() if isinstance(characters, str) else characters)] = 1
    return out
