"""Vectorised hashing of words and windows over Arrow text columns.

Everything here works on one Arrow batch inside a task: the bytes of all its
texts lie in one buffer, so words, word hashes and window hashes of thousands
of documents are found with a few numpy passes. Sums and products wrap at 64
bits, which makes the polynomial hashes exact Rabin-Karp hashes modulo 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; longer texts are cut at a separator, so memory does not grow with them.
PIECE = 1 << 19

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser, a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOW = _powers(_WORD_BASE, 4096)
_HIGH = _powers((_LOW[-1:] * _WORD_BASE)[0], 4096)


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = byte_class(b" \t\n\x0b\x0c\r")
AS_IS = np.arange(256, dtype=np.uint8)
#: A-Z mapped to a-z, all other bytes as they are.
LOWER = AS_IS.copy()
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null rows are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if buffers[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch, in text order; words of row i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITESPACE, fold: np.ndarray = AS_IS) -> Words:
    """Find and hash all words: runs of bytes outside `separator`, never across rows.

    `fold` maps bytes before hashing (LOWER makes the hashes blind to A-Z case).
    """
    parts, at = [], 0
    bounds = np.unique(offsets)
    while at < len(data):
        cut = min(at + PIECE, len(data))
        if cut < len(data):
            cut = _next_cut(data, bounds, cut, separator)
        parts.append(_piece_words(data, bounds, at, cut, separator, fold))
        at = cut
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def _next_cut(data: np.ndarray, bounds: np.ndarray, cut: int, separator: np.ndarray) -> int:
    """The first place from `cut` on that splits no word: a separator or the start of a row."""
    row = int(bounds[np.searchsorted(bounds, cut)])
    while cut < row:
        found = separator[data[cut : min(cut + PIECE, row)]]
        if found.any():
            return cut + int(found.argmax())
        cut += len(found)
    return row


def _piece_words(data, bounds, at, cut, separator, fold):
    piece = data[at:cut]
    inside = ~separator[piece]
    before = np.zeros(len(piece), bool)
    before[1:] = inside[:-1]
    rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, cut)] - at
    before[rows] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    after = np.zeros(len(piece), bool)
    after[:-1] = inside[1:]
    after[rows[rows > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    lead = starts[0]
    piece, inside = piece[lead:], inside[lead:]
    begins = starts - lead
    place = np.arange(len(piece)) - np.repeat(begins, np.diff(begins, append=len(piece)))
    terms = BYTE_CODES[fold[piece]]
    terms *= _LOW[place & 4095]
    if (ends - starts).max() > 4096:
        terms *= _HIGH[(place >> 12) & 4095]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, begins)), starts + at, ends + at


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every `size` consecutive symbols, len(symbols) - size + 1 in all.

    A window's hash is built from two shorter ones, so the cost grows with log(size).
    """
    if len(symbols) < size:
        return np.zeros(0, np.uint64)
    whole, whole_size = None, 0
    power, block, block_size = np.array([_WINDOW_BASE]), symbols, 1
    while True:
        if size & block_size:
            if whole is None:
                whole = block
            else:
                n = len(symbols) - whole_size - block_size + 1
                whole = whole[:n] * power + block[whole_size : whole_size + n]
            whole_size += block_size
        if whole_size == size:
            return mix(whole)
        block = block[:-block_size] * power + block[block_size:]
        power = power * power
        block_size *= 2


def starts_within(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of the window starts 0 .. total - size lie wholly within one row."""
    n = max(0, total - size + 1)
    inside = np.ones(n + size, bool)
    for back in range(1, size):
        crossing = first[1:-1] - back
        inside[crossing[crossing >= 0]] = False
    return inside[:n]


def batches_of(column: pa.Array, most_bytes: int = 1 << 20):
    """Slices (start, stop) of a text column that hold about `most_bytes` each, one row at least."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield at, min(stop, len(column))
        at = stop
