"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

Word separators are single bytes in UTF-8, so words are found and hashed with
array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
MULTIPLIERS = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_classes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A lower-casing table for A-Z and the table of bytes that belong to words."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(separators, dtype=np.uint8)] = False
    return lower, inside


#: Words separated by blanks and control white space.
SPACED = byte_classes(b" \t\n\x0b\x0c\r")
#: Words of lower-case letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_classes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


@dataclass
class Words:
    """Words of consecutive rows: row ``i`` has the words ``first[i]`` to ``first[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, where row ``i``
    lies from ``rows[i]`` to ``rows[i + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``limit`` bytes.

    Yields first row, end row, the bytes, and the rows' offsets in them. A row
    is never cut; null counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hash_words(data: np.ndarray, rows: np.ndarray, classes: tuple[np.ndarray, np.ndarray]) -> Words:
    """Find and hash the lower-cased words of rows that lie one after another in ``data``."""
    lower, inside = classes
    text = lower[data]
    size = len(text)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(rows), np.int64), none, none, rows, data)
    member = inside[text]
    opens, closes = member.copy(), member.copy()
    opens[1:] &= ~member[:-1]
    closes[:-1] &= ~member[1:]
    edges = rows[:-1][rows[1:] > rows[:-1]]
    opens[edges] = member[edges]
    last = edges[edges > 0] - 1
    closes[last] = member[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(max(PIECE_BYTES, 1 << int(size).bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[text] * up[:size], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, rows), starts, ends, rows, data)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total += hashes[i : i + n] * MULTIPLIERS[i]
    return mixed(total)


def word_counts(column: pa.Array, classes: tuple[np.ndarray, np.ndarray] = SPACED) -> pa.Array:
    """The number of words in each text; null has none."""
    lower, inside = classes
    counts = [np.zeros(0, np.int64)]
    for _, _, data, rows in text_pieces(column):
        member = inside[lower[data]]
        opens = member.copy()
        opens[1:] &= ~member[:-1]
        edges = rows[:-1][rows[1:] > rows[:-1]]
        opens[edges] = member[edges]
        total = np.concatenate([[0], np.cumsum(opens)])
        counts.append(np.diff(total[rows]))
    return pa.array(np.concatenate(counts), pa.int64())
