"""Words of whole texts as numpy arrays, hashed without a Python object per word.

A word is a run of characters other than the space and the five ASCII control characters
tab to carriage return.  Everything works on the UTF-8 bytes of an Arrow column, so the
result does not depend on the locale or on Unicode's idea of white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240917).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_SEGMENT = 1 << 18


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = 1 << int(n + 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_LETTERS, _WINDOWS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of multiply and xor-shift steps)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: byte ranges in ``data``, 64-bit hashes, and for text ``i``
    the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> slice:
        return slice(int(self.first[i]), int(self.first[i + 1]))


def _spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        part = data[low:int(ends[stop - 1])]
        up, down = _LETTERS.upto(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[e] - sums[s]) * down[s]
        at = stop
    return mix(out)


def _looked_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 bytes or booleans, faster."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def split_words(texts: pa.Array, lower: bool = False, spaces: np.ndarray = SPACES) -> Words:
    """The words of every text; a null text has none.  ``lower`` folds A-Z only.  ``spaces`` tells
    for every byte whether it stands between words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _looked_up(LOWER, data) if lower else data
    inside = _looked_up(~spaces, data)
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before[:-1] | cut[:-1]))
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:len(data)] = inside
    ends = np.flatnonzero(inside & (~after[1:] | cut[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _spans_hash(data, starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WINDOWS.upto(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into blocks of about ``limit`` bytes of text, so that working arrays stay
    small however long the rows are; one longer text makes a block of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of word hashes from ``starts`` to ``ends``, of any lengths."""
    up, down = _WINDOWS.upto(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts], 1) ^ mix((ends - starts).astype(np.uint64), 2)
