"""Texts of an Arrow batch as flat byte arrays, with words and hashes of many spans at once.

The functions work on blocks of whole texts of a few megabytes, so a task's memory follows
the block size or its longest text, never the batch. Hashes are polynomials over 64-bit
numbers with a final mixing step: equal spans always have equal hashes, and different spans
agree with odds of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 21
PIECE = 1 << 18
FOLD_AT = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(members: str) -> np.ndarray:
    """True for the bytes of the ASCII characters in ``members``."""
    table = np.zeros(256, bool)
    table[list(members.encode())] = True
    return table


def blocks(texts: pa.Array, limit: int = BLOCK) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, bounds) of runs of whole texts; text i of a run is bytes[bounds[i]:bounds[i + 1]]."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes unchanged."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): bytes of every word between ASCII white space, and each text's first word."""
    solid = ~byte_table(" \t\n\x0b\x0c\r")[data]
    before, after = np.roll(solid, 1), np.roll(solid, -1)
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span; ``starts`` and ``ends`` ascend."""
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, "right")))
        low, high = starts[first], ends[last - 1]
        powers = np.cumprod(np.full(high - low, BASE, np.uint64), dtype=np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(values[data[low:high]] * powers, dtype=np.uint64)]
        inverse = np.cumprod(np.r_[np.uint64(1), np.full(high - low, INVERSE, np.uint64)], dtype=np.uint64)
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mixed((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        first = last
    return out


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items."""
    n = max(0, len(items) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + items[i : i + n]
    return mixed(total)


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` items lies within one text; ``first`` as in ``word_spans``."""
    n = max(0, int(first[-1]) - length + 1)
    text_end = np.repeat(first[1:], np.diff(first))[:n]
    return np.flatnonzero(np.arange(n) + length <= text_end)


def sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``mask`` within each text."""
    return np.diff(np.r_[0, np.cumsum(mask, dtype=np.int64)][bounds])


def covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """Mask of the ``n`` items that lie in a run of ``length`` starting at some position of ``at``."""
    change = np.bincount(at, minlength=n + 1)[: n + 1] - np.bincount(at + length, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


class Tally:
    """Counts of numbers, folded together whenever many have gathered."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > FOLD_AT and len(self.keys) > 8:
            self.fold()

    def fold(self) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([np.empty(0, np.int64), *self.keys]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([np.empty(0), *self.counts]), len(keys)).astype(np.int64)
        self.keys, self.counts, self.size = [keys], [counts], len(keys)
        return keys, counts
