"""Words of texts and hashes of word sequences, computed for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batches, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``size`` bytes of text each.

    A single longer text forms a slice of its own, so memory follows the
    longest text instead of the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts as one array of bytes, and the number of words per text.

    Words are runs of anything but the space and the control characters 9 to 13.
    ``lower`` lower-cases A-Z. A null text has no words.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if text:
            found = (text.lower() if lower else text).split()
            counts[i] = len(found)
            words += found
    out = np.empty(len(words), object)
    out[:] = words
    return out, counts


def hash_words(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SequenceHashes:
    """Hashes of any run of consecutive items, from one pass over the items' own hashes."""

    def __init__(self, items: np.ndarray) -> None:
        self.size = len(items)
        up, self._down = _powers(1 << max(10, int(self.size).bit_length()))
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(items * up[: self.size], out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """One hash per run of ``width`` items, by the run's first item."""
        if self.size < width:
            return np.zeros(0, np.uint64)
        return (self._sums[width:] - self._sums[:-width]) * self._down[: self.size - width + 1]

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per run from ``start`` up to, not including, ``end``."""
        return (self._sums[end] - self._sums[start]) * self._down[start]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is unrelated to the input's."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    return x * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))
