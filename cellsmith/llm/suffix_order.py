"""Repeated windows of many byte strings, from their suffixes in order by induced sorting.

Suffixes are ordered by their first ``WINDOW`` bytes. Only the seeds are compared: suffixes
smaller than the next one but not than the previous one. All others are induced from them in two
passes over buckets by first byte. A bucket is a queue that gets its entries in their order; an
entry carries its suffix and the length of the prefix that it shares with the entry before it.
Taking a suffix from its queue puts the one before it in the text, which is one byte longer,
into that one's queue, and shared prefixes grow by that byte.

Queues beyond ``MEMORY_ENTRIES`` entries wait in an unnamed file of the task, as Spark's own
spills do, and the arrays of texts beyond ``MEMORY_BYTES`` are mapped to such files.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

WINDOW = 100
MEMORY_ENTRIES = 48 << 20
MEMORY_BYTES = 192 << 20

_ENTRY = np.dtype([("at", np.int64), ("shared", np.uint8)])
_SYMBOLS = 6  # bytes in a seed's name, each with one bit for its kind


def disk_array(size: int, kind: type) -> np.ndarray:
    """An array of zeros, in a file without name if it is large."""
    if size * np.dtype(kind).itemsize <= MEMORY_BYTES:
        return np.zeros(size, kind)
    with tempfile.TemporaryFile() as file:
        file.truncate(size * np.dtype(kind).itemsize)
        return np.memmap(file, kind, "r+", shape=(size,))


class Buckets:
    """First-in, first-out queues of suffixes by first byte."""

    def __init__(self) -> None:
        self.waiting: dict[int, list] = defaultdict(list)
        self.held = 0
        self.file = None

    def put(self, byte: int, at: np.ndarray, shared: np.ndarray) -> None:
        self.held += len(at)
        if self.held <= MEMORY_ENTRIES:
            self.waiting[byte].append((at, shared))
            return
        self.held -= len(at)
        self.file = self.file or tempfile.TemporaryFile()
        entries = np.empty(len(at), _ENTRY)
        entries["at"], entries["shared"] = at, shared
        self.waiting[byte].append((self.file.seek(0, 2), len(at)))
        self.file.write(entries.tobytes())

    def take(self, byte: int) -> tuple[np.ndarray, np.ndarray]:
        """All entries of a queue, which is empty afterwards."""
        parts = []
        for at, shared in self.waiting.pop(byte, ()):
            if isinstance(at, int):
                self.file.seek(at)
                entries = np.frombuffer(self.file.read(shared * _ENTRY.itemsize), _ENTRY)
                at, shared = entries["at"], entries["shared"]
            else:
                self.held -= len(at)
            parts.append((at, shared))
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint8)
        return tuple(np.concatenate(x) for x in zip(*parts)) if len(parts) > 1 else parts[0]


class Suffixes:
    """The suffixes of texts laid out one after the other, each ended by a zero; no byte is zero."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        size = len(text)
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        lengths = np.diff(np.append(starts, size))
        firsts = text[starts]
        rising = np.append(firsts[:-1] < firsts[1:], True)  # smaller than the next suffix
        self.rising = disk_array(size, np.bool_)
        self.rising[:] = np.repeat(rising, lengths)
        seeds = starts[1:][rising[1:] & ~rising[:-1]]
        self.ends = np.flatnonzero(text == 0)
        self.seeds = seeds[text[seeds] > 0]

    def word(self, at: np.ndarray) -> np.ndarray:
        """Eight bytes from each place on."""
        padded = self.__dict__.setdefault("_padded", np.concatenate([self.text, np.zeros(WINDOW + 8, np.uint8)]))
        return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(padded) - 7,), (1,))[at]

    def shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each two suffixes, up to ``WINDOW``."""
        out = np.minimum(self.room(one), self.room(other))
        left = np.arange(len(one))
        for done in range(0, WINDOW, 8):
            differs = self.word(one[left] + done) ^ self.word(other[left] + done)
            apart = differs != 0
            lowest = differs[apart] & (~differs[apart] + np.uint64(1))
            same = np.frexp(lowest.astype(float))[1].astype(np.int64) - 1 >> 3
            out[left[apart]] = np.minimum(out[left[apart]], done + same)
            left = left[~apart]
            left = left[out[left] > done + 8]
            if not len(left):
                break
        return out.astype(np.uint8)

    def room(self, at: np.ndarray) -> np.ndarray:
        """Bytes up to the end of the text, up to ``WINDOW``."""
        return np.minimum(self.ends[np.searchsorted(self.ends, at)] - at, WINDOW)

    def sorted_seeds(self) -> np.ndarray:
        """Seeds by their first ``WINDOW`` bytes: pieces between them get names, and names are doubled."""
        marks = np.sort(np.concatenate([self.seeds, self.ends]))
        gaps = np.diff(np.append(marks, len(self.text)))
        parts = -(-gaps // (_SYMBOLS - 1))
        first = np.cumsum(parts) - parts
        at = np.repeat(marks, parts) + (np.arange(parts.sum()) - np.repeat(first, parts)) * (_SYMBOLS - 1)
        width = np.diff(np.append(at, len(self.text)))
        name = np.zeros(len(at), np.int64)
        last = len(self.text) - 1
        for i in range(_SYMBOLS):
            here = np.minimum(at + i, last)
            name = (name << 9) | np.where(i <= width, self.text[here].astype(np.int64) << 1 | self.rising[here], 0)
        end = self.text[at] == 0
        name[end] = np.arange(end.sum()) - (1 << 62)  # every end is different, and smaller than any text
        rank = np.zeros(len(at), np.int64)
        left, key, step = np.arange(len(at)), name, 0
        while len(left):
            by = np.argsort(key)
            left, key = left[by], key[by]
            new = np.append(True, key[1:] != key[:-1])
            # a rank is the number of seeds before the group of equal ones
            base = rank[left]
            index = np.arange(len(left))
            places = np.maximum.accumulate(np.where(new, index, 0))
            rank[left] = base + places - np.maximum.accumulate(np.where(np.append(True, base[1:] != base[:-1]), index, 0))
            step = 2 * step or 1
            if step >= WINDOW // 2 + _SYMBOLS:
                break
            left = left[~(new & np.append(new[1:], True))]
            key = rank[left] << 32 | rank[np.minimum(left + step, len(rank) - 1)]
        seeds = first[self.text[marks] > 0]
        return at[seeds[np.argsort(rank[seeds], kind="stable")]]


class _Inducer:
    """Puts the suffixes before those taken into their queues, with the prefixes they share."""

    def __init__(self, suffixes: Suffixes, rising: bool) -> None:
        self.suffixes, self.rising = suffixes, rising
        self.queues = Buckets()
        self.least = np.zeros(256, np.uint8)  # shared by all taken since a queue's last entry
        self.used = np.zeros(256, bool)

    def take(self, at: np.ndarray, shared: np.ndarray) -> None:
        before = at - 1
        fits = np.flatnonzero((at > 0) & (self.suffixes.rising[before] == self.rising))
        byte = self.suffixes.text[before[fits]]
        fits, byte = fits[byte > 0], byte[byte > 0]
        by = np.argsort(byte, kind="stable")
        fits, byte = fits[by], byte[by]
        falling = np.minimum.accumulate(shared)
        cuts = np.flatnonzero(np.diff(byte, prepend=0))
        grown = np.zeros(len(fits), np.int64)
        if len(fits):
            grown[1:] = range_minima(shared, fits[:-1] + 1, fits[1:])
            heads = byte[cuts]
            grown[cuts] = np.minimum(self.least[heads], falling[fits[cuts]])
            grown += 1
            grown[cuts[~self.used[heads]]] = 0
        np.minimum(grown, WINDOW, out=grown)
        self.least = np.minimum(self.least, falling[-1])
        for start, end in zip(cuts, [*cuts[1:], len(fits)]):
            self.queues.put(int(byte[start]), before[fits[start:end]], grown[start:end].astype(np.uint8))
            rest = shared[fits[end - 1] + 1 :]
            self.least[byte[start]] = rest.min() if len(rest) else WINDOW
        self.used[byte[cuts]] = True


def range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value from each start to its end, both included; where the end is earlier, anything."""
    size = np.maximum(end - start + 1, 1)
    level = np.frexp(size.astype(float))[1] - 1
    out = np.empty(len(start), values.dtype)
    row = values
    for k in range(int(level.max(initial=0)) + 1):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(row[np.minimum(start[own], len(row) - 1)], row[np.maximum(end[own] - (1 << k) + 1, 0)])
        row = np.minimum(row[: -(1 << k)], row[1 << k :]) if len(row) > 1 << k else row
    return out


def repeated_windows(text: np.ndarray) -> np.ndarray:
    """Places at which ``WINDOW`` bytes start that also start at an earlier place.

    ``text`` holds the texts one after the other, each ended by a zero; windows don't cross ends.
    """
    marks = disk_array(len(text), np.bool_)
    if not len(text):
        return marks
    suffixes = Suffixes(text)
    seeds = suffixes.sorted_seeds()
    shared = np.append(np.zeros(1, np.uint8), suffixes.shared(seeds[:-1], seeds[1:])) if len(seeds) else np.zeros(0, np.uint8)
    bounds = np.searchsorted(text[seeds], np.arange(257))
    none = np.zeros(0, np.int64)

    # upwards: suffixes larger than the next one, from the seeds and from each other
    falling, kept = _Inducer(suffixes, False), Buckets()
    falling.take(suffixes.ends, np.zeros(len(suffixes.ends), np.uint8))
    for byte in range(1, 256):
        last = none
        while len((entry := falling.queues.take(byte))[0]):
            kept.put(byte, *entry)
            falling.take(*entry)
            last = entry[0][-1:]
        own = slice(bounds[byte], bounds[byte + 1])
        if len(at := seeds[own]):
            common = shared[own].copy()
            common[0] = suffixes.shared(last, at[:1])[0] if len(last) else 0
            falling.take(at, common)

    # downwards: the others, from the largest on
    rising = _Inducer(suffixes, True)
    for byte in range(255, 0, -1):
        parts = []
        while len((entry := rising.queues.take(byte))[0]):
            parts.append(entry)
            rising.take(*entry)
        at, common = kept.take(byte)
        if len(at):
            at, common = at[::-1], np.append(np.zeros(1, np.uint8), common[:0:-1])
            if parts:
                common[0] = suffixes.shared(parts[-1][0][-1:], at[:1])[0]
            parts.append((at, common))
            rising.take(at, common)
        if parts:
            at, common = (np.concatenate(x) for x in zip(*parts))
            same = common >= WINDOW
            some = np.flatnonzero(same | np.append(same[1:], False))
            if len(some):
                at, groups = at[some], np.flatnonzero(~same[some])
                marks[at] = True
                marks[np.minimum.reduceat(at, groups)] = False
    return marks
