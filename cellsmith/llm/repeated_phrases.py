"""Removal of passages that occur more than once, located by Aho-Corasick automata.

Every window of ``WINDOW`` words has an anchor, its n-gram with the smallest hash,
so equal windows have equal anchors and neighbouring windows mostly share one.
Counting anchors instead of windows finds the stretches that may recur with a
fraction of the data; where texts around an anchor differ, single windows are
counted too. The recurring passages of each block of documents are compiled into
automata, which stream through the block and mark every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.texts import SequenceHashes, hash_words, mix, split_words, text_slices
from cellsmith.sources.tables import read_table, stored

WINDOW = 35
ANCHOR_WORDS = 6
#: Text per block of documents, which one task holds in memory with its automata.
BLOCK_BYTES = 6 << 20
#: Words of all passages in one automaton; more passages take further automata, and longer
#: passages are cut into overlapping pieces. An automaton knows a million different words at most.
AUTOMATON_WORDS = 800_000
PIECE_WORDS = 200_000

_NONE = np.zeros(0, np.int64)


def anchored_spans(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word, windows, anchor hash, hash of all words."""
    sequence = SequenceHashes(hashes)
    if len(hashes) < WINDOW:
        return _NONE, _NONE, _NONE, _NONE, _NONE
    grams = mix(sequence.windows(ANCHOR_WORDS))
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.flatnonzero(owner[: len(owner) - WINDOW + 1] == owner[WINDOW - 1 :])
    width = WINDOW - ANCHOR_WORDS + 1
    best = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)[start] + start
    first = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(owner[start], prepend=-1) != 0))
    n = np.diff([*first, len(start)])
    begin, anchor = start[first], best[first]
    whole = mix(sequence.runs(begin, begin + n + WINDOW - 1) + ((anchor - begin) * 64 + n).astype(np.uint64))
    text = owner[begin]
    return text, begin - (np.cumsum(counts) - counts)[text], n, grams[anchor].view(np.int64), whole.view(np.int64)


def _spans(batches):
    for batch in text_slices(batches):
        words, counts = split_words(batch.column("text"))
        text, *rest = anchored_spans(hash_words(words), counts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *map(pa.array, rest)],
                                         ["doc_id", "start", "n", "anchor", "whole"])


class _Block:
    """A block's documents as one sequence of words, and places given by document and word."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.combine_chunks()
        self.ids = docs.column("doc_id").to_numpy()
        texts = docs.column("text").combine_chunks()
        self.words, self.counts = split_words(texts)
        self.begin = np.cumsum(self.counts) - self.counts
        self.hashes = hash_words(self.words)
        self._order = np.argsort(self.ids)

    def windows(self, places: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """First word within the block, and document row, of every window of the places."""
        n = places.column("n").to_numpy()
        row = self._order[np.searchsorted(self.ids, places.column("doc_id").to_numpy(), sorter=self._order)]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(self.begin[row] + places.column("start").to_numpy(), n) + within, np.repeat(row, n)


def _window_hashes(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """The hash and place of every single window of the spans."""
    if not spans.num_rows:
        return pa.table({"window": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()),
                         "start": pa.array([], pa.int64())})
    block = _Block(docs)
    at, row = block.windows(spans)
    hashes = mix(SequenceHashes(block.hashes).windows(WINDOW)[at]).view(np.int64)
    return pa.table({"window": hashes, "doc_id": block.ids[row], "start": at - block.begin[row]})


def mark_passages(hashes: np.ndarray, counts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words lie in an occurrence of one of the passages, given by first word and end.

    Passages are compiled into automata of bounded size over their own words; all
    texts then run through each automaton.
    """
    marked = np.zeros(len(hashes), bool)
    pieces = np.maximum(1, -((WINDOW - 1 - (ends - starts)) // PIECE_WORDS))
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, ends = np.repeat(starts, pieces) + piece * PIECE_WORDS, np.repeat(ends, pieces)
    ends = np.minimum(ends, starts + PIECE_WORDS + WINDOW - 1)
    part = np.cumsum(ends - starts) // AUTOMATON_WORDS
    text_end = np.cumsum(counts)
    for shard in np.unique(part):
        own = np.flatnonzero(part == shard)
        known = np.unique(np.concatenate([hashes[starts[i] : ends[i]] for i in own]))
        code = np.searchsorted(known, hashes)
        found = known[np.minimum(code, len(known) - 1)] == hashes
        # one character per word: 1 for words of no passage, none from the surrogate range
        points = np.where(found, code + 2, 1)
        points = np.where(points >= 0xD800, points + 0x800, points).astype(np.uint32)
        letters = points.tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for i in own:
            automaton.add_word(letters[starts[i] : ends[i]])
        automaton.make_automaton()
        for end, n in zip(text_end, counts):
            for last, length in automaton.iter(letters, end - n, end) if n >= WINDOW else ():
                marked[last - length + 1 : last + 1] = True
    return marked


def _without_passages(docs: pa.Table, places: pa.Table) -> pa.Table:
    """The block's documents without any occurrence of the recurring passages."""
    block = _Block(docs)
    marked = np.zeros(len(block.words), bool)
    if places.num_rows:
        at, row = block.windows(places)
        at, first = np.unique(at, return_index=True)
        row = row[first]
        cut = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        starts, ends = at[cut], at[np.append(cut[1:], len(at)) - 1] + WINDOW
        marked = mark_passages(block.hashes, block.counts, starts, ends)
    kept, removed = [], []
    for begin, n in zip(block.begin, block.counts):
        gone = marked[begin : begin + n]
        kept.append(b" ".join(block.words[begin : begin + n][~gone]))
        removed.append(int(gone.sum()))
    return pa.table({"doc_id": pa.array(block.ids, pa.int64()), "n_words": pa.array(block.counts, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()),
                     "text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words that also starts anywhere else.

    Needs columns doc_id (unique whole numbers) and text; returns doc_id, n_words,
    n_removed and text, the kept words joined by single spaces. Windows are judged
    on the input, all copies are removed, and null texts count as empty.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES)).alias("block")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = docs.mapInArrow(_spans, "doc_id long, start long, n long, anchor long, whole long")
    anchors = (spans.groupBy("anchor")
               .agg(F.count("*").alias("copies"), (F.min("whole") != F.max("whole")).alias("mixed"))
               .where("copies > 1").select("anchor", "mixed"))
    spans = stored(spans.join(anchors, "anchor").select("doc_id", "start", "n", "mixed"), "phrase-spans")

    blocks = docs.select(block, "doc_id", "text").groupBy("block")
    mixed = spans.where("mixed").select(block, "doc_id", "start", "n")
    windows = blocks.cogroup(mixed.groupBy("block")).applyInArrow(
        _window_hashes, "window long, doc_id long, start long")
    recurring = windows.groupBy("window").agg(F.count("*").alias("copies")).where("copies > 1").select("window")
    places = (windows.join(recurring, "window").select(block, "doc_id", "start", F.lit(1).cast("long").alias("n"))
              .unionByName(spans.where("not mixed").select(block, "doc_id", "start", "n")))
    return blocks.cogroup(places.groupBy("block")).applyInArrow(
        _without_passages, "doc_id long, n_words long, n_removed long, text string")


def documents_without_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as parts of repeated passages, and a digest of the rest."""
    kept = remove_repeated_phrases(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
