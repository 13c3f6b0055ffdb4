"""Benchmark items that leaked into documents, found by rare n-grams and local alignment.

Word pairs of the items seed the search, except each item's pairs that most other items
share. Smith-Waterman alignment of the item with the document's words then scores verbatim,
edited and paraphrased copies. No copy is missed: an alignment that scores enough leaves a
certain number of the item's pairs intact, close together, and only places with fewer are
left out. How frequent a pair is in documents plays no part, because many copies of an item
would make its own pairs frequent.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.llm.texts import SequenceHashes, hash_words, text_slices
from cellsmith.sources.tables import read_table

#: Share of an item's best possible alignment score from which a document counts as leaking it.
LEAK_SCORE = 0.6
#: Items held in memory at once; more items take further passes over the documents.
BLOCK_ITEMS = 20_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def fold_words(text: str | bytes | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation parts words."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_FOLD).split()


def align(item: np.ndarray, words: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences as a share of the item's best possible score.

    An equal word scores 2, a different, missing or extra one -1.
    """
    steps = np.arange(len(words) + 1, dtype=np.float32)
    above, best = np.zeros(len(words) + 1, np.float32), 0.0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(words == word, 2, -1), above[1:] - 1)
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + steps) - steps
        best = max(best, float(above.max()))
    return best / (2 * len(item))


class Items:
    """Benchmark items of one block: their words, and which items have each seed.

    An alignment with ``m`` equal words and ``g`` others scores ``2m - g``, and has at most ``g + 1``
    runs of equal words. With a score of ``2 * least * n`` or more for ``n`` words, at least
    ``(2 * least - 1) * n - 1`` pairs lie within runs, and it spans at most ``(3 - 2 * least) * n`` words
    of the document. Where that bound is no pair, single words are the seeds, ``least * n`` of them.
    """

    def __init__(self, rows: list[tuple[int, str | None]], least: float = LEAK_SCORE) -> None:
        self.ids, self.words, self.counts = [], [], []
        for item, text in rows:
            words = hash_words(np.array([*fold_words(text), b""], object)[:-1])
            if len(words):
                self.ids.append(item)
                self.words.append(words)
                self.counts.append(np.unique(words, return_counts=True))
        sizes = np.array([len(words) for words in self.words], np.int64)
        self.span = np.ceil((3 - 2 * least) * sizes).astype(np.int64)
        pairs = [math.ceil((2 * least - 1) * n - 1 - 1e-9) for n in sizes.tolist()]
        self.need = np.array([p if p > 0 else max(1, math.ceil(least * n - 1e-9)) for p, n in zip(pairs, sizes.tolist())], np.int64)
        grams = [SequenceHashes(words).windows(2 if p > 0 else 1) for words, p in zip(self.words, pairs)]
        widths = np.array([2 if p > 0 else 1 for p in pairs], np.int64)
        holders = Counter(gram for own in grams for gram in set(own.tolist()))
        seeds = {1: [], 2: []}
        for i, own in enumerate(grams):
            spare = int(self.need[i] - 1) // 2
            for gram, places in sorted(Counter(own.tolist()).items(), key=lambda x: (-holders[x[0]], x)):
                if places <= spare and holders[gram] > 1:
                    spare -= places
                    self.need[i] -= places
                else:
                    seeds[int(widths[i])].append((gram, i))
        #: by number of words: the seeds in order, where each one's items begin, and these items
        self.seeds = {}
        for width, own in seeds.items():
            if own:
                own.sort()
                known, begin = np.unique(np.array([gram for gram, _ in own], np.uint64), return_index=True)
                self.seeds[width] = known, np.append(begin, len(own)), np.array([i for _, i in own], np.int64)

    def shared(self, item: int, words: np.ndarray) -> int:
        """How many words of the item are among these, repeated ones as often as in both."""
        own, counts = self.counts[item]
        at = np.minimum(np.searchsorted(own, words), len(own) - 1)
        return int(np.minimum(np.bincount(at[own[at] == words], minlength=len(own)), counts).sum())


def _candidates(batch: pa.RecordBatch, items: Items, doc_id: str, text: str):
    """Per document, item and place with enough seeds: the document's words around them."""
    texts = [fold_words(t) for t in batch.column(text).cast(pa.large_binary()).to_pylist()]
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.empty(counts.sum(), object)
    words[:] = [word for found in texts for word in found]
    hashes = hash_words(words)
    ends = np.cumsum(counts)
    sequence = SequenceHashes(hashes)
    for width, (seeds, begin, holders) in items.seeds.items():
        grams = sequence.windows(width)
        seed = np.minimum(np.searchsorted(seeds, grams), len(seeds) - 1)
        at = np.flatnonzero(seeds[seed] == grams)
        owner = np.searchsorted(ends, at, side="right")
        inside = at + width <= ends[owner]
        at, owner, seed = at[inside], owner[inside], seed[at[inside]]
        # one row for each place and each item that has its seed
        n = begin[seed + 1] - begin[seed]
        item = holders[np.repeat(begin[seed] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at, owner = np.repeat(at, n), np.repeat(owner, n)
        by = np.lexsort((at, item, owner))
        at, owner, item = at[by], owner[by], item[by]
        last = np.arange(len(at)) + items.need[item] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        close = (owner[first] == owner[last]) & (item[first] == item[last]) & (at[last] - at[first] <= items.span[item[first]])
        first, last = first[close], last[close]
        span = items.span[item[first]]
        low, high = at[last] - span, at[first] + span + width
        fresh = np.append(True, (owner[first[1:]] != owner[first[:-1]]) | (item[first[1:]] != item[first[:-1]]) | (low[1:] > high[:-1]))
        starts = np.flatnonzero(fresh[: len(first)])
        for a, b in zip(starts, np.append(starts[1:], len(first)) - 1):
            doc = owner[first[a]]
            start, end = max(low[a], ends[doc] - counts[doc]), min(high[b], ends[doc])
            yield batch.column(doc_id)[int(doc)].as_py(), int(item[first[a]]), hashes[start:end]


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", least: float = LEAK_SCORE) -> DataFrame:
    """Pairs (doc_id, item_id, score) of documents and the benchmark items they contain.

    ``score`` is the best alignment of the item within the document, at least
    ``least`` (more than 0.5). Null and empty texts match nothing. Items are read in blocks of bounded size, so each document is
    passed once per block.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    benchmark = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    out = spark.sql("SELECT 0L AS doc_id, 0L AS item_id, 0D AS score WHERE false")
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items([tuple(row) for row in own.distinct().collect()], least)
        if items.seeds:
            out = out.unionByName(_leaks_of(docs, items, least))
    return out.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _leaks_of(docs: DataFrame, items: Items, least: float) -> DataFrame:
    def search(batches):
        for batch in text_slices(batches):
            out = []
            for doc, item, words in _candidates(batch, items, "doc_id", "text"):
                own = items.words[item]
                if items.shared(item, words) >= least * len(own):  # else no alignment can score enough
                    score = align(own, words)
                    if score >= least:
                        out.append((doc, items.ids[item], score))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": [r[0] for r in out], "item_id": [r[1] for r in out], "score": [r[2] for r in out]},
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())]))

    return docs.mapInArrow(search, "doc_id long, item_id long, score double")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the alignment's score."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
