"""Hard negatives for contrastive training, by a threshold join over an inverted index.

For every anchor and each of its nearest vectors of the same label (its positives), the
nearest vectors of other labels are sought whose score lies in a window just below the
positive's. Vectors are dealt into blocks, and each block of anchors meets each block of
vectors once, as a pair of numeric arrays.

Within a block the vectors are indexed by dimension, weakest dimensions first. A search has
a threshold, and the index leaves out each vector's leading dimensions as long as their norm
alone can't reach it. Scores are accumulated over the indexed dimensions; pairs that the norm
of the omitted part can't lift to the threshold are dropped, and the rest are completed. The
threshold is lowered until an anchor's windows are full or nothing below is wanted.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block, and anchors per block. A task holds one of each.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 16384
#: Thresholds as shares of the largest possible score of a block; the last admits every pair.
LEVELS = (0.6, 0.45, 0.3, 0.15, -1.0)
#: Steps in which leading dimensions are left out of the index.
STEP = 8
#: Anchors searched at a time.
_CHUNK = 256


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), sizes.max(initial=1)))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten()
    return out


class Index:
    """Vectors by dimension, without the leading dimensions that a threshold makes needless."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.cuts = np.arange(0, vectors.shape[1] + 1, STEP)
        self.norms = self.leading_norms(self.vectors)
        self.longest = np.sqrt((vectors**2).sum(axis=1)).max(initial=0)
        self._parts: dict[float, list[tuple[int, np.ndarray]]] = {}

    def leading_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norms of each vector's first dimensions, up to every cut."""
        sums = np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(vectors**2, axis=1)], axis=1)
        return np.sqrt(sums[:, self.cuts])

    def parts(self, level: float) -> list[tuple[int, np.ndarray]]:
        """Vectors by the number of cuts left out: as many as keep the leading norm below the level's share."""
        if level not in self._parts:
            cut = np.maximum((self.norms < level * self.longest).sum(axis=1) - 1, 0)
            self._parts[level] = [(c, np.flatnonzero(cut == c)) for c in np.unique(cut)]
        return self._parts[level]

    def search(self, queries: np.ndarray, level: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a query and a vector whose score is at least ``level`` times the product of the
        query's norm and the longest vector's: query, vector and score."""
        queries = queries[:, self.order]
        norms = self.leading_norms(queries)
        least = level * np.sqrt((queries**2).sum(axis=1)) * self.longest
        least -= 1e-9 * np.abs(least) + 1e-9  # norms are rounded
        found = []
        for cut, rows in self.parts(level):
            at = self.cuts[cut]
            scores = queries[:, at:] @ self.vectors[rows, at:].T
            query, row = np.nonzero(scores + norms[:, cut, None] * self.norms[rows, cut] >= least[:, None])
            score, row = scores[query, row], rows[row]
            if at:
                score += np.einsum("ij,ij->i", queries[query, :at], self.vectors[row, :at])
            kept = score >= least[query]
            found.append((query[kept], row[kept], score[kept]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


class Block:
    """A block of vectors with their ids and labels."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table.column("vec_id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.vectors = as_matrix(table.column("vector"))

    def widened(self, width: int) -> np.ndarray:
        return np.pad(self.vectors, ((0, 0), (0, width - self.vectors.shape[1])))

    @cached_property
    def index(self) -> Index:
        return Index(self.vectors)


def best_in_windows(anchors: Block, rows: Block, owner: np.ndarray, low: np.ndarray, high: np.ndarray,
                    count: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``count`` rows of each window: window, row and score.

    A window belongs to the anchor ``owner`` (sorted) and takes scores from ``low`` to ``high``, of other
    rows with the anchor's label (``same``) or of rows with another one.
    """
    width = max(anchors.vectors.shape[1], rows.vectors.shape[1])
    queries, rows.vectors = anchors.widened(width), rows.widened(width)
    most = np.sqrt((queries**2).sum(axis=1)) * rows.index.longest
    found, waiting = [], np.arange(len(owner))
    for level in LEVELS:
        still = []
        wanted = np.unique(owner[waiting])
        for own in np.split(wanted, range(_CHUNK, len(wanted), _CHUNK)):
            query, row, score = rows.index.search(queries[own], level)
            query = own[query]
            fits = (anchors.labels[query] == rows.labels[row]) == same
            fits &= anchors.ids[query] != rows.ids[row]
            query, row, score = query[fits], row[fits], score[fits]
            by = np.lexsort((rows.ids[row], -score, query))
            query, row, score = query[by], row[by], score[by]
            windows = waiting[np.isin(owner[waiting], own)]
            # an anchor's scores fall, so those of a window are a run of them
            begin, end = np.searchsorted(query, owner[windows]), np.searchsorted(query, owner[windows], "right")
            for window, a, b in zip(windows, begin, end):
                scores = -score[a:b]
                a, b = a + np.searchsorted(scores, -high[window]), a + np.searchsorted(scores, -low[window], "right")
                if b - a >= count or level * most[owner[window]] <= low[window] or level == LEVELS[-1]:
                    b = max(a, min(b, a + count))
                    found.append((np.full(b - a, window), row[a:b], score[a:b]))
                else:
                    still.append(window)
        waiting = np.array(still, int)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _positives(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = Block(anchors), Block(rows)
        n = len(anchors.ids) * bool(len(rows.ids))
        window, row, score = best_in_windows(anchors, rows, np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), count, True)
        return pa.table({"anchor_id": anchors.ids[window], "positive_id": rows.ids[row],
                         "positive_score": score.astype(np.int64)})
    return run


def _negatives(count: int, percent: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        owner = np.repeat(np.arange(anchors.num_rows), sizes := anchors.column("positives").combine_chunks().value_lengths().to_numpy())
        positives = anchors.column("positives").combine_chunks().flatten()
        anchors, rows = Block(anchors), Block(rows)
        if not len(rows.ids) or not sizes.sum():
            owner = owner[:0]
        ids, scores = (positives.field(name).to_numpy()[: len(owner)] for name in ("positive_id", "positive_score"))
        window, row, score = best_in_windows(anchors, rows, owner, -(-scores * percent // 100), scores, count, False)
        return pa.table({"anchor_id": anchors.ids[owner[window]], "positive_id": ids[window], "positive_score": scores[window],
                         "negative_id": rows.ids[row], "negative_score": score.astype(np.int64)})
    return run


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, each component ``x`` as floor(scale * x).

    Rows without label or vector, or with a component that is null or not finite, are left out.
    """
    x = F.col("vector").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.alias("vector"))
            .where(F.col("label").isNotNull() & F.col("vector").isNotNull() & ~odd)
            .withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double"))))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    Needs vec_id (unique), label and vector with whole numbers, as ``whole_vectors`` returns them.
    A score is an inner product, exact below 2**53; higher scores come first, then smaller ids. An
    anchor's positives are the first ``positives`` other rows of its label. For each, the first
    ``negatives`` rows of other labels are returned whose score is at least ``least_percent`` of the
    positive's, and at most the positive's (so there are none below a negative score). Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Shorter
    vectors count as if filled up with zeros.
    """
    anchors = vectors.where(is_anchor)
    n_rows, n_anchors = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = (1 + n // size for n, size in ((n_rows, BLOCK_ROWS), (n_anchors, BLOCK_ANCHORS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    dealt = vectors.select(own(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"), "*")

    def meet(anchors: DataFrame, work, schema: str) -> DataFrame:
        """Each block of anchors with each block of rows."""
        groups = anchors.select(own(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"),
                                *[F.col(c).alias(c) for c in anchors.columns])
        keys = ["anchor_block", "row_block"]
        return groups.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(work, schema)

    pair = "anchor_id long, positive_id long, positive_score long"
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (meet(anchors, _positives(positives), pair).withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= positives).groupBy("anchor_id")
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"),
                 _negatives(negatives, least_percent), pair + ", negative_id long, negative_score long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
