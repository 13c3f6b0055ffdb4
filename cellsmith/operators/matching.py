"""Approximate string matching against a dictionary, and cosine scoring.

Fuzzy matching cuts each dictionary term into one piece more than the edits allowed,
so every match contains one piece unchanged, moved by no more places than there are
edits.  Values are joined on such pieces (the dictionary side is small and broadcast
after a size check), and the candidates are verified with Spark's thresholded
``levenshtein``.  The result is exact, and no value is compared with every term.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsmith.operators.joins import sized_broadcast


def _piece(size: Column, piece: Column, n_pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a term with ``size`` characters."""
    start = F.floor(size * piece / n_pieces).cast("int")
    return start, F.floor(size * (piece + 1) / n_pieces).cast("int") - start


def term_pieces(terms: DataFrame, max_distance: int) -> DataFrame:
    """``term`` with its pieces as rows: size of the term, piece number and characters."""
    rows = terms.select("term", F.length("term").alias("size"),
                        F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece"))
    start, length = _piece(F.col("size"), F.col("piece"), max_distance + 1)
    return rows.select("term", "size", "piece", F.substring("term", start + 1, length).alias("characters"))


def value_pieces(values: DataFrame, max_distance: int) -> DataFrame:
    """``value`` with the places where a matching term's piece could stand in it."""
    own = F.length("value")
    moves = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    rows = values.select("value", F.explode(F.sequence(F.greatest(own - max_distance, F.lit(0)),
                                                       own + max_distance)).alias("size"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece"))
    start, length = _piece(F.col("size"), F.col("piece"), max_distance + 1)
    places = F.filter(F.transform(moves, lambda move: start + move),
                      lambda place: (place >= 0) & (place + length <= own))
    found = F.array_distinct(F.transform(places, lambda place: F.substring("value", place + 1, length)))
    return rows.select("value", "size", "piece", F.explode(found).alias("characters"))


def nearest_terms(values: DataFrame, terms: DataFrame, max_distance: int = 2) -> DataFrame:
    """Nearest dictionary term within ``max_distance`` edits for each value.

    ``values``: ``value``; ``terms``: ``term, semantic_type``.  Returns
    ``value, term, semantic_type, distance`` for values with a match, the
    nearest term first, ties by term.
    """
    max_len = terms.agg(F.max(F.length("term"))).first()[0] or 0
    vals = values.where(F.length("value") <= max_len + max_distance)
    pieces = sized_broadcast(term_pieces(terms.select("term"), max_distance))
    pairs = value_pieces(vals.select("value"), max_distance).join(pieces, ["size", "piece", "characters"])
    dist = F.levenshtein(F.col("value"), F.col("term"), max_distance)
    scored = pairs.select("value", "term", dist.alias("distance")).where(F.col("distance") >= 0)
    best = scored.groupBy("value").agg(F.min(F.struct("distance", "term")).alias("_b"))
    return (best.select("value", F.col("_b.term").alias("term"),
                        F.col("_b.distance").cast("int").alias("distance"))
            .join(terms.select("term", "semantic_type"), "term")
            .select("value", "term", "semantic_type", "distance"))


# ------------------------------------------------------------------ cosine

#: Prototypes that tasks hold in memory at once; more are scored in further blocks.
BLOCK_PROTOTYPES = 4096


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _whole(vector) -> bool:
    return bool(vector) and None not in vector


def _score_block(labels: list[int], prototypes: list[list[float] | None]) -> Callable[[Column], Column]:
    """A column function giving (cosine, -label) of the best prototype of one block.

    NULL, empty, NULL-holding, zero or mismatched-length vectors have cosine 0.
    """
    by_size: dict[int, list[int]] = {}
    for i, vector in enumerate(prototypes):
        if _whole(vector) and any(vector):
            by_size.setdefault(len(vector), []).append(i)
    sized = {}
    for size, members in by_size.items():
        matrix = np.array([prototypes[i] for i in members], float)
        others = min((labels[i] for i in set(range(len(labels))) - set(members)), default=None)
        order = np.argsort([labels[i] for i in members], kind="stable")
        sized[size] = (matrix / _lengths(matrix)[:, None])[order], np.array(labels)[members][order], others

    @F.arrow_udf("struct<cosine: double, negative: int>")
    def score(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        cosine, best = np.zeros(len(rows)), np.full(len(rows), min(labels))
        for size, (matrix, names, others) in sized.items():
            at = [i for i, row in enumerate(rows) if row is not None and len(row) == size and _whole(row) and any(row)]
            if not at:
                continue
            own = np.array([rows[i] for i in at], float)
            scores = own @ matrix.T / _lengths(own)[:, None]
            # equal up to rounding counts as a tie, which the smallest label wins
            top = (scores >= scores.max(axis=1, keepdims=True) - 1e-14).argmax(axis=1)
            value, name = scores[np.arange(len(at)), top], names[top]
            if others is not None:
                zero = (value < 0) | ((value == 0) & (others < name))
                value, name = np.where(zero, 0.0, value), np.where(zero, others, name)
            cosine[at], best[at] = value, name
        return pa.StructArray.from_arrays([pa.array(cosine), pa.array(-best, pa.int32())], ["cosine", "negative"])

    return score


def best_prototype(vectors: DataFrame, prototypes: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add ``best_label`` and ``cosine``: the prototype with the highest cosine,
    ties by label ascending; NULL when there are no prototypes.

    ``prototypes`` has one row per ``label`` with its vector. They are scored as
    matrix products in blocks of bounded size, without shuffling the vectors.
    """
    blocks = -(-prototypes.count() // BLOCK_PROTOTYPES)
    best = None
    for block in range(blocks):
        own = prototypes.where(F.pmod(F.xxhash64("label"), F.lit(blocks)) == block).select("label", vector).collect()
        if own:
            top = _score_block([row[0] for row in own], [row[1] for row in own])(F.col(vector))
            best = top if best is None else F.greatest(best, top)
    if best is None:
        return vectors.select("*", F.lit(None).cast("int").alias("best_label"),
                              F.lit(None).cast("double").alias("cosine"))
    return vectors.withColumn("_best", best).select(
        *vectors.columns, (-F.col("_best.negative")).cast("int").alias("best_label"), "_best.cosine")
