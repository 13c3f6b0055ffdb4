"""Grouped counts and top-k rankings, long and wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of events per combination of ``keys`` (map-side combined)."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, group: Sequence[str], order: Sequence, k: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``row_number``).

    The ``<= k`` filter right above the window lets Spark insert a partial
    group limit ahead of the shuffle, so a hot group ships at most ``k`` rows
    per map task.
    """
    if not group:
        raise ValueError("top_k ranks within groups; pass at least one grouping column")
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def to_wide(ranked: DataFrame, group: Sequence[str], k: int, item: str,
            count: str | None = None, item_name: str = "item_{}", count_name: str = "n_{}",
            rank: str = "rank") -> DataFrame:
    """Pivot ranks 1..k into columns; a missing rank is NULL."""
    aggs = []
    for i in range(1, k + 1):
        aggs.append(F.max(F.when(F.col(rank) == i, F.col(item))).alias(item_name.format(i)))
        if count:
            aggs.append(F.max(F.when(F.col(rank) == i, F.col(count))).alias(count_name.format(i)))
    return ranked.groupBy(*group).agg(*aggs)
