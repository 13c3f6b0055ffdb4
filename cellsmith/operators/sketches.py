"""Approximate aggregates with stated error bounds.

* Distinct counts: Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Spark's Greenwald-Khanna summary (``percentile_approx``), which
  returns actual input values with rank error at most ``n / accuracy``.
* Frequent items: Spark's frequent-items sketch (``approx_top_k``). Tasks reduce
  their share of a group to one sketch of bounded size, and only sketches cross
  the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(cells: DataFrame, keys: Sequence[str], value: str = "value",
                    rsd: float = 0.01) -> DataFrame:
    """Exact cell counts and an HLL++ distinct estimate per group."""
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_cells"),
        F.approx_count_distinct(value, rsd).cast("double").alias("n_distinct_estimate"))


def approx_quantiles(values: DataFrame, keys: Sequence[str], x: str,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per group (``q25``, ``q50`` ...)."""
    q = F.percentile_approx(x, list(probabilities), accuracy)
    out = values.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, keys: Sequence[str], item: str, epsilon: float,
                   most: int) -> DataFrame:
    """The ``most`` most frequent items per group, counted within ``epsilon * N``.

    Returns ``keys, item, n_estimate, n_total`` for groups of ``n_total`` rows, the
    exact size. The sketch keeps enough counters that its error, 3.5 / counters of
    the group, stays within ``epsilon``; smaller groups are counted exactly.
    """
    counters = max(most, math.ceil(3.5 / epsilon))
    sketch = F.call_function("approx_top_k", F.col(item), F.lit(most), F.lit(counters))
    top = df.groupBy(*keys).agg(sketch.alias("_top"), F.count(F.lit(1)).cast("long").alias("n_total"))
    return (top.select(*keys, "n_total", F.explode("_top").alias("_t"))
            .select(*keys, F.col("_t.item").alias(item),
                    F.col("_t.count").cast("long").alias("n_estimate"), "n_total"))
