"""Approximate profiles for corpora too large for exact per-value counts.

These jobs never build the exact value-count table: distinct counts come
from HyperLogLog++ sketches, quantiles from Greenwald-Khanna summaries and
heavy hitters from frequent-items sketches, so the data crossing the
shuffle is bounded per group instead of growing with the distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import strip
from cellsmith.operators import ranking as R
from cellsmith.operators import requests as Q
from cellsmith.operators import sketches as K
from cellsmith.plans.complaints import current_requests
from cellsmith.plans.corpus import Corpus

KEYS = ["dataset", "position"]


def approx_distinct_values(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact cell count and estimated distinct raw values per column."""
    cells = Corpus(spark, folder).parsed.cells()
    return K.approx_distinct(cells, KEYS, "value", rsd).select(
        "dataset", F.col("position").cast("int").alias("position"), "n_cells",
        "n_distinct_estimate")


def approx_frequent_values(spark: SparkSession, folder: str, support: float = 0.01,
                           epsilon: float = 0.0005) -> DataFrame:
    """Values holding at least ``support`` of a column's cells, with counts
    within ``epsilon`` of the column."""
    cells = Corpus(spark, folder).parsed.cells()
    est = K.frequent_items(cells, KEYS, "value", epsilon, int(1 / (support - epsilon)) + 1)
    return (est.where(F.col("n_estimate") >= (support - epsilon) * F.col("n_total"))
            .select("dataset", F.col("position").cast("int").alias("position"), "value",
                    "n_estimate"))


def approx_numeric_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of integer and real cells per column."""
    cells = Corpus(spark, folder).parsed.cells()
    t = rules.value_type(F.col("value"))
    nums = (cells.where(t.isin(rules.INTEGER, rules.REAL))
            .select(*KEYS, strip(F.col("value")).cast("double").alias("x")))
    return K.approx_quantiles(nums, KEYS, "x", (0.25, 0.5, 0.75), accuracy).select(
        "dataset", F.col("position").cast("int").alias("position"), "n", "q25", "q50", "q75")


def approx_complaint_top3_by_zip(spark: SparkSession, folder: str,
                                 epsilon: float = 0.004) -> DataFrame:
    """Top three complaint types per (year, ZIP) from frequent-items sketches."""
    r = Q.ranked_requests(current_requests(spark, folder, ["created_date", "complaint_type", "incident_zip"]))
    zips = Q.zip_domain(spark)
    kept = (r.where(Q.in_years(F.col("year")))
            .join(F.broadcast(zips), r["incident_zip"] == zips["zip"])
            .select("year", "zip", "complaint_type"))
    est = K.frequent_items(kept, ["year", "zip"], "complaint_type", epsilon, 20)
    ranked = R.top_k(est.withColumnRenamed("n_estimate", "n"), ["year", "zip"],
                     [F.desc("n"), F.asc("complaint_type")], 3)
    wide = R.to_wide(ranked, ["year", "zip"], 3, "complaint_type", "n")
    totals = kept.groupBy("year", "zip").agg(F.count(F.lit(1)).cast("long").alias("total"))
    return totals.join(wide, ["year", "zip"], "left").select(
        F.col("year").cast("int").alias("year"), "zip", "total",
        *[c for i in range(1, 4) for c in (F.col(f"item_{i}"),
                                           F.col(f"n_{i}").cast("long").alias(f"n_{i}"))])
