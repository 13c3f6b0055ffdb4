"""Profiling and semantic typing of the service-request feed's own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import profile as P
from cellsmith.operators import requests as Q
from cellsmith.operators import semantic as S
from cellsmith.plans.complaints import current_requests
from cellsmith.plans.semantic import dictionary
from cellsmith.sources.tables import read_table


def as_text(df: DataFrame, name: str) -> F.Column:
    """A column rendered as text the way the profile reads it."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype.startswith("timestamp"):
        # the plain cast keeps the stored clock time; formatting would pass through the session's zone
        text = c.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return c.cast("string")


def table_cells(df: DataFrame, null_as: str | None = "") -> DataFrame:
    """Unpivot every column into ``position, column_name, value`` text cells."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                               (F.coalesce(as_text(df, c), F.lit(null_as)) if null_as is not None
                                else as_text(df, c)).alias("value"))
                      for i, c in enumerate(df.columns)])
    return df.select(F.inline(cells))


def request_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, non-empty and distinct counts, key candidacy and frequent
    values of every column of the feed, every row counted."""
    feed = read_table(spark, folder, "service_requests")
    cells = table_cells(feed).withColumn("dataset", F.lit("service_requests"))
    counts = P.value_counts(cells)
    columns = spark.createDataFrame(
        [("service_requests", i + 1, c) for i, c in enumerate(feed.columns)],
        "dataset string, position int, column_name string")
    n_rows = feed.agg(F.count(F.lit(1)).alias("n_records")).withColumn(
        "dataset", F.lit("service_requests"))
    prof = P.column_profiles(columns, counts, n_rows, 5)
    return prof.select("position", "column_name", "n_non_empty", "n_empty", "n_distinct",
                       "is_key", "frequent_values")


def request_feed_semantic_types(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic histogram and predicted type of each text column of the feed."""
    cur = current_requests(spark, folder, Q.TEXT_COLUMNS).select(*Q.TEXT_COLUMNS)
    cells = table_cells(cur, null_as=None).where(F.col("value").isNotNull())
    counts = P.value_counts(cells, keys=["column_name"])
    typed = S.typed_values(counts, dictionary(spark, folder))
    pred = S.predictions(S.histograms(typed, ["column_name"]), ["column_name"])
    names = spark.createDataFrame([(c,) for c in Q.TEXT_COLUMNS], "column_name string")
    return names.join(pred, "column_name", "left").select(
        "column_name",
        F.coalesce("histogram", F.array().cast(S.HISTOGRAM_TYPE)).alias("histogram"),
        "prediction_type")
