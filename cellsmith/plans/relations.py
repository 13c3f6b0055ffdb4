"""Reports on how columns relate: within a dataset, and between datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import strip
from cellsmith.operators import keys as K
from cellsmith.operators import relations as R
from cellsmith.plans.corpus import Corpus


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each dataset determine others, exactly or with how many exceptions.

    Finds redundant columns, and records that contradict the rest.
    """
    corpus = Corpus(spark, folder)
    return R.column_dependencies(corpus.parsed.kept_records().select("dataset", "fields"), corpus.value_counts())


def joinable_columns(spark: SparkSession, folder: str, min_share: float = 0.5) -> DataFrame:
    """Columns of different datasets where one holds at least ``min_share`` of the other's values.

    Values are stripped; blank cells and ``No Data`` are no values. ``other_is_key`` tells whether a
    join would find at most one record.
    """
    corpus = Corpus(spark, folder)
    # dealt by value once; neither removing repeats nor finding a value's columns shuffles them again
    values = (corpus.value_counts().select("dataset", F.col("position").cast("int").alias("position"), strip(F.col("value")).alias("value"))
              .where(~F.col("value").isin("", "No Data")).repartition("value").distinct())
    sizes = values.groupBy("dataset", "position").agg(F.count("*").alias("n_values"))
    columns = corpus.profiles().select("dataset", "position", "column_name", "is_key")
    other = columns.select(*[F.col(c).alias(f"other_{c}") for c in columns.columns])
    share = F.col("n_shared") / F.col("n_values")
    return (R.shared_values(values).join(sizes, ["dataset", "position"]).withColumn("share", share).where(share >= min_share)
            .join(columns, ["dataset", "position"]).join(other, ["other_dataset", "other_position"])
            .select("dataset", "position", "other_dataset", "other_position", "column_name", "other_column_name",
                    "n_values", "n_shared", "share", "other_is_key"))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest columns that together identify every record of a dataset, one row per such key.

    Where a single column does, these are the key candidates. A dataset with equal records has no key.
    """
    parsed = Corpus(spark, folder).parsed
    headers = parsed.headers.select("dataset", "header", F.col("n_columns").cast("int").alias("n"))
    found = K.composite_keys(parsed.kept_records().select("dataset", "fields"),
                             {r.dataset: r.n for r in headers.select("dataset", "n").toLocalIterator()})
    keys = spark.createDataFrame([(dataset, list(key)) for dataset, own in found.items() for key in own],
                                 "dataset string, positions array<int>")
    return headers.join(keys, "dataset").select(
        "dataset", "positions", F.transform("positions", lambda p: F.element_at("header", p)).alias("column_names"),
        F.size("positions").alias("n_columns"))
