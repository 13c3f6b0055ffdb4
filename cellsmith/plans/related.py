"""Datasets whose records rise and fall with a complaint type, over ZIP codes and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import strip
from cellsmith.operators import requests as Q
from cellsmith.operators.joins import sized_broadcast
from cellsmith.plans.complaints import current_requests
from cellsmith.plans.corpus import Corpus

ZIP_CODE = r"^[0-9]{5}\z"
STARTS_WITH_DATE = "^[0-9]{2}/[0-9]{2}/[0-9]{4}"
#: Pairs of ZIP code and year over which counts are compared.
PLACES = (Q.ZIP_HIGH - Q.ZIP_LOW + 1) * (Q.LAST_YEAR - Q.FIRST_YEAR + 1)


def _reported(zip_code: str, year: str):
    return (F.col(zip_code).rlike(ZIP_CODE) & F.col(zip_code).between(str(Q.ZIP_LOW), str(Q.ZIP_HIGH))
            & Q.in_years(F.col(year)))


def records_by_place(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Records per ZIP code and year, for each ZIP and date column of a dataset.

    ``records``: dataset and fields; ``counts``: their value counts. At least half of the non-empty cells
    of a ZIP column are five digits, and of a date column start with a date.
    """
    value = strip(F.col("value"))
    share = lambda pattern: F.sum(F.when(value.rlike(pattern), F.col("n")).otherwise(0)) / F.sum("n") >= 0.5
    kinds = (counts.where(~value.isin("", "No Data")).groupBy("dataset", F.col("position").cast("int").alias("position"))
             .agg(share(ZIP_CODE).alias("is_zip"), share(STARTS_WITH_DATE).alias("is_date")))
    columns = (kinds.groupBy("dataset").agg(F.collect_list(F.when(F.col("is_zip"), F.col("position"))).alias("zips"),
                                            F.collect_list(F.when(F.col("is_date"), F.col("position"))).alias("dates"))
               .where("size(zips) > 0 and size(dates) > 0"))
    cell = lambda position: strip(F.element_at("fields", F.col(position)))
    year = F.when(cell("date_position").rlike(STARTS_WITH_DATE), F.substring(cell("date_position"), 7, 4)).cast("int")
    return (records.join(sized_broadcast(columns), "dataset")
            .select("dataset", "fields", "dates", F.explode("zips").alias("zip_position"))
            .select("dataset", "fields", "zip_position", F.explode("dates").alias("date_position"))
            .select("dataset", "zip_position", "date_position", cell("zip_position").alias("zip"), year.alias("year"))
            .where(_reported("zip", "year"))
            .groupBy("dataset", "zip_position", "date_position", "zip", "year").agg(F.count("*").alias("n")))


def _with_sums(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Each count as ``name``, with its group's sums as ``name``_all. A group has at most ``PLACES`` counts.

    Every group also gets a count of 0 in the first ZIP code and year, where it meets all other groups.
    """
    n = F.col("n").cast("double")
    first = F.struct(F.lit(str(Q.ZIP_LOW)).alias("zip"), F.lit(Q.FIRST_YEAR).alias("year"), F.lit(0).cast("bigint").alias("n"))
    varies = (F.count("*") < PLACES) | (F.min("n") < F.max("n"))
    return (counts.groupBy(*keys).agg(
                F.struct(F.sum("n").alias("total"), F.sum(n * n).alias("squares"), varies.alias("varies")).alias(f"{name}_all"),
                F.collect_list(F.struct("zip", "year", "n")).alias("places"))
            .select(*keys, f"{name}_all", F.inline(F.concat("places", F.array(first)))).withColumnRenamed("n", name))


def count_correlations(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Correlation of each dataset's records with each complaint type's requests.

    Both are counts ``n`` per ``zip`` and ``year``; missing ones are 0. The correlation is null if either
    side never varies.
    """
    columns = ["dataset", "zip_position", "date_position"]
    pairs = _with_sums(records, columns, "x").join(_with_sums(requests, ["complaint_type"], "y"), ["zip", "year"])
    spread = lambda s: PLACES * F.col(f"{s}_all.squares") - F.col(f"{s}_all.total").cast("double") ** 2
    together = PLACES * F.col("xy") - F.col("x_all.total").cast("double") * F.col("y_all.total")
    correlation = F.when(F.col("x_all.varies") & F.col("y_all.varies"), together / F.sqrt(spread("x")) / F.sqrt(spread("y")))
    return (pairs.groupBy(*columns, "complaint_type", "x_all", "y_all")
            .agg(F.sum(F.col("x").cast("double") * F.col("y")).alias("xy"))
            .select(*columns, "complaint_type", F.col("x_all.total").alias("n_records"), correlation.alias("correlation")))


def complaint_related_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """How far the records of each dataset rise and fall with each complaint type, to help explain changes."""
    corpus = Corpus(spark, folder)
    requests = (Q.ranked_requests(current_requests(spark, folder, ["created_date", "complaint_type", "incident_zip"]))
                .withColumnRenamed("incident_zip", "zip").where(_reported("zip", "year"))
                .groupBy("complaint_type", "zip", "year").agg(F.count("*").alias("n")))
    return count_correlations(records_by_place(corpus.parsed.kept_records().select("dataset", "fields"), corpus.value_counts()),
                              requests)
