"""Service-request feed: current state, event year, validation domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOROUGHS = ["MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND"]
FIRST_YEAR, LAST_YEAR = 2004, 2018
ZIP_LOW, ZIP_HIGH = 10000, 10292

REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "city", "borough", "location",
    "status", "resolution_description", "received_at",
]
TEXT_COLUMNS = REQUEST_COLUMNS[1:-1]


def latest_copies(feed: DataFrame, key: str = "unique_key", order: str = "received_at") -> DataFrame:
    """One row per key: the copy with the greatest ``order`` value.

    Written as a grouped ``max`` over a struct led by ``order`` rather than a
    ranking window, so partial aggregation collapses the copies of a key on
    the map side and a key re-sent many times costs one row per map task.
    Copies sharing key and ``order`` are identical, so the choice is unique.
    """
    others = [c for c in feed.columns if c not in (key, order)]
    latest = feed.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in others],
                         F.col(f"_r.{order}").alias(order)).select(*feed.columns)


def request_versions(feed: DataFrame) -> DataFrame:
    """Every state that a request has had, with the time it was valid and what changed.

    A copy that differs from the one before it, in order of arrival, starts a version; others only
    confirm it. ``valid_to`` is null for the last version. The copies of a request are sorted by
    Spark, on disk if need be, and read in order, so a request may have any number.
    """
    arrival = Window.partitionBy("unique_key").orderBy("received_at")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TEXT_COLUMNS]))
    first = F.col("_before").isNull()
    return (feed.withColumn("_before", F.lag(F.struct(*TEXT_COLUMNS)).over(arrival))
            .withColumn("changed_columns", F.when(first, F.array().cast("array<string>")).otherwise(changed))
            .where(first | (F.size("changed_columns") > 0))
            .select("unique_key", F.row_number().over(arrival).alias("version"), F.col("received_at").alias("valid_from"),
                    F.lead("received_at").over(arrival).alias("valid_to"), "changed_columns", *TEXT_COLUMNS))


def event_year(created_date: Column) -> Column:
    """Year of a ``MM/dd/yyyy ...`` text: the third ``/`` field of the text
    before the first space, if exactly four digits; otherwise NULL."""
    third = F.split_part(F.substring_index(created_date, " ", 1), F.lit("/"), F.lit(3))
    return F.when(third.rlike(r"^[0-9]{4}\z"), third.cast("int"))


def in_years(year: Column, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    return year.between(first, last)


def zip_domain(spark: SparkSession, low: int = ZIP_LOW, high: int = ZIP_HIGH) -> DataFrame:
    """Every five-digit ZIP text from ``low`` to ``high``."""
    return spark.range(low, high + 1).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("zip"))


def year_domain(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def year_zip_domain(spark: SparkSession) -> DataFrame:
    """Every (year, ZIP) pair of the reporting domain, generated from one range."""
    n_zips = ZIP_HIGH - ZIP_LOW + 1
    n = (LAST_YEAR - FIRST_YEAR + 1) * n_zips
    return spark.range(n).select(
        (F.lit(FIRST_YEAR) + F.floor(F.col("id") / n_zips)).cast("int").alias("year"),
        F.lpad((F.lit(ZIP_LOW) + F.col("id") % n_zips).cast("string"), 5, "0").alias("zip"))


def year_borough_domain(spark: SparkSession) -> DataFrame:
    """Every (year, borough) pair of the reporting domain."""
    nb = len(BOROUGHS)
    n = (LAST_YEAR - FIRST_YEAR + 1) * nb
    names = F.array(*[F.lit(b) for b in BOROUGHS])
    return spark.range(n).select(
        (F.lit(FIRST_YEAR) + F.floor(F.col("id") / nb)).cast("int").alias("year"),
        F.element_at(names, (F.col("id") % nb + 1).cast("int")).alias("borough"))


def ranked_requests(current: DataFrame) -> DataFrame:
    """Current requests with their year, kept for the yearly rankings."""
    return current.withColumn("year", event_year(F.col("created_date")))


def tag_sources(sources: dict[int | None, DataFrame], created: str = "created_date") -> DataFrame:
    """Union request sources into one table with a ``year`` column.

    ``sources`` maps a year to a single-year source (every row gets that
    year) and ``None`` to multi-year sources, whose year comes from the
    created date.  The rankings then run once over the union.
    """
    parts = []
    for year, df in sources.items():
        y = F.lit(year).cast("int") if year is not None else event_year(F.col(created))
        parts.append(df.withColumn("year", y))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
