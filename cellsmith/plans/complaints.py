"""Service-request reports: current state, quarantine and yearly rankings.

Every report starts from the current state of the feed (the latest copy of
each request), derives the event year from the created date and counts
requests per group before ranking, so the large input is reduced by partial
aggregation before any ranking window sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.functions.text import strip
from cellsmith.operators import ranking as R
from cellsmith.operators import requests as Q
from cellsmith.operators.joins import sized_broadcast
from cellsmith.sources.tables import read_table, stored

def by_count():
    """Ranking order: request count descending, then complaint type."""
    return [F.desc("n"), F.asc("complaint_type")]


def current_requests(spark: SparkSession, folder: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Latest copy of every request, keeping ``columns`` (all by default).

    Copies sharing key and arrival time are identical, so choosing the latest
    copy over only the needed columns gives the same rows; naming them lets
    the scan skip the wide text columns a report never reads.
    """
    feed = read_table(spark, folder, "service_requests")
    if columns is not None:
        keep = ["unique_key", "received_at"] + [c for c in columns
                                                 if c not in ("unique_key", "received_at")]
        feed = feed.select(*keep)
    return Q.latest_copies(feed)


def service_request_current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest copy of every request, all columns unchanged."""
    return current_requests(spark, folder)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each request has had, so that any past day can be reported."""
    return Q.request_versions(read_table(spark, folder, "service_requests"))


RANKING_COLUMNS = ["created_date", "borough", "complaint_type", "incident_zip"]


def _with_year(spark: SparkSession, folder: str) -> DataFrame:
    return Q.ranked_requests(current_requests(spark, folder, RANKING_COLUMNS))


def service_request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests the yearly borough ranking must drop, with the reason."""
    r = _with_year(spark, folder)
    reason = (F.when(F.col("year").isNull(), "no_year")
              .when(~Q.in_years(F.col("year")), "year_out_of_range")
              .when(~F.coalesce(F.col("borough").isin(Q.BOROUGHS), F.lit(False)), "unknown_borough"))
    return (r.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("unique_key", "reason", "created_date", "borough", "year"))


def repair_requests(requests: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Year and borough of quarantined requests, as far as the other requests tell.

    A year may also stand at the start of an ISO time. A borough may be written in other case or
    padded; failing that, a request gets the borough most common in its ZIP code, ties by name.
    ``requests`` are the current ones. Returns unique_key, reason, year, borough and is_repaired.
    """
    zip_code = F.regexp_extract(F.coalesce("incident_zip", F.lit("")), "^(?!00000)[0-9]{5}", 0)
    known = (requests.where(F.col("borough").isin(Q.BOROUGHS)).groupBy(zip_code.alias("zip"), "borough").agg(F.count("*").alias("n"))
             .where("zip != ''").groupBy("zip").agg(F.min(F.struct(-F.col("n"), "borough"))["borough"].alias("usual")))
    iso = F.col("created_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    year = F.coalesce("year", F.when(iso, F.substring("created_date", 1, 4).cast("int")))
    written = strip(F.upper("borough"))
    borough = F.when(written.isin(Q.BOROUGHS), written).otherwise(F.col("usual"))
    return (quarantined.select("unique_key", "reason", "year")
            .join(requests.select("unique_key", "created_date", "borough", zip_code.alias("zip")), "unique_key")
            .join(sized_broadcast(known), "zip", "left")
            .select("unique_key", "reason", year.alias("year"), borough.alias("borough"))
            .withColumn("is_repaired", F.coalesce(Q.in_years(F.col("year")), F.lit(False)) & F.col("borough").isNotNull()))


def service_request_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined requests with the year and borough that could be made out."""
    return repair_requests(current_requests(spark, folder, RANKING_COLUMNS), service_request_quarantine(spark, folder))


def write_repairs(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write repaired requests to ``repaired``, and the others, as they were, to ``quarantine``."""
    repaired = stored(service_request_repair(spark, folder), "repairs")
    repaired.where("is_repaired").write.mode("overwrite").parquet(f"{out_dir}/repaired")
    (service_request_quarantine(spark, folder).join(repaired.where("not is_repaired"), "unique_key", "left_semi")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))


def source_rankings(sources: dict[int | None, DataFrame], dated_from: int = Q.FIRST_YEAR) -> DataFrame:
    """One yearly report, by borough and by ZIP code, from several sources of requests.

    ``sources`` maps a year to a source that holds only this year's requests, whatever their created
    date, and ``None`` to one with requests of several years, dated by ``created_date``; of these, years
    before ``dated_from`` don't count. Columns are found by name. Returns year, area_type (``borough``, with five ranks, or ``zip``, with three), area,
    rank, complaint_type and n.
    """
    columns = ["created_date", "borough", "incident_zip", "complaint_type"]
    asked = {year: source.select(columns) for year, source in sources.items()}
    if None in asked:
        asked[None] = asked[None].where(Q.event_year(F.col("created_date")) >= dated_from)
    requests = Q.tag_sources(asked).where(Q.in_years(F.col("year")))
    zips = F.col("incident_zip").rlike(r"^[0-9]{5}\z") & F.col("incident_zip").between(str(Q.ZIP_LOW), str(Q.ZIP_HIGH))
    area = lambda kind, column, fits, ranks: F.when(fits, F.struct(F.lit(kind).alias("area_type"), F.col(column).alias("area"), F.lit(ranks).alias("ranks")))
    areas = F.array(area("borough", "borough", F.col("borough").isin(Q.BOROUGHS), 5), area("zip", "incident_zip", zips, 3))
    counts = R.pair_counts(requests.select("year", "complaint_type", F.inline(F.array_compact(areas))),
                           ["year", "area_type", "area", "ranks", "complaint_type"])
    return (R.top_k(counts, ["year", "area_type", "area"], by_count(), 5).where("rank <= ranks")
            .select("year", "area_type", "area", "rank", "complaint_type", F.col("n").cast("long").alias("n")))


def read_request_source(spark: SparkSession, path: str) -> DataFrame:
    """Requests from tab-separated files with a header; all columns are text, and empty ones NULL."""
    return spark.read.csv(path, sep="\t", header=True, multiLine=True, escape='"')


def write_source_rankings(report: DataFrame, out_dir: str) -> None:
    """One UTF-8 CSV report with a header per year and area type."""
    (report.repartition("year", "area_type").write.mode("overwrite").partitionBy("year", "area_type")
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out_dir))


def _borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = _with_year(spark, folder)
    kept = r.where(Q.in_years(F.col("year")) & F.col("borough").isin(Q.BOROUGHS))
    return R.pair_counts(kept, ["year", "borough", "complaint_type"])


def borough_top_complaints(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` complaint types per (year, borough) from pair counts."""
    return (R.top_k(counts, ["year", "borough"], by_count(), k)
            .select("year", "borough", "rank", "complaint_type", F.col("n").cast("long").alias("n")))


def complaint_top5_by_borough_year(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent complaint types per year and borough, with counts."""
    return borough_top_complaints(_borough_counts(spark, folder), 5)


def borough_ranking_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per year and borough with the top five types in rank columns."""
    ranked = complaint_top5_by_borough_year(spark, folder)
    wide = R.to_wide(ranked, ["year", "borough"], 5, "complaint_type", item_name="rank_{}")
    domain = Q.year_borough_domain(spark)
    return domain.join(wide, ["year", "borough"], "left").select(
        "year", "borough", *[f"rank_{i}" for i in range(1, 6)])


def complaint_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Request counts per borough and type against the previous year."""
    counts = _borough_counts(spark, folder)
    cur = counts.select("borough", "complaint_type", "year", F.col("n").alias("n_cur"))
    prev = counts.select("borough", "complaint_type", (F.col("year") + 1).alias("year"),
                         F.col("n").alias("n_prev"))
    both = cur.join(prev, ["borough", "complaint_type", "year"], "full_outer")
    n = F.coalesce("n_cur", F.lit(0)).cast("long")
    p = F.coalesce("n_prev", F.lit(0)).cast("long")
    return (both.where(F.col("year").between(Q.FIRST_YEAR + 1, Q.LAST_YEAR))
            .select("borough", "complaint_type", F.col("year").cast("int").alias("year"),
                    n.alias("n"), p.alias("n_previous"), (n - p).alias("change"),
                    F.when(p > 0, (n - p) / p).cast("double").alias("change_share"))
            .where((F.col("n") > 0) | (F.col("n_previous") > 0)))


def complaints_common_to_all_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, types ranked in the top three of all five boroughs."""
    top3 = borough_top_complaints(_borough_counts(spark, folder), 3)
    return (top3.groupBy("year", "complaint_type")
            .agg(F.count_distinct("borough").alias("_b"), F.max("rank").alias("worst_rank"))
            .where(F.col("_b") == len(Q.BOROUGHS))
            .select("year", "complaint_type", F.col("worst_rank").cast("int").alias("worst_rank")))


def borough_complaint_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (borough, complaint type) as stored, whole feed."""
    cur = current_requests(spark, folder, ["borough", "complaint_type"])
    return (R.pair_counts(cur, ["borough", "complaint_type"])
            .select("borough", "complaint_type", F.col("n").cast("long").alias("n")))


def _zip_year_requests(spark: SparkSession, folder: str) -> DataFrame:
    r = _with_year(spark, folder)
    zips = Q.zip_domain(spark)
    # The ZIP domain is a fixed list of 293 codes, so it is broadcast.
    return (r.where(Q.in_years(F.col("year")))
            .join(F.broadcast(zips), r["incident_zip"] == zips["zip"], "inner")
            .select("year", "zip", "complaint_type"))


def complaint_top3_by_zip_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top three complaint types with counts for every year and ZIP of the domain."""
    counts = R.pair_counts(_zip_year_requests(spark, folder), ["year", "zip", "complaint_type"])
    ranked = R.top_k(counts, ["year", "zip"], by_count(), 3)
    wide = R.to_wide(ranked, ["year", "zip"], 3, "complaint_type", "n")
    domain = Q.year_zip_domain(spark)
    return domain.join(wide, ["year", "zip"], "left").select(
        "year", "zip", *[c for i in range(1, 4)
                         for c in (F.col(f"item_{i}"), F.col(f"n_{i}").cast("long").alias(f"n_{i}"))])


def top_complaint_zip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the five (ZIP, complaint type) pairs with the most requests."""
    r = _with_year(spark, folder)
    kept = r.where(Q.in_years(F.col("year")) & F.col("incident_zip").isNotNull())
    counts = R.pair_counts(kept, ["year", "incident_zip", "complaint_type"])
    ranked = R.top_k(counts, ["year"], [F.desc("n"), F.asc("incident_zip"),
                                        F.asc("complaint_type")], 5)
    return ranked.select("year", "rank", "incident_zip", "complaint_type",
                         F.col("n").cast("long").alias("n"))


def zip_complaint_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each complaint type among a ZIP's requests per year."""
    counts = R.pair_counts(_zip_year_requests(spark, folder), ["zip", "year", "complaint_type"])
    total = F.sum("n").over(Window.partitionBy("zip", "year"))
    return (counts.withColumn("_t", total)
            .select("zip", "year", "complaint_type", F.col("n").cast("long").alias("n"),
                    (F.col("n") / F.col("_t")).cast("double").alias("share")))


def write_yearly_reports(report: DataFrame, out_dir: str) -> None:
    """Write one UTF-8 CSV ranking report per year, each with a header."""
    (report.repartition("year").write.mode("overwrite").partitionBy("year")
     .option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def write_quarantine(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the quarantined requests to their own table."""
    service_request_quarantine(spark, folder).write.mode("overwrite").parquet(out_dir)
