"""How fast requests are closed, how many stay open, and where complaints surge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.operators import requests as Q
from cellsmith.plans.complaints import current_requests

# Readable times: the pattern, then the groups that hold year, month and day.
TIME_FORMS = [
    (r"^(\d\d)/(\d\d)/(\d{4}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d) ([AP]M)\z", (3, 1, 2)),
    (r"^(\d{4})-(\d\d)-(\d\d)T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z", (1, 2, 3)),
    (r"^(\d\d?)/(\d\d?)/(\d{4}) ([01]\d|2[0-3]):([0-5]\d)\z", (3, 1, 2)),
]
DAY = 86_400


def clock_seconds(text: Column) -> Column:
    """Seconds from 1970 to a time written in one of the readable forms, else NULL.

    Every day has 24 hours; no time zone takes part.
    """
    def read(pattern: str, date: tuple[int, ...]) -> Column:
        def number(group: int) -> Column:
            return F.regexp_extract(text, pattern, group).try_cast("int")

        day = F.concat_ws("-", *(F.regexp_extract(text, pattern, group) for group in date)).try_cast("date")
        hour, second = number(4), F.lit(0)
        if "[AP]M" in pattern:
            hour = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
        if pattern.count(":") == 2:
            second = number(6)
        return F.when(text.rlike(pattern), F.unix_date(day).cast("long") * DAY + hour * 3600 + number(5) * 60 + second)

    return F.coalesce(*(read(*form) for form in TIME_FORMS))


def _timed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Current requests with both times in seconds; ``open`` if never closed."""
    return current_requests(spark, folder, ["created_date", "closed_date", "agency", "complaint_type"]).select(
        "agency", "complaint_type", clock_seconds(F.col("created_date")).alias("created"),
        clock_seconds(F.col("closed_date")).alias("closed"), F.col("closed_date").isNull().alias("open"))


def request_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from creation to closing per agency and complaint type.

    Requests with an unreadable time, or closed before they were created, count as unusable.
    """
    took = F.when(F.col("closed") >= F.col("created"), F.col("closed") - F.col("created"))
    rows = _timed_requests(spark, folder).withColumn("took", took)
    return rows.groupBy("agency", "complaint_type").agg(
        F.count("*").alias("n_requests"), F.count_if("open").alias("n_open"), F.count("took").alias("n_closed"),
        F.count_if(~F.col("open") & F.col("took").isNull()).alias("n_unusable"),
        (F.avg("took") / 3600).alias("mean_hours"),
        (F.expr("percentile_disc(0.5) within group (order by took)") / 3600).alias("median_hours"),
        (F.expr("percentile_disc(0.9) within group (order by took)") / 3600).alias("p90_hours"))


def request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests created, closed and still open per agency at the end of every day.

    Covers every day between the first and the last creation for each agency.
    """
    rows = _timed_requests(spark, folder).where(
        "created is not null and (open or closed >= created)").select("agency", "created", "closed")
    steps = (rows.select("agency", F.explode(F.array(
                F.struct(F.floor(F.col("created") / DAY).alias("day"), F.lit(1).alias("c"), F.lit(0).alias("d")),
                F.struct(F.floor(F.col("closed") / DAY).alias("day"), F.lit(0).alias("c"), F.lit(1).alias("d"))))
                .alias("s")).where("s.day is not null")
             .groupBy("agency", "s.day").agg(F.sum("s.c").alias("n_created"), F.sum("s.d").alias("n_closed")))
    first, last = rows.agg(F.min(F.floor(F.col("created") / DAY)), F.max(F.floor(F.col("created") / DAY))).first()
    days = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("day")
    grid = rows.select("agency").distinct().select("agency", days)
    steps = steps.withColumnsRenamed({"agency": "a", "day": "d"})
    so_far = Window.partitionBy("agency").orderBy("day")
    counted = grid.join(steps, F.col("agency").eqNullSafe(F.col("a")) & (F.col("day") == F.col("d")), "left").select(
        "agency", "day", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_created", "n_closed")))
    return counted.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "agency", "n_created", "n_closed",
                          F.sum(F.col("n_created") - F.col("n_closed")).over(so_far).alias("n_open"))


def complaint_surges(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per year, the ``k`` months, ZIP codes and complaint types furthest above the twelve months before."""
    rows = current_requests(spark, folder, ["created_date", "complaint_type", "incident_zip"])
    date = F.split(F.substring_index("created_date", " ", 1), "/")
    rows = rows.select("complaint_type", "incident_zip", F.get(date, 0).alias("m"), F.get(date, 2).alias("y")).where(
        F.col("m").rlike(r"^(0?[1-9]|1[0-2])\z") & F.col("y").rlike(r"^[0-9]{4}\z"))
    zips = Q.zip_domain(spark)
    months = (rows.join(F.broadcast(zips), rows["incident_zip"] == zips["zip"])
              .groupBy("zip", "complaint_type", (F.col("y").cast("int") * 12 + F.col("m").cast("int") - 1).alias("at"))
              .agg(F.count("*").alias("n")))
    before = Window.partitionBy("zip", "complaint_type").orderBy("at").rangeBetween(-12, -1)
    # twelve times the excess is a whole number, so equal excesses are equal
    months = months.withColumn("sum", F.coalesce(F.sum("n").over(before), F.lit(0))).select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), "zip", "complaint_type",
        (F.col("at") % 12 + 1).cast("int").alias("month"), "n", "sum", (12 * F.col("n") - F.col("sum")).alias("over"))
    order = Window.partitionBy("year").orderBy(F.desc("over"), "zip", "complaint_type", "month")
    return (months.where(F.col("year").between(2005, 2018) & (F.col("over") > 0))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("year", "rank", "zip", "complaint_type", "month", "n", (F.col("sum") / 12).alias("baseline"),
                    (F.col("over") / 12).alias("excess")))
