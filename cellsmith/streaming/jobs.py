"""Streaming jobs over the request feed, the column extracts and the raw lines.

Each ``run_*`` function starts (or resumes) a stream from a folder of
arriving table files, processes everything available, and leaves its
results in ``out_dir``; the plain functions run one such pass in a fresh
scratch folder and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellsmith.operators import requests as Q
from cellsmith.operators import semantic as S
from cellsmith.plans.complaints import borough_top_complaints
from cellsmith.operators.joins import sized_broadcast
from cellsmith.session import scratch_path
from cellsmith.sources.tables import read_table
from cellsmith.streaming.core import KeyedStore, run_to_end, table_stream

CREATED_FORMAT = "MM/dd/yyyy hh:mm:ss a"


# ------------------------------------------------------------ request upsert

def run_request_upsert(spark: SparkSession, source_folder: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> KeyedStore:
    """Merge the arriving feed into the current-state table under ``out_dir``."""
    store = KeyedStore(spark, f"{out_dir}/current")
    feed = table_stream(spark, source_folder, "service_requests", max_files_per_trigger)
    run_to_end(feed.writeStream.foreachBatch(lambda df, i: store.merge(df, i)),
               f"{out_dir}/checkpoint")
    return store


def stream_request_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table built by streaming the feed."""
    out = scratch_path(spark, "request-upsert")
    store = run_request_upsert(spark, folder, out)
    return store.current(read_table(spark, folder, "service_requests")).select(*Q.REQUEST_COLUMNS)


# ------------------------------------------------------ borough top complaints

def run_borough_top_complaints(spark: SparkSession, source_folder: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> KeyedStore:
    """Keep the yearly top-five report in ``out_dir/report`` current.

    Counts per (year, borough, complaint type) are maintained incrementally:
    for the requests of a batch, the group of their previous latest copy
    loses one and the group of their new latest copy gains one, so a batch
    costs work proportional to its own requests plus a key lookup in the
    per-request store, and re-sent copies count once.  Counts are versioned
    by batch and built only from earlier versions, so a replayed batch
    rewrites the same version.
    """
    store = KeyedStore(spark, f"{out_dir}/requests")
    cols = ["unique_key", "received_at", "created_date", "borough", "complaint_type"]
    feed = table_stream(spark, source_folder, "service_requests", max_files_per_trigger).select(*cols)
    counts_dir = f"{out_dir}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = Q.latest_copies(batch.select(*cols))
        before = store.state_through(batch_id - 1)
        if before is not None:
            prev = before.join(sized_broadcast(newest.select("unique_key")), "unique_key", "left_semi")
            latest = Q.latest_copies(prev.unionByName(newest))
            delta = counted_groups(latest, 1).unionByName(counted_groups(prev, -1))
        else:
            delta = counted_groups(newest, 1)
        old = _counts_before(spark, counts_dir, batch_id)
        parts = delta if old is None else delta.unionByName(old.select(*delta.columns))
        counts = (parts.groupBy("year", "borough", "complaint_type")
                  .agg(F.sum("d").cast("long").alias("d")).where(F.col("d") != 0))
        (counts.withColumn("version", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(counts_dir))
        store.merge(batch, batch_id)
        current = (spark.read.parquet(counts_dir).where(F.col("version") == batch_id)
                   .select("year", "borough", "complaint_type", F.col("d").alias("n")))
        borough_top_complaints(current, 5).write.mode("overwrite").parquet(f"{out_dir}/report")

    run_to_end(feed.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return store


def counted_groups(requests: DataFrame, sign: int) -> DataFrame:
    """``year, borough, complaint_type, d`` for requests the ranking counts."""
    r = requests.withColumn("year", Q.event_year(F.col("created_date")))
    return (r.where(Q.in_years(F.col("year")) & F.col("borough").isin(Q.BOROUGHS))
            .select("year", "borough", "complaint_type", F.lit(sign).cast("long").alias("d")))


def _counts_before(spark: SparkSession, counts_dir: str, batch_id: int) -> DataFrame | None:
    try:
        versions = spark.read.parquet(counts_dir).where(F.col("version") < batch_id)
    except AnalysisException:
        return None
    last = versions.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("version") == last).drop("version")


def stream_borough_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly top-five complaint types per borough, kept current by a stream."""
    out = scratch_path(spark, "borough-top")
    run_borough_top_complaints(spark, folder, out)
    return spark.read.parquet(f"{out}/report")


# ------------------------------------------------------ extract histograms

def run_extract_histograms(spark: SparkSession, source_folder: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Type arriving extract rows and keep per-file semantic weights."""
    dictionary = S.dictionary_terms(read_table(spark, source_folder, "vocabulary"))
    rows = table_stream(spark, source_folder, "column_extracts", max_files_per_trigger)
    # Identical rows are re-deliveries even when they arrive apart.
    distinct = rows.dropDuplicates(["file_name", "value", "n"])
    weighted = distinct.withColumn("n", F.coalesce(F.col("n"), F.lit(1)).cast("long"))
    typed = S.classify_values(weighted, dictionary)
    hist = typed.groupBy("file_name", "semantic_type").agg(F.sum("n").cast("long").alias("n"))
    writer = (hist.writeStream.outputMode("complete")
              .foreachBatch(lambda df, i: df.write.mode("overwrite").parquet(f"{out_dir}/weights")))
    run_to_end(writer, f"{out_dir}/checkpoint")


def extract_predictions(weights: DataFrame) -> DataFrame:
    from cellsmith.functions.text import file_column, file_dataset
    pred = S.predictions(weights)
    return pred.select(file_dataset(F.col("file_name")).alias("dataset"),
                       file_column(F.col("file_name")).alias("column_name"),
                       "file_name", "total_n", "histogram", "prediction_type")


def stream_extract_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic histogram and prediction per extract file, kept by a stream."""
    out = scratch_path(spark, "extract-histograms")
    run_extract_histograms(spark, folder, out)
    return extract_predictions(spark.read.parquet(f"{out}/weights"))


# ------------------------------------------------------------- arrival lag

def lag_counts(feed: DataFrame) -> DataFrame:
    """Copies per arrival day; creation times are readable with an upper-case AM or PM only."""
    created = F.when(F.col("created_date").rlike(r"[AP]M\z"),
                     F.try_to_timestamp(F.col("created_date"), F.lit(CREATED_FORMAT)))
    late = created < (F.col("received_at") - F.expr("INTERVAL 24 HOURS"))
    return feed.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_copies"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("n_late"),
        F.count_if(created.isNull()).cast("long").alias("n_unreadable"))


def run_arrival_lag(spark: SparkSession, source_folder: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    feed = table_stream(spark, source_folder, "service_requests", max_files_per_trigger)
    writer = (lag_counts(feed).writeStream.outputMode("complete")
              .foreachBatch(lambda df, i: df.write.mode("overwrite").parquet(f"{out_dir}/lag")))
    run_to_end(writer, f"{out_dir}/checkpoint")


def stream_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Copies received per day and how many arrived over a day late."""
    out = scratch_path(spark, "arrival-lag")
    run_arrival_lag(spark, folder, out)
    return spark.read.parquet(f"{out}/lag")


# ---------------------------------------------------- watermarked day counts

def run_watermarked_daily_counts(spark: SparkSession, source_folder: str, out_dir: str,
                                 delay: str = "7 days",
                                 max_files_per_trigger: int | None = None) -> None:
    """Count requests per creation day and borough; records whose creation
    time is more than ``delay`` behind the latest one seen are dropped.
    Copies of a request count once, as first received. Each closed day is
    appended once, when the watermark passes it."""
    created = F.try_to_timestamp(F.col("created_date"), F.lit(CREATED_FORMAT))
    feed = (table_stream(spark, source_folder, "service_requests", max_files_per_trigger)
            .withColumn("created_at", created).where(F.col("created_at").isNotNull()))
    counts = (feed.withWatermark("created_at", delay).dropDuplicatesWithinWatermark(["unique_key"])
              .groupBy(F.window("created_at", "1 day"), "borough")
              .agg(F.count(F.lit(1)).cast("long").alias("n"))
              .select(F.to_date(F.col("window.start")).alias("created_day"), "borough", "n"))
    writer = (counts.writeStream.outputMode("append").foreachBatch(
        lambda df, i: df.write.mode("overwrite").parquet(f"{out_dir}/days/batch={i:012d}")))
    run_to_end(writer, f"{out_dir}/checkpoint")


def stream_watermarked_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per creation day and borough from a watermarked stream."""
    out = scratch_path(spark, "daily-counts")
    run_watermarked_daily_counts(spark, folder, out)
    try:
        return spark.read.parquet(f"{out}/days").drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], "created_day date, borough string, n bigint")


# ------------------------------------------------------ incremental profiles

LINE_SCHEMA = "dataset string, line_no long, line string"
# Read with a schema, since an id of digits would otherwise come back as a number.
PROFILE_SCHEMA = ("dataset string, position int, column_name string, n_non_empty long, n_empty long, "
                  "n_distinct long, is_key boolean, frequent_values array<string>")


def run_incremental_profiles(spark: SparkSession, source_folder: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Keep one profile per dataset, replaced whenever more of its lines arrive.

    Arrived lines are stored by dataset under ``out_dir/lines``; each batch reads
    back only the datasets it touches. A replayed batch rewrites its own lines and
    the same profiles.
    """
    from cellsmith.plans.catalog import LineCorpus

    lines = table_stream(spark, source_folder, "source_lines", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.repartition("dataset").write.mode("overwrite").partitionBy("dataset")
         .parquet(f"{out_dir}/lines/batch={batch_id:012d}"))
        stored = spark.read.schema(f"{LINE_SCHEMA}, batch string").parquet(f"{out_dir}/lines")
        touched = stored.where(F.col("batch") == f"{batch_id:012d}").select("dataset").distinct()
        known = (stored.join(touched, "dataset", "left_semi").select("dataset", "line_no", "line")
                 .dropDuplicates(["dataset", "line_no"]))
        # Dynamic overwrite replaces the profiles of these datasets only.
        (LineCorpus(spark, known).profiles(5).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dataset").parquet(f"{out_dir}/profiles"))

    run_to_end(lines.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")


def stream_incremental_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of every dataset file, written as the files land."""
    out = scratch_path(spark, "incremental-profiles")
    run_incremental_profiles(spark, folder, out)
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{out}/profiles").select(
        "dataset", "position", "column_name", "n_non_empty", "n_empty", "n_distinct",
        "is_key", "frequent_values")
