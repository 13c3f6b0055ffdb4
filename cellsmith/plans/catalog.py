"""Catalog, delivery and run-log jobs: coverage, file paths, pending work,
incremental (resumable) profiling and the profile documents."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellsmith.functions.text import file_dataset
from cellsmith.operators import profile as P
from cellsmith.operators.joins import sized_broadcast
from cellsmith.plans.corpus import Corpus, catalog_ids
from cellsmith.session import scratch_path
from cellsmith.sources.tables import read_table, stored

RUN_LOG_SCHEMA = "run_id bigint, dataset string, started_at timestamp_ntz, " \
                 "finished_at timestamp_ntz, status string"
SUCCEEDED, FAILED = "succeeded", "failed"


def record_runs(spark: SparkSession, path: str, outcomes: dict[str, str], started: _dt.datetime) -> None:
    """Append one run per dataset and status to a Parquet run log, with new run ids.

    The log is created if it is missing, even without outcomes.
    """
    finished = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    try:
        last = spark.read.schema(RUN_LOG_SCHEMA).parquet(path).agg(F.max("run_id")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    rows = [(last + i, d, started, finished, outcomes[d]) for i, d in enumerate(sorted(outcomes), 1)]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(path)


def append_runs(outcomes: DataFrame, path: str, started: _dt.datetime) -> None:
    """Append one run per row of ``outcomes`` (dataset, status) to a Parquet run log, with new run ids."""
    spark = outcomes.sparkSession
    record_runs(spark, path, {}, started)  # an empty log, if there is none
    last = spark.read.schema(RUN_LOG_SCHEMA).parquet(path).agg(F.max("run_id")).first()[0] or 0
    finished = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    outcomes.select((F.monotonically_increasing_id() + last + 1).alias("run_id"), "dataset", time(started).alias("started_at"),
                    time(finished).alias("finished_at"), "status").write.mode("append").parquet(path)


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per dataset: attempts, status of the latest attempt (ties by highest
    run id) and whether any attempt succeeded."""
    latest = F.max(F.struct("started_at", "run_id", "status"))
    return run_log.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        latest["status"].alias("last_status"),
        F.max((F.col("status") == SUCCEEDED).cast("int")).cast("boolean").alias("done"))


def datasets_with_lines(lines: DataFrame) -> DataFrame:
    return lines.select("dataset").distinct()


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, lines, extract files and runs per dataset id seen anywhere."""
    cat = read_table(spark, folder, "dataset_catalog").groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("n_listings"))
    lines = read_table(spark, folder, "source_lines").groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"))
    ex = (read_table(spark, folder, "column_extracts").select("file_name").distinct()
          .where(F.col("file_name").contains("."))
          .groupBy(file_dataset(F.col("file_name")).alias("dataset"))
          .agg(F.count(F.lit(1)).cast("long").alias("n_extract_files")))
    runs = run_summary(read_table(spark, folder, "run_log"))
    out = (cat.join(lines, "dataset", "full_outer").join(ex, "dataset", "full_outer")
           .join(runs, "dataset", "full_outer"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("dataset", zero("n_listings"), zero("n_lines"), zero("n_extract_files"),
                      zero("n_runs"), "last_status",
                      F.coalesce("done", F.lit(False)).alias("done"))


def catalog_file_paths(spark: SparkSession, folder: str, root: str = "/data/") -> DataFrame:
    """Dataset file path for every distinct catalog id, and whether it arrived."""
    cat = read_table(spark, folder, "dataset_catalog").groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("n_listings"))
    have = datasets_with_lines(read_table(spark, folder, "source_lines")).withColumn(
        "has_file", F.lit(True))
    return (cat.join(have, "dataset", "left")
            .select("dataset", F.concat(F.lit(root), F.col("dataset"), F.lit(".tsv.gz")).alias("path"),
                    F.coalesce("has_file", F.lit(False)).alias("has_file"), "n_listings"))


def pending(catalog: DataFrame, lines: DataFrame, run_log: DataFrame) -> DataFrame:
    """Catalogued datasets with lines and no succeeded run."""
    ids = catalog.select("dataset").distinct().join(datasets_with_lines(lines), "dataset")
    runs = run_summary(run_log)
    return (ids.join(runs, "dataset", "left")
            .where(~F.coalesce(F.col("done"), F.lit(False)))
            .select("dataset", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_attempts"),
                    "last_status"))


def pending_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued datasets that still need profiling."""
    return pending(read_table(spark, folder, "dataset_catalog"),
                   read_table(spark, folder, "source_lines"),
                   read_table(spark, folder, "run_log"))


class LineCorpus(Corpus):
    """A corpus over an explicit line table."""

    def __init__(self, spark: SparkSession, lines: DataFrame, **kw):
        from cellsmith.sources.datasets import ParsedDatasets
        self.spark = spark
        self.lines = lines
        self._key, self._ids = None, None
        self.parsed = ParsedDatasets(lines, materialize_to=scratch_path(spark, "records"), **kw)
        self._all = self.parsed
        self._typed = None

    def typed_counts(self) -> DataFrame:
        if self._typed is None:
            self._typed = stored(P.with_value_type(P.value_counts(self.parsed.cells())), "typed-counts")
        return self._typed


def profile_apart(spark: SparkSession, lines: DataFrame, datasets: list[str], write: Callable[[Corpus], None],
                  corpus: Corpus | None = None) -> dict[str, str]:
    """Profile datasets together, and return each one's outcome.

    ``write`` writes the results of a corpus; repeated for a dataset, it must replace the earlier ones.
    If it fails, each half of the datasets is profiled by itself, so a dataset that fails costs about
    log n further jobs and harms no other. ``corpus`` holds the datasets if they are parsed already.
    """
    try:
        if corpus is None:
            own = spark.createDataFrame([(d,) for d in datasets], "dataset string")
            corpus = LineCorpus(spark, lines.join(sized_broadcast(own), "dataset", "left_semi"))
        write(corpus)
        return dict.fromkeys(datasets, SUCCEEDED)
    except (PySparkException, Py4JError) as error:
        if len(datasets) == 1:
            logging.getLogger(__name__).warning("profiling %s failed: %s", datasets[0], error)
            return {datasets[0]: FAILED}
    half = len(datasets) // 2
    return profile_apart(spark, lines, datasets[:half], write) | profile_apart(spark, lines, datasets[half:], write)


def write_by_dataset(rows: DataFrame, path: str) -> None:
    """Write rows into a folder per dataset, replacing those of the same datasets only."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset").parquet(path)


def profile_pending(spark: SparkSession, catalog: DataFrame, lines: DataFrame,
                    run_log: DataFrame) -> DataFrame:
    """Profiles (as in ``profile_corpus``) of the pending datasets only."""
    todo = pending(catalog, lines, run_log).select("dataset")
    return LineCorpus(spark, lines.join(sized_broadcast(todo), "dataset", "left_semi")).profiles(5)


def resume_profiling(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the datasets without a succeeded run."""
    return profile_pending(spark, read_table(spark, folder, "dataset_catalog"),
                           read_table(spark, folder, "source_lines"),
                           read_table(spark, folder, "run_log"))


def run_resume_job(spark: SparkSession, folder: str, profiles_dir: str, run_log_dir: str) -> int:
    """Profile pending datasets and append their profiles and run records.

    ``run_log_dir`` holds the run records this job appended earlier (Parquet);
    together with the folder's ``run_log`` they decide what is pending, so a
    second run right after a successful one finds nothing to do.  Profiles
    are partitioned by dataset, and those of other datasets are never
    rewritten.  A dataset that fails is tried again next time.  Returns the number of datasets attempted.
    """
    base = read_table(spark, folder, "run_log").select(
        "run_id", "dataset", F.col("started_at").cast("timestamp_ntz").alias("started_at"),
        F.col("finished_at").cast("timestamp_ntz").alias("finished_at"), "status")
    try:
        appended = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_dir)
        log = base.unionByName(appended)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = base  # no earlier appended runs yet
    catalog = read_table(spark, folder, "dataset_catalog")
    lines = read_table(spark, folder, "source_lines")
    todo = [r["dataset"] for r in pending(catalog, lines, log).select("dataset").collect()]
    if not todo:
        return 0
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    outcomes = profile_apart(spark, lines, todo, lambda corpus: write_by_dataset(corpus.profiles(5), profiles_dir))
    finished = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    next_id = log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    rows = [(next_id + i, d, started, finished, outcomes[d]) for i, d in enumerate(sorted(todo))]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log_dir)
    return len(todo)


# ------------------------------------------------------------- documents

STATS_FIELDS = ("type", "count", "max_value", "min_value", "mean", "stddev",
                "shortest_value", "longest_value", "average_length")


def profile_documents(corpus: Corpus) -> DataFrame:
    """One nested profile per dataset: key candidates and, per column in
    header order, counts, frequent values and statistics per value type."""
    typed = corpus.typed_counts()
    cols = corpus.profiles(5)
    i = P.integer_stats(typed).select(
        "dataset", "position", F.struct(
            F.lit("INTEGER (LONG)").alias("type"), F.col("n").alias("count"),
            F.col("max_value").cast("string").alias("max_value"),
            F.col("min_value").cast("string").alias("min_value"), "mean", "stddev",
            F.lit(None).cast("array<string>").alias("shortest_value"),
            F.lit(None).cast("array<string>").alias("longest_value"),
            F.lit(None).cast("double").alias("average_length")).alias("t"), F.lit(0).alias("o"))
    r = P.real_stats(typed).select(
        "dataset", "position", F.struct(
            F.lit("REAL").alias("type"), F.col("n").alias("count"),
            F.col("max_value").cast("string").alias("max_value"),
            F.col("min_value").cast("string").alias("min_value"), "mean", "stddev",
            F.lit(None).cast("array<string>").alias("shortest_value"),
            F.lit(None).cast("array<string>").alias("longest_value"),
            F.lit(None).cast("double").alias("average_length")).alias("t"), F.lit(1).alias("o"))
    d = P.date_ranges(typed).select(
        "dataset", "position", F.struct(
            F.lit("DATE/TIME").alias("type"), F.col("n").alias("count"),
            F.col("max_value"), F.col("min_value"),
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev"),
            F.lit(None).cast("array<string>").alias("shortest_value"),
            F.lit(None).cast("array<string>").alias("longest_value"),
            F.lit(None).cast("double").alias("average_length")).alias("t"), F.lit(2).alias("o"))
    tl = P.text_lengths(typed).join(P.extreme_texts(typed, 5), ["dataset", "position"])
    t = tl.select(
        "dataset", "position", F.struct(
            F.lit("TEXT").alias("type"), F.col("n").alias("count"),
            F.lit(None).cast("string").alias("max_value"), F.lit(None).cast("string").alias("min_value"),
            F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("stddev"),
            F.col("shortest_values").alias("shortest_value"),
            F.col("longest_values").alias("longest_value"),
            "average_length").alias("t"), F.lit(3).alias("o"))
    types = (i.unionByName(r).unionByName(d).unionByName(t)
             .groupBy("dataset", "position")
             .agg(F.array_sort(F.collect_list(F.struct("o", "t"))).alias("_t"))
             .select("dataset", "position", F.transform("_t", lambda x: x["t"]).alias("data_type")))
    column = F.struct(
        F.col("column_name"), F.col("n_non_empty").alias("number_non_empty_cells"),
        F.col("n_empty").alias("number_empty_cells"),
        F.col("n_distinct").alias("number_distinct_values"),
        F.col("frequent_values"),
        F.coalesce("data_type", F.array().cast(types.schema["data_type"].dataType)).alias("data_type"))
    per_col = cols.join(types, ["dataset", "position"], "left")
    return per_col.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("position", column.alias("c")))).alias("_c"),
        F.array_sort(F.collect_list(F.when(F.col("is_key"), F.struct("position", "column_name"))))
        .alias("_k")).select(
            F.col("dataset").alias("dataset_name"),
            F.transform("_k", lambda k: k["column_name"]).alias("key_column_candidates"),
            F.transform("_c", lambda c: c["c"]).alias("columns"))


def profile_document(spark: SparkSession, folder: str) -> DataFrame:
    """Nested profile documents of every catalogued dataset."""
    return profile_documents(Corpus(spark, folder, catalogued_only=True))


def write_profile_documents(docs: DataFrame, out_dir: str, overwrite: str = "static") -> None:
    """One JSON document per dataset, in a folder per dataset; ``dynamic`` keeps those of other datasets."""
    (docs.withColumn("dataset", F.col("dataset_name")).repartition("dataset")
     .write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("dataset").json(out_dir))


def read_profile_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the documents written by ``write_profile_documents`` into one collection."""
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())


def profile_collection(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the profile documents per dataset, gather them into one
    collection and read it back with the written schema."""
    docs = profile_document(spark, folder)
    out = out_dir or scratch_path(spark, "profiles")
    write_profile_documents(docs, out)
    return read_profile_documents(spark, out, docs.schema)


# ------------------------------------------------------------ corpus job

def run_profile_corpus(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Profile every catalogued dataset file and write the results.

    ``out_dir/profiles``: the column profiles (Parquet, by dataset);
    ``out_dir/problems``: ragged records excluded from the profiles;
    ``out_dir/documents``: one nested JSON profile document per dataset;
    ``out_dir/runs``: one run record per dataset with its outcome.
    A dataset that fails harms no other one. Results of datasets that are no
    longer catalogued stay.
    """
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    corpus = Corpus(spark, folder, catalogued_only=True)
    datasets = [r["dataset"] for r in corpus.parsed.headers.select("dataset").collect()]

    def write(corpus: Corpus) -> None:
        write_by_dataset(corpus.profiles(5), f"{out_dir}/profiles")
        write_profile_documents(profile_documents(corpus), f"{out_dir}/documents", overwrite="dynamic")
        corpus.parsed.ragged().write.mode("append").parquet(f"{out_dir}/problems")  # last, so never written twice

    corpus.parsed.ragged().limit(0).write.mode("overwrite").parquet(f"{out_dir}/problems")
    outcomes = profile_apart(spark, read_table(spark, folder, "source_lines"), sorted(datasets), write, corpus) if datasets else {}
    record_runs(spark, f"{out_dir}/runs", outcomes, started)
