"""Delivered files turned into results, or into the corpus tables that the reports read.

``profile_delivery`` and ``type_delivery`` go from files to results in one run: every file has
an outcome, and one that can't be read changes no other file's result. Each import adds only files that the tables don't hold yet, so it can be repeated
when more arrive. A file that can't be read is left out and reported; the others
are imported all the same, and the next import tries it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.operators import semantic as S
from cellsmith.plans.catalog import FAILED, SUCCEEDED, LineCorpus, append_runs, profile_documents, record_runs, write_profile_documents
from cellsmith.plans.semantic import write_semantic_results
from cellsmith.session import scratch_path
from cellsmith.sources.files import (dataset_lines, extract_values, numbered_lines, read_dataset_files, read_extract_files,
                                     read_files_apart, read_label_csv)
from cellsmith.sources.tables import stored

#: Files up to this size, as delivered, are read whole by one task. Larger ones are read by
#: Spark's own text reader, which can't tell which file failed; those are tried by halves.
WHOLE_FILE_BYTES = 1 << 30


def listed_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files of a folder: path, length, content, file_name and dataset (the name before its first dot).

    Contents are only read where that column is used.
    """
    name = F.element_at(F.split("path", "/"), -1)
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
            .select("path", "length", "content", name.alias("file_name"), F.substring_index(name, ".", 1).alias("dataset")))


def without_imported(files: DataFrame, table: str, column: str) -> DataFrame:
    """The files whose ``column`` value is not in the Parquet table yet."""
    try:
        known = files.sparkSession.read.parquet(table).select(column).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return files
    return files.join(known, column, "left_anti")


def append_readable(read: Callable[[list[str]], DataFrame], paths: list[str], table: str) -> list[str]:
    """Append the rows of all readable files to a Parquet table; returns the paths of the others.

    All files are read in one job. If it fails, each half is tried by itself, so one
    bad file among n costs about log n further jobs. A failed job leaves no rows.
    """
    if not paths:
        return []
    try:
        read(paths).write.mode("append").parquet(table)
        return []
    except (PySparkException, Py4JError):
        if len(paths) == 1:
            return paths
    half = len(paths) // 2
    return append_readable(read, paths[:half], table) + append_readable(read, paths[half:], table)


def delivered_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all readable files (file_name, line_no, line), and the others (file_name, error)."""
    spark = files.sparkSession
    found = stored(read_files_apart(files.where(F.col("length") <= WHOLE_FILE_BYTES)), "delivered-lines")
    lines, errors = found.where("error is null").drop("error"), found.where("error is not null").select("file_name", "error")
    large = [row.path for row in files.where(F.col("length") > WHOLE_FILE_BYTES).select("path").collect()]
    if large:
        table = scratch_path(spark, "delivered-lines")
        failed = append_readable(lambda paths: numbered_lines(spark, paths), large, table)
        if len(failed) < len(large):
            lines = lines.unionByName(spark.read.parquet(table))
        names = [(path.rpartition("/")[2], "can't be read to its end") for path in failed]
        errors = errors.unionByName(spark.createDataFrame(names, "file_name string, error string"))
    return lines, errors


def profile_delivery(spark: SparkSession, catalog_file: str, folder: str, out_dir: str) -> DataFrame:
    """Profile the catalogued dataset files of a delivery (``<dataset>.tsv`` or ``.tsv.gz``).

    ``catalog_file`` is tab-separated text with the dataset id first. Returns one row per catalogued
    dataset: dataset, outcome (``profiled``, ``unreadable`` or ``no_file``), n_records, n_ragged and
    profile, its columns' profiles in header order. Of several files of one dataset, the first by
    path counts. Writes below ``out_dir``: ``documents``, a nested profile per dataset; ``problems``,
    the unreadable datasets with their errors; and appends each attempt to ``runs``, under new run ids.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    catalog = (spark.read.option("lineSep", "\n").text(catalog_file)
               .select(F.split_part("value", F.lit("\t"), F.lit(1)).alias("dataset")).where("dataset != ''").distinct())
    files = listed_files(spark, folder, "*.tsv*").join(catalog, "dataset", "left_semi")
    first = files.groupBy("dataset").agg(F.min("path").alias("path"))
    lines, errors = delivered_lines(files.join(F.broadcast(first.select("path")), "path", "left_semi"))

    corpus = LineCorpus(spark, dataset_lines(lines))
    column = F.struct("position", "column_name", "n_non_empty", "n_empty", "n_distinct", "is_key", "frequent_values")
    profiles = corpus.profiles(5).groupBy("dataset").agg(F.array_sort(F.collect_list(column)).alias("profile"))
    errors = errors.select(F.substring_index("file_name", ".", 1).alias("dataset"), "error")
    outcome = F.when(F.col("path").isNull(), "no_file").when(F.col("error").isNotNull(), "unreadable").otherwise("profiled")
    counts = corpus.parsed.record_counts().select("dataset", "n_records", "n_ragged")
    found = (catalog.join(first, "dataset", "left").join(errors, "dataset", "left").join(counts, "dataset", "left")
             .join(profiles, "dataset", "left").withColumn("outcome", outcome))
    # a file without any line has no header, so no columns
    whole = lambda name, empty: F.when(F.col("outcome") == "profiled", F.coalesce(name, empty)).alias(name)
    found = stored(found.select("dataset", "outcome", "error", whole("n_records", F.lit(0)), whole("n_ragged", F.lit(0)),
                                whole("profile", F.array())), "delivery-profiles")

    write_profile_documents(profile_documents(corpus), f"{out_dir}/documents")
    found.where("outcome = 'unreadable'").select("dataset", "error").write.mode("overwrite").parquet(f"{out_dir}/problems")
    status = F.when(F.col("outcome") == "profiled", SUCCEEDED).when(F.col("outcome") == "unreadable", FAILED).otherwise("no_file")
    append_runs(found.select("dataset", status.alias("status")), f"{out_dir}/runs", started)
    return found.drop("error")


def type_delivery(spark: SparkSession, folder: str, label_file: str, vocabulary: DataFrame, out_dir: str) -> DataFrame:
    """Semantic types of delivered column extracts (``<dataset>.<column>.txt.gz``), checked against labels.

    Returns one row per file: file_name, outcome (``typed`` or ``unreadable``), total_n, histogram,
    prediction_type, true_type and is_correct. Writes ``types``, one result document per typed column,
    and ``problems``, the unreadable files with their errors, below ``out_dir``.
    """
    files = listed_files(spark, folder, "*.txt*")
    lines, errors = delivered_lines(files)
    typed = S.typed_values(S.extract_counts(extract_values(lines)), S.dictionary_terms(vocabulary))
    labels = S.ground_truth(read_label_csv(spark, label_file)).select("file_name", "true_type")
    found = (files.select("file_name").join(errors, "file_name", "left").join(S.predictions(S.histograms(typed)), "file_name", "left")
             .join(labels, "file_name", "left")
             .withColumn("outcome", F.when(F.col("error").isNull(), "typed").otherwise("unreadable"))
             .withColumn("is_correct", F.col("prediction_type") == F.col("true_type")))
    found = stored(found.select("file_name", "outcome", "total_n", "histogram", "prediction_type", "true_type", "is_correct", "error"),
                   "delivery-types")
    write_semantic_results(found.where("outcome = 'typed'").drop("outcome", "error"), f"{out_dir}/types")
    found.where("outcome = 'unreadable'").select("file_name", "error").write.mode("overwrite").parquet(f"{out_dir}/problems")
    return found.drop("error")


def import_dataset_files(spark: SparkSession, catalog_file: str, folder: str, tables: str) -> list[str]:
    """Import the catalogued dataset files of ``folder`` (``<dataset>.tsv`` or ``.tsv.gz``).

    ``catalog_file`` lists dataset and title, separated by a tab. Writes the tables
    ``dataset_catalog`` and ``source_lines`` below ``tables``, and a failed run in
    ``run_log`` for every unreadable file. Returns the datasets of those files. Of
    several files of one dataset, the first by path counts.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    catalog = spark.read.csv(catalog_file, sep="\t", schema="dataset string, title string")
    catalog.select("dataset", "title", F.lit(None).cast("string").alias("category"),
                   F.lit(None).cast("timestamp_ntz").alias("updated_at")
                   ).write.mode("overwrite").parquet(f"{tables}/dataset_catalog.parquet")
    lines = f"{tables}/source_lines.parquet"
    files = without_imported(listed_files(spark, folder, "*.tsv*"), lines, "dataset")
    files = files.join(catalog.select("dataset").distinct(), "dataset").groupBy("dataset").agg(F.min("path").alias("path"))
    # the reader takes paths, so the names of new files (not their rows) come to the driver
    new = {row.path: row.dataset for row in files.orderBy("path").collect()}
    failed = [new[path] for path in append_readable(lambda paths: read_dataset_files(spark, paths), [*new], lines)]
    record_runs(spark, f"{tables}/run_log.parquet", dict.fromkeys(failed, FAILED), started)
    return failed


def import_extract_files(spark: SparkSession, folder: str, tables: str) -> list[str]:
    """Import column extracts (``<dataset>.<column>.txt.gz``) into the table ``column_extracts``.

    Returns the paths of unreadable files.
    """
    table = f"{tables}/column_extracts.parquet"
    files = without_imported(listed_files(spark, folder, "*.txt*"), table, "file_name")
    paths = [row.path for row in files.select("path").orderBy("path").collect()]
    return append_readable(lambda some: read_extract_files(spark, some), paths, table)


def import_labels(spark: SparkSession, path: str, tables: str) -> None:
    """Replace the table ``true_types`` by a sheet of hand-assigned types."""
    read_label_csv(spark, path).write.mode("overwrite").parquet(f"{tables}/true_types.parquet")
