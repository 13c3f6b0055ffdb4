"""Profiling jobs over the raw dataset files of a corpus.

Each function takes a session and the folder holding the corpus tables
(``source_lines``, ``dataset_catalog``, ``run_log``) and returns a lazy
DataFrame.  The raw lines are parsed into records once per job
(``ParsedDatasets``) and every statistic is derived from the weighted value
counts of the kept cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import strip
from cellsmith.operators import profile as P
from cellsmith.operators.joins import sized_broadcast
from cellsmith.sources.datasets import ParsedDatasets, unquoted_lines
from cellsmith.sources.records import DEFAULT_CHUNK_LINES
from cellsmith.plans.written import files_key as _files_key_of, reuse as _reuse
from cellsmith.sources.tables import read_table


def _files_key(spark: SparkSession, lines: DataFrame, chunk_lines: int) -> tuple:
    return _files_key_of(spark, lines) + (chunk_lines,)


def parsed_lines(spark: SparkSession, lines: DataFrame,
                 chunk_lines: int = DEFAULT_CHUNK_LINES) -> ParsedDatasets:
    """Parse a line table read from files, reusing this session's earlier
    parse of the same files."""
    from cellsmith.sources.datasets import attach_headers
    from cellsmith.sources.records import assemble_records
    key = ("records",) + _files_key(spark, lines, chunk_lines)
    records = _reuse(spark, key, "records",
                     lambda: attach_headers(assemble_records(lines, chunk_lines)))
    return ParsedDatasets(None, records=records)


class Corpus:
    """Parsed datasets of one folder with the derived tables most reports use.

    The parse and the typed value counts (one row per column and distinct
    value, with its value type) are written once per session and shared by
    all reports; statistics then scan the small typed table.  With
    ``catalogued_only`` the reports cover only datasets listed in the
    folder's catalog.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 chunk_lines: int = DEFAULT_CHUNK_LINES, catalogued_only: bool = False):
        self.spark = spark
        self.folder = folder
        lines = read_table(spark, folder, "source_lines")
        self._key = _files_key(spark, lines, chunk_lines)
        self._all = parsed_lines(spark, lines, chunk_lines)
        self._ids = None
        parsed = self._all
        if catalogued_only:
            self._ids = sized_broadcast(catalog_ids(spark, folder))
            lines = lines.join(self._ids, "dataset", "left_semi")
            parsed = parsed.restrict(self._ids)
        self.lines = lines
        self.parsed = parsed

    def _restricted(self, df: DataFrame) -> DataFrame:
        return df if self._ids is None else df.join(self._ids, "dataset", "left_semi")

    def typed_counts(self) -> DataFrame:
        if self._key is None:
            return P.with_value_type(P.value_counts(self.parsed.cells()))
        key = ("typed",) + self._key
        all_parsed = self._all
        typed = _reuse(self.spark, key, "typed-counts",
                       lambda: P.with_value_type(P.value_counts(all_parsed.cells())))
        return self._restricted(typed)

    def value_counts(self) -> DataFrame:
        return self.typed_counts().select("dataset", "position", "value", "n")

    def n_records(self) -> DataFrame:
        return self.parsed.record_counts().select("dataset", "n_records")

    def profiles(self, k: int = 5) -> DataFrame:
        return P.column_profiles(self.parsed.columns(), self.value_counts(), self.n_records(), k)


def catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dataset ids of the catalog."""
    return read_table(spark, folder, "dataset_catalog").select("dataset").distinct()


def parse_quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of fields after the header, every header copy dropped."""
    return Corpus(spark, folder).parsed.quoted_records()


def parse_unquoted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines split on every tab, quotes kept as data."""
    return unquoted_lines(read_table(spark, folder, "source_lines"))


def dataset_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header register with blank, duplicate and dotted names flagged."""
    return Corpus(spark, folder).parsed.header_register()


def dataset_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell per column of every kept record."""
    return Corpus(spark, folder).parsed.cells().select(
        "dataset", F.col("record_no").cast("long").alias("record_no"),
        F.col("position").cast("int").alias("position"), "column_name", "value")


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count differs from their header's."""
    return Corpus(spark, folder).parsed.ragged().select(
        "dataset", F.col("record_no").cast("long").alias("record_no"),
        F.col("first_line_no").cast("long").alias("first_line_no"),
        F.col("expected").cast("int").alias("expected"),
        F.col("found").cast("int").alias("found"), "kind")


def cell_value_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cell value of each column with its value type."""
    t = Corpus(spark, folder).typed_counts()
    return t.select("dataset", F.col("position").cast("int").alias("position"), "value",
                    F.col("n").cast("long").alias("n"), "type", "is_empty")


def _stats_out(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("dataset", F.col("position").cast("int").alias("position"), *cols)


def integer_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean and population deviation of integer cells."""
    s = P.integer_stats(Corpus(spark, folder).typed_counts())
    return _stats_out(s, "n", "min_value", "max_value", "mean", "stddev")


def real_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean and population deviation of real cells."""
    s = P.real_stats(Corpus(spark, folder).typed_counts())
    return _stats_out(s, "n", "min_value", "max_value", "mean", "stddev")


def date_column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest date or time values in calendar order."""
    s = P.date_ranges(Corpus(spark, folder).typed_counts())
    return _stats_out(s, "n", "min_value", "max_value")


def text_column_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Number of text cells and their average stripped length."""
    s = P.text_lengths(Corpus(spark, folder).typed_counts())
    return _stats_out(s, "n", "average_length")


def extreme_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Five shortest and five longest distinct text values per column."""
    s = P.extreme_texts(Corpus(spark, folder).typed_counts(), 5)
    return _stats_out(s, "shortest_values", "longest_values")


def column_quality_flags(spark: SparkSession, folder: str,
                         max_empty_share: float = 0.5) -> DataFrame:
    """Columns with too many missing cells or with several value types."""
    corpus = Corpus(spark, folder)
    typed = corpus.typed_counts()
    sizes = typed.groupBy("dataset", "position").agg(
        F.sum("n").cast("long").alias("n_cells"),
        F.sum(F.when(F.col("is_empty"), F.col("n")).otherwise(0)).cast("long").alias("_empty"))
    types = P.column_type_sets(typed, skip_blank=True)
    cols = corpus.parsed.columns()
    out = (cols.join(sizes, ["dataset", "position"], "left")
           .join(types, ["dataset", "position"], "left")
           .select("dataset", F.col("position").cast("int").alias("position"), "column_name",
                   F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
                   F.when(F.coalesce("n_cells", F.lit(0)) > 0,
                          F.col("_empty") / F.col("n_cells")).cast("double").alias("empty_share"),
                   F.coalesce("types", F.array().cast("array<string>")).alias("types")))
    return out.select("*", (F.col("empty_share") > F.lit(max_empty_share))
                      .alias("mostly_empty"),
                      (F.size("types") >= 2).alias("mixed_types")) \
              .withColumn("mostly_empty", F.coalesce("mostly_empty", F.lit(False)))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset file: lines, kept records, header copies, ragged records,
    columns and key candidates."""
    corpus = Corpus(spark, folder)
    n_lines = corpus.lines.groupBy("dataset").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
    counts = corpus.parsed.record_counts()
    keys = (corpus.profiles().groupBy("dataset")
            .agg(F.count_if("is_key").cast("int").alias("n_key_candidates")))
    return (n_lines.join(counts, "dataset", "left").join(keys, "dataset", "left")
            .select("dataset", "n_lines", F.col("n_columns").cast("int").alias("n_columns"),
                    "n_header_copies", "n_ragged", "n_records",
                    F.coalesce("n_key_candidates", F.lit(0)).cast("int")
                    .alias("n_key_candidates")))


def profile_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, key candidacy and five most frequent values of every column of
    every catalogued dataset file."""
    return Corpus(spark, folder, catalogued_only=True).profiles(5)


def _typed_columns(corpus: Corpus) -> DataFrame:
    return P.column_type_sets(corpus.typed_counts())


def corpus_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets and columns profiled and how many columns hold each value type."""
    corpus = Corpus(spark, folder, catalogued_only=True)
    cols = corpus.parsed.columns().join(_typed_columns(corpus), ["dataset", "position"], "left")
    has = lambda t: F.coalesce(F.array_contains("types", t), F.lit(False))
    totals = cols.agg(
        F.count_distinct("dataset").cast("long").alias("n_datasets"),
        F.count(F.lit(1)).cast("long").alias("n_all_columns"),
        F.array(*[F.struct(F.lit(t).alias("type"),
                           F.count_if(has(t)).cast("long").alias("n_columns"))
                  for t in rules.VALUE_TYPE_ORDER]).alias("_per_type"))
    return totals.select(F.inline("_per_type"), "n_datasets", "n_all_columns")


def type_set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per exact combination of two or more value types."""
    corpus = Corpus(spark, folder, catalogued_only=True)
    return (_typed_columns(corpus).where(F.size("types") >= 2)
            .groupBy("types").agg(F.count(F.lit(1)).cast("long").alias("n_columns")))
