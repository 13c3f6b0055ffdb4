"""Column-extract and semantic-typing jobs.

Inputs are the delivered column extracts (``file_name, value, n``), the term
vocabulary, the hand-assigned true types and the second-opinion manual labels.
Weighted values are deduplicated once (``extract_counts``); typing, the
per-file histograms, predictions and their evaluation are lazy plans over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import normalize_term, strip
from cellsmith.operators import profile as P
from cellsmith.operators import semantic as S
from cellsmith.plans.written import files_key, reuse
from cellsmith.sources.tables import read_table


def weighted_values(spark: SparkSession, folder: str) -> DataFrame:
    return S.extract_counts(read_table(spark, folder, "column_extracts"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return S.dictionary_terms(read_table(spark, folder, "vocabulary"))


def typed_extract_values(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted extract values with their semantic type, written once per
    session for the extract and vocabulary files it was built from."""
    extracts = read_table(spark, folder, "column_extracts")
    vocabulary = read_table(spark, folder, "vocabulary")
    key = ("typed-extracts",) + files_key(spark, extracts, vocabulary)
    return reuse(spark, key, "typed-extracts",
                 lambda: S.typed_values(S.extract_counts(extracts), S.dictionary_terms(vocabulary)))


def truth(spark: SparkSession, folder: str) -> DataFrame:
    return S.ground_truth(read_table(spark, folder, "true_types"))


def extract_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted value counts keyed by dataset and column."""
    return weighted_values(spark, folder)


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Extract files with their dataset, column, distinct values and weight."""
    return (weighted_values(spark, folder)
            .groupBy("file_name", "dataset", "column_name")
            .agg(F.count(F.lit(1)).cast("long").alias("n_values"),
                 F.sum("n").cast("long").alias("total_n")))


def labelling_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent values with counts per extract file."""
    counts = weighted_values(spark, folder)
    files = counts.select("file_name", "dataset", "column_name").distinct()
    top = P.top_pairs(counts, 10, keys=["file_name"])
    return files.join(top, "file_name").select("file_name", "dataset", "column_name", "freq_item")


def write_labelling_sheet(sheet: DataFrame, out_dir: str) -> None:
    """Write the sheet as one UTF-8 CSV file with a header (pairs as JSON)."""
    (sheet.withColumn("freq_item", F.to_json("freq_item")).coalesce(1)
     .write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def extract_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each extract from its weighted value counts."""
    counts = P.with_value_type(weighted_values(spark, folder))
    keys = ["file_name"]
    comp = P.completeness(counts, keys)
    freq = P.top_values(counts, 5, keys=keys)
    weight = lambda t: F.sum(F.when(F.col("type") == t, F.col("n")).otherwise(0)).cast("long")
    types = counts.groupBy(*keys).agg(
        weight(rules.INTEGER).alias("n_integer"), weight(rules.REAL).alias("n_real"),
        weight(rules.DATE).alias("n_date"), weight(rules.TEXT).alias("n_text"))
    return (comp.join(freq, keys).join(types, keys)
            .select("file_name", "n_empty", "n_non_empty", "n_distinct", "frequent_values",
                    "n_integer", "n_real", "n_date", "n_text"))


def _distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "column_extracts").select("value").distinct()


def semantic_pattern_tags(spark: SparkSession, folder: str) -> DataFrame:
    """First semantic format pattern of each distinct extract value."""
    return _distinct_values(spark, folder).select("value", rules.pattern_type(F.col("value"))
                                                  .alias("pattern_type"))


def keyword_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword group of each distinct extract value."""
    return _distinct_values(spark, folder).select("value", rules.keyword_type(F.col("value"))
                                                  .alias("keyword_type"))


def dictionary_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Merged dictionary: one semantic type per term."""
    return dictionary(spark, folder)


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary terms filed under more than one semantic type."""
    return S.dictionary_conflicts(read_table(spark, folder, "vocabulary"))


def dictionary_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract values that are exactly a dictionary term."""
    c = S.classify_values(weighted_values(spark, folder), dictionary(spark, folder))
    return (c.where(F.col("dictionary_type").isNotNull())
            .select("file_name", "value", F.col("dictionary_type").alias("semantic_type"), "n"))


def value_semantic_types(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type of every weighted extract value."""
    return (typed_extract_values(spark, folder)
            .select("file_name", "value", "n", "semantic_type"))


def file_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram and predicted type of every extract file."""
    typed = typed_extract_values(spark, folder)
    pred = S.predictions(S.histograms(typed))
    files = typed.select("file_name", "dataset", "column_name").distinct()
    return files.join(pred, "file_name")


def semantic_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic histogram and predicted type per extract file, with its true type."""
    pred = file_predictions(spark, folder)
    t = truth(spark, folder).select("file_name", "true_type")
    return (pred.join(t, "file_name", "left")
            .select("dataset", "column_name", "file_name", "total_n", "histogram",
                    "prediction_type", "true_type"))


def write_semantic_results(results: DataFrame, out_dir: str) -> None:
    """One JSON result document per column (a line per extract file)."""
    results.write.mode("overwrite").json(out_dir)


def hinted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions where a manual hint relabels name-like leftovers."""
    typed = typed_extract_values(spark, folder)
    hints = S.manual_hints(read_table(spark, folder, "manual_labels"))
    hist = S.apply_hints(S.histograms(typed), hints)
    pred = S.predictions(hist)
    return (pred.join(hints, "file_name", "left")
            .select("file_name", "hint", "histogram", "prediction_type"))


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    pred = file_predictions(spark, folder).select("file_name", "prediction_type")
    t = truth(spark, folder).where(F.col("true_type").isNotNull())
    return pred.join(t, "file_name").select("file_name", "true_type", "prediction_type")


def semantic_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: correct, actual and predicted counts with precision and recall."""
    labels = spark.createDataFrame([(x,) for x in rules.SEMANTIC_LABELS], "semantic_type string")
    return S.evaluation(_scored(spark, folder), labels)


def semantic_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of (true type, predicted type) pairs over scored files."""
    return (_scored(spark, folder).groupBy("true_type", "prediction_type")
            .agg(F.count(F.lit(1)).cast("long").alias("n_columns")))


def ground_truth_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised, deduplicated true types per extract file."""
    return truth(spark, folder)


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of manual labels with the resolved true types."""
    m = S.manual_label_lists(read_table(spark, folder, "manual_labels"))
    t = truth(spark, folder).select("file_name", "true_type")
    j = m.join(t, "file_name")
    return j.select(
        "file_name", "true_type", "manual_first", "manual_all",
        F.when(F.col("true_type").isNotNull(),
               F.coalesce(F.col("manual_first") == F.col("true_type"), F.lit(False)))
        .alias("agrees_first"),
        F.when(F.col("true_type").isNotNull(),
               F.coalesce(F.array_contains("manual_all", F.col("true_type")), F.lit(False)))
        .alias("agrees_any"))


def vocabulary_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """New dictionary terms from columns whose true type is a dictionary label."""
    return S.harvest_terms(weighted_values(spark, folder), truth(spark, folder),
                           dictionary(spark, folder))
