"""Semantic typing of column values: patterns, dictionary, keywords, prediction.

A value's semantic type depends only on the value, so the cascade runs once
per distinct value and the weights are summed afterwards.  The dictionary is
joined by exact term; it is broadcast when its size check passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import file_column, file_dataset, normalize_term
from cellsmith.operators.joins import sized_broadcast

HISTOGRAM_TYPE = "array<struct<semantic_type:string,n:bigint>>"


# ---------------------------------------------------------------- extracts

def extract_counts(extracts: DataFrame) -> DataFrame:
    """Weighted values per extract file.

    Identical rows are re-deliveries and count once; a NULL count means 1;
    different rows with the same value are summed.  Written as one grouped
    aggregate with a distinct sum so that only one shuffle is needed.
    """
    counts = extracts.groupBy("file_name", "value").agg(
        (F.coalesce(F.sum_distinct("n"), F.lit(0))
         + F.max(F.col("n").isNull().cast("long"))).cast("long").alias("n"))
    return counts.select(file_dataset(F.col("file_name")).alias("dataset"),
                         file_column(F.col("file_name")).alias("column_name"),
                         "file_name", "value", "n")


# -------------------------------------------------------------- dictionary

def dictionary_terms(vocabulary: DataFrame) -> DataFrame:
    """One semantic type per normalised term, the highest priority winning."""
    v = (vocabulary.select(normalize_term(F.col("term")).alias("term"), "semantic_type", "priority")
         .where(F.col("term") != ""))
    return v.groupBy("term").agg(
        F.max_by("semantic_type", "priority").alias("semantic_type"),
        F.max("priority").cast("int").alias("priority"),
        F.count_distinct("semantic_type").cast("int").alias("n_types"))


def dictionary_conflicts(vocabulary: DataFrame) -> DataFrame:
    """Terms listed under more than one semantic type, with the winner."""
    v = (vocabulary.select(normalize_term(F.col("term")).alias("term"), "semantic_type", "priority")
         .where(F.col("term") != ""))
    return (v.groupBy("term").agg(
        F.array_sort(F.collect_set("semantic_type")).alias("types"),
        F.max_by("semantic_type", "priority").alias("winner"),
        F.count(F.lit(1)).cast("long").alias("n_rows"))
        .where(F.size("types") >= 2))


# ----------------------------------------------------------------- cascade

def classify_values(values: DataFrame, dictionary: DataFrame, value: str = "value",
                    broadcast_dictionary: bool = True) -> DataFrame:
    """Add ``pattern_type``, ``dictionary_type``, ``keyword_type`` and the
    cascade result ``semantic_type`` to a table of values.

    The lower-cased, unstripped value is compared with dictionary terms.
    """
    d = dictionary.select(F.col("term").alias("_term"), F.col("semantic_type").alias("dictionary_type"))
    if broadcast_dictionary:
        d = sized_broadcast(d)
    v = values.withColumn("_lower", F.lower(F.col(value)))
    joined = v.join(d, v["_lower"] == d["_term"], "left").drop("_term", "_lower")
    return (joined
            .withColumn("pattern_type", rules.pattern_type(F.col(value)))
            .withColumn("keyword_type", rules.keyword_type(F.col(value)))
            .withColumn("semantic_type", F.coalesce("pattern_type", "dictionary_type",
                                                    "keyword_type", F.lit(rules.OTHER))))


def typed_values(counts: DataFrame, dictionary: DataFrame, value: str = "value") -> DataFrame:
    """Semantic type of every weighted value.

    Value counts are already distinct per column, so the cascade runs in the
    same map stage as the broadcast dictionary lookup; typing distinct values
    separately would cost a shuffle join that outweighs the saved matching.
    """
    return classify_values(counts, dictionary, value).drop(
        "pattern_type", "dictionary_type", "keyword_type")


# --------------------------------------------------------------- histogram

def histograms(typed: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Summed weight per semantic type for each column: ``keys, semantic_type, n``."""
    return typed.groupBy(*keys, "semantic_type").agg(F.sum("n").cast("long").alias("n"))


def apply_hints(hist: DataFrame, hints: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Relabel leftover weight by a hint: ``other`` goes to a name hint, and
    ``street_name`` to ``address``; types are merged afterwards.

    ``hints``: ``keys, hint``.
    """
    h = hist.join(hints, list(keys), "left")
    moved = (F.when((F.col("semantic_type") == rules.OTHER) & F.col("hint").isin(rules.NAME_HINTS),
                    F.col("hint"))
             .when((F.col("semantic_type") == "street_name") & (F.col("hint") == rules.ADDRESS_HINT),
                   F.lit(rules.ADDRESS_HINT))
             .otherwise(F.col("semantic_type")))
    return h.withColumn("semantic_type", moved).groupBy(*keys, "semantic_type").agg(
        F.sum("n").cast("long").alias("n"))


def predictions(hist: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Histogram array (n descending, then type) and predicted type per column.

    The prediction is the heaviest type other than ``other`` (ties by name);
    ``other`` only when it is the only type.
    """
    # Sorting key: descending weight then ascending name; arrays of structs
    # sort field by field, so the weight is negated.
    entries = F.struct((-F.col("n")).alias("_k"), F.col("semantic_type"), F.col("n"))
    pred_key = F.struct((F.col("semantic_type") == rules.OTHER).alias("_o"),
                        (-F.col("n")).alias("_k"), F.col("semantic_type").alias("t"))
    agg = hist.groupBy(*keys).agg(
        F.array_sort(F.collect_list(entries)).alias("_h"),
        F.min(pred_key).alias("_p"),
        F.sum("n").cast("long").alias("total_n"))
    return agg.select(
        *keys, "total_n",
        F.transform("_h", lambda e: F.struct(e["semantic_type"].alias("semantic_type"),
                                             e["n"].alias("n"))).cast(HISTOGRAM_TYPE).alias("histogram"),
        F.col("_p.t").alias("prediction_type"))


# ----------------------------------------------------------------- labels

def ground_truth(true_types: DataFrame) -> DataFrame:
    """Normalised true type per extract file; conflicting labels give NULL."""
    t = true_types.select(F.regexp_replace("file", "'", "").alias("file_name"),
                          normalize_term(F.col("true_type")).alias("label"))
    g = t.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    true_type = F.when(F.size("labels") == 1, F.col("labels")[0])
    return g.select("file_name", true_type.alias("true_type"), "labels", "n_rows",
                    F.coalesce(true_type.isin(rules.SEMANTIC_LABELS), F.lit(False)).alias("is_known"))


def manual_hints(manual_labels: DataFrame) -> DataFrame:
    """First manual label per file, normalised, as a hint."""
    first = F.try_element_at(F.col("manual_labels"), F.lit(1))["semantic_type"]
    return manual_labels.select("file_name", normalize_term(first).alias("hint"))


def manual_label_lists(manual_labels: DataFrame) -> DataFrame:
    return manual_labels.select(
        "file_name",
        normalize_term(F.try_element_at(F.col("manual_labels"), F.lit(1))["semantic_type"]).alias("manual_first"),
        F.transform("manual_labels", lambda m: normalize_term(m["semantic_type"])).alias("manual_all"))


def evaluation(scored: DataFrame, spark_labels: DataFrame) -> DataFrame:
    """Per label: correct, actual and predicted column counts, precision, recall.

    ``scored``: ``true_type, prediction_type`` per column; ``spark_labels``:
    the label list as ``semantic_type``.
    """
    actual = scored.groupBy(F.col("true_type").alias("semantic_type")).agg(
        F.count(F.lit(1)).alias("n_actual"),
        F.count_if(F.col("true_type") == F.col("prediction_type")).alias("n_correct"))
    predicted = scored.groupBy(F.col("prediction_type").alias("semantic_type")).agg(
        F.count(F.lit(1)).alias("n_predicted"))
    out = (spark_labels.join(actual, "semantic_type", "left").join(predicted, "semantic_type", "left")
           .select("semantic_type",
                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("n_correct", "n_actual", "n_predicted")]))
    return out.select("*",
                      F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted"))
                      .cast("double").alias("precision"),
                      F.when(F.col("n_actual") > 0, F.col("n_correct") / F.col("n_actual"))
                      .cast("double").alias("recall"))


def harvest_terms(counts: DataFrame, truth: DataFrame, dictionary: DataFrame,
                  labels: Sequence[str] = rules.DICTIONARY_LABELS) -> DataFrame:
    """New dictionary terms from columns whose true type is a dictionary label."""
    labelled = truth.where(F.col("true_type").isin(list(labels))).select(
        "file_name", F.col("true_type").alias("semantic_type"))
    vals = (counts.join(labelled, "file_name")
            .select("file_name", "semantic_type", normalize_term(F.col("value")).alias("term"), "n")
            .where(~F.col("term").isin("", "no data")))
    known = dictionary.select("term")
    return (vals.join(known, "term", "left_anti")
            .groupBy("term", "semantic_type")
            .agg(F.count_distinct("file_name").cast("long").alias("n_files"),
                 F.sum("n").cast("long").alias("n")))
