"""Growing the dictionary from confidently typed columns, round by round."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import normalize_term
from cellsmith.operators import semantic as S
from cellsmith.plans.semantic import dictionary, weighted_values
from cellsmith.session import checkpoint_root


def propose_terms(counts: DataFrame, terms: DataFrame, min_share: float = 0.5) -> DataFrame:
    """New terms proposed by files whose predicted dictionary label holds at
    least ``min_share`` of their weight: their ``other`` values, normalised,
    that are not yet terms.  Returns ``term, semantic_type, priority``."""
    typed = S.typed_values(counts, terms)
    hist = S.histograms(typed)
    pred = S.predictions(hist)
    label_weight = hist.select("file_name", F.col("semantic_type").alias("prediction_type"),
                               F.col("n").alias("_lw"))
    confident = (pred.where(F.col("prediction_type").isin(rules.DICTIONARY_LABELS))
                 .join(label_weight, ["file_name", "prediction_type"])
                 .where(F.col("_lw") >= F.lit(min_share) * F.col("total_n"))
                 .select("file_name", F.col("prediction_type").alias("label")))
    cand = (typed.where(F.col("semantic_type") == rules.OTHER)
            .join(confident, "file_name")
            .select(normalize_term(F.col("value")).alias("term"), "label", "n")
            .where(~F.col("term").isin("", "no data"))
            .join(terms.select("term"), "term", "left_anti"))
    weights = cand.groupBy("term", "label").agg(F.sum("n").alias("_w"))
    w = Window.partitionBy("term").orderBy(F.desc("_w"), F.asc("label"))
    best = weights.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    prio = F.create_map(*[x for k, v in rules.DICTIONARY_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    return best.select("term", F.col("label").alias("semantic_type"),
                       prio[F.col("label")].cast("int").alias("priority"))


def bootstrap(spark: SparkSession, counts: DataFrame, base: DataFrame) -> DataFrame:
    """Rounds of ``propose_terms`` until a round adds nothing.

    Each round's dictionary is checkpointed so the plan stays one round
    deep.  Returns ``term, semantic_type, round`` for every added term.
    """
    checkpoint_root(spark)
    counts = counts.persist()
    terms = base.select("term", "semantic_type", "priority").checkpoint()
    added = None
    for r in count(1):
        new = propose_terms(counts, terms).persist()
        new_rows = new.checkpoint()
        new.unpersist()
        if new_rows.limit(1).count() == 0:
            break
        tagged = new_rows.select("term", "semantic_type", F.lit(r).cast("int").alias("round"))
        added = tagged if added is None else added.unionByName(tagged)
        added = added.checkpoint()
        terms = terms.unionByName(new_rows).checkpoint()
    counts.unpersist()
    if added is None:
        return spark.createDataFrame([], "term string, semantic_type string, round int")
    return added


def vocabulary_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Terms added to the dictionary by bootstrapping, with the round that added each."""
    return bootstrap(spark, weighted_values(spark, folder), dictionary(spark, folder))
