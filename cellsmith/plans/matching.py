"""Edit-distance dictionary matching and cosine prototype matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import normalize_term
from cellsmith.operators import matching as M
from cellsmith.plans.semantic import dictionary
from cellsmith.sources.tables import read_table


def fuzzy_dictionary_matches(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Nearest dictionary term within ``max_distance`` edits for each extract
    value that is not itself a term."""
    terms = dictionary(spark, folder).select("term", "semantic_type")
    values = (read_table(spark, folder, "column_extracts")
              .select(normalize_term(F.col("value")).alias("value")).distinct()
              .where(F.col("value") != "")
              .join(terms.select(F.col("term").alias("value")), "value", "left_anti"))
    return M.nearest_terms(values, terms, max_distance)


def label_prototypes(embeddings: DataFrame) -> DataFrame:
    """One prototype per label: the embedding of its lowest ``vec_id``."""
    return (embeddings.where(F.col("label").isNotNull())
            .groupBy("label").agg(F.min_by("embedding", "vec_id").alias("embedding")))


def cosine_prototype_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Best label by cosine similarity to each label's prototype, per vector."""
    emb = read_table(spark, folder, "embeddings")
    scored = M.best_prototype(emb, label_prototypes(emb))
    return scored.select(F.col("vec_id").cast("long").alias("vec_id"), "best_label", "cosine")
