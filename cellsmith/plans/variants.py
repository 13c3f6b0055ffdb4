"""Spelling-variant clusters of categorical request fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import collapse_spaces
from cellsmith.operators import graph as G
from cellsmith.plans.complaints import current_requests

VARIANT_FIELDS = ["complaint_type", "descriptor", "borough", "city", "agency"]


def variant_clusters(spark: SparkSession, values: DataFrame) -> DataFrame:
    """Cluster raw values per field by chains of one-character edits of their
    normal forms.  ``values``: ``field, value, n`` (n requests per raw value).
    Returns ``field, value, n, representative, cluster_size``."""
    v = values.withColumn("form", collapse_spaces(F.col("value")))
    forms = v.groupBy("field", "form").agg(F.sum("n").alias("form_n"))
    edges = G.one_edit_links(forms, ["field"])
    comp = G.connected_components(spark, forms, edges, ["field"])
    sized = forms.join(comp, ["field", "form"])
    best = F.min(F.struct((-F.col("form_n")).alias("k"), F.col("form").alias("f")))
    named = sized.groupBy("field", "component").agg(best["f"].alias("representative"),
                                                    F.count("*").cast("int").alias("cluster_size"))
    clusters = comp.join(named, ["field", "component"]).drop("component")
    return v.join(clusters, ["field", "form"]).select(
        "field", "value", F.col("n").cast("long").alias("n"), "representative", "cluster_size")


def value_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Variant clusters of complaint type, descriptor, borough, city and agency."""
    cur = current_requests(spark, folder, VARIANT_FIELDS)
    cells = cur.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in VARIANT_FIELDS])))
    values = (cells.where(F.col("value").isNotNull())
              .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))
    return variant_clusters(spark, values)
