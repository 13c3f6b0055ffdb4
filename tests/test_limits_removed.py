"""Long chains, many labels and replaced files give whole and current results."""

from __future__ import annotations

import random
import tempfile

from cellsmith.operators.graph import connected_components
from cellsmith.operators.matching import best_prototype
from cellsmith.operators.sketches import frequent_items
from cellsmith.plans.corpus import dataset_summary


def test_shuffled_chain_is_one_component(spark):
    names = [f"{i:05d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    nodes = spark.createDataFrame([(n,) for n in names], "form string")
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    rows = connected_components(spark, nodes, edges).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {"00000"}


def test_more_labels_than_one_block(spark):
    vectors = [(i, [float(i), 1.0, 0.0]) for i in range(5000)]
    prototypes = spark.createDataFrame(vectors, "label int, embedding array<double>")
    some = spark.createDataFrame([(7, [14.0, 2.0, 0.0]), (8, None), (9, [0.0, 0.0, 1.0]), (10, [1.0])],
                                 "vec_id int, embedding array<double>")
    got = {r.vec_id: (r.best_label, round(r.cosine, 9)) for r in best_prototype(some, prototypes).collect()}
    assert got == {7: (7, 1.0), 8: (0, 0.0), 9: (0, 0.0), 10: (0, 0.0)}


def test_equally_common_items_are_reported(spark):
    df = spark.range(3000).selectExpr("1 as k", "cast(id % 300 as string) as item")
    rows = frequent_items(df, ["k"], "item", 0.01, 20).collect()
    assert len(rows) == 20 and all(r.n_total == 3000 and abs(r.n_estimate - 10) <= 30 for r in rows)


def test_replaced_table_is_read_anew(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="replaced-")
    lines = spark.read.parquet(f"{sf0001}/source_lines.parquet")
    for name in ("dataset_catalog", "run_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines.toPandas().to_parquet(f"{folder}/source_lines.parquet")
    before = dataset_summary(spark, folder).count()
    one = lines.first().dataset
    lines.where(lines.dataset == one).toPandas().to_parquet(f"{folder}/source_lines.parquet")
    spark.catalog.refreshByPath(folder)
    assert before > 1 and dataset_summary(spark, folder).count() == 1
