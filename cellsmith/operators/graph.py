"""Connected components and one-edit neighbourhoods as DataFrame jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.session import checkpoint_root

#: Links that a task joins at once. Graphs with more are joined by shuffles.
TASK_LINKS = 1 << 17


def one_edit_links(forms: DataFrame, keys: Sequence[str], form: str = "form") -> DataFrame:
    """Edges ``keys, src, dst`` between forms at edit distance exactly 1.

    Two strings are one substitution apart exactly when deleting the same
    position from both gives the same string, and one insertion apart when
    deleting some position of the longer gives the shorter.  Both cases are
    found by equi-joins on deletion keys; each group of strings sharing a
    positioned deletion is linked as a star to its smallest member (all of
    them are mutually one edit apart), so no group emits all its pairs.
    """
    keys = list(keys)
    s = F.col(form)
    dels = forms.select(*keys, form, F.posexplode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30)))
    )).alias("pos", "deleted")).where(F.length(s) > 0)
    group = Window.partitionBy(*keys, "deleted", "pos")
    substitutions = (dels.withColumn("_center", F.min(form).over(group))
                     .where(F.col(form) != F.col("_center"))
                     .select(*keys, F.col("_center").alias("src"), F.col(form).alias("dst")))
    whole = forms.select(*keys, F.col(form).alias("deleted"))
    insertions = (dels.join(whole, keys + ["deleted"])
                  .select(*keys, F.col("deleted").alias("src"), F.col(form).alias("dst")))
    return substitutions.unionByName(insertions).distinct()


def _joined(links: DataFrame, most: int) -> DataFrame:
    """Links that connect the same nodes as ``links`` (keys, src, dst), without a shuffle.

    Each task turns up to about ``most`` links at a time into stars around their smallest nodes;
    ``most`` links or fewer in one task become the components themselves.
    """
    def stars(parent: dict, schema: pa.Schema) -> pa.RecordBatch:
        rows = []
        for x in parent:
            root = x
            while parent[root] != root:
                parent[root] = root = parent[parent[root]]
            if root != x:
                rows.append((*x, root[-1]))
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary()).cast(f.type, safe=False) if pa.types.is_string(f.type) else pa.array(c, f.type)
             for c, f in zip(columns, schema)], schema=schema)

    def join(batches):
        parent, n, schema = {}, 0, None
        for batch in batches:
            schema = batch.schema
            # texts are compared as bytes, as Spark does
            *keys, src, dst = [(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist() for c in batch.columns]
            for x, y in zip(zip(*keys, src), zip(*keys, dst)):
                parent.setdefault(x, x)
                parent.setdefault(y, y)
                while parent[x] != x:
                    parent[x] = x = parent[parent[x]]
                while parent[y] != y:
                    parent[y] = y = parent[parent[y]]
                if x[-1] < y[-1]:
                    parent[y] = x
                else:
                    parent[x] = y
            n += batch.num_rows
            if n > most:
                yield stars(parent, schema)
                parent, n = {}, 0
        if parent:
            yield stars(parent, schema)

    return links.mapInArrow(join, links.schema)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         keys: Sequence[str] = (), node: str = "form") -> DataFrame:
    """Label every node with the smallest node of its component.

    Tasks first join the links they have. If ``TASK_LINKS`` or fewer are left, one more
    task joins these: rounds of shuffles would cost far more than the links themselves.
    Larger graphs alternate two steps until the links stay the same, which takes a number
    of rounds that grows with the logarithm of the longest chain: each node first
    links its larger neighbours, then its smaller ones, to the smallest node it
    knows. Components end as stars around their smallest node. Every round is
    checkpointed to the shared checkpoint folder. Returns ``keys, node, component``.
    """
    keys = list(keys)
    checkpoint_root(spark)

    def reversed_(links: DataFrame) -> DataFrame:
        return links.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))

    def least(links: DataFrame) -> DataFrame:
        return links.groupBy(*keys, "src").agg(F.min("dst").alias("m"))

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64(*keys, "src", "dst").cast("decimal(38,0)"))).first()

    # every link leads from a larger node to a smaller one
    links = _joined(edges.where("src != dst").select(
        *keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")), TASK_LINKS).checkpoint()
    before = state(links)
    small = before[0] <= TASK_LINKS
    if small:
        links = _joined(links.coalesce(1), TASK_LINKS)
    while not small:
        back = reversed_(links)
        links = (back.join(least(links.unionByName(back)), [*keys, "src"])
                 .select(*keys, F.col("dst").alias("src"), F.least("src", "m").alias("dst")))
        smallest = least(links)
        links = (links.join(smallest, [*keys, "src"]).where("dst != m")
                 .select(*keys, F.col("dst").alias("src"), F.col("m").alias("dst"))
                 .unionByName(smallest.withColumnRenamed("m", "dst")))
        links = links.distinct().checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    labels = links.select(*keys, F.col("src").alias(node), F.col("dst").alias("component"))
    return (nodes.select(*keys, node).distinct().join(labels, [*keys, node], "left")
            .select(*keys, node, F.coalesce("component", node).alias("component")))
