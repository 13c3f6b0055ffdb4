"""Connected components of graphs that fit one task and of larger ones."""

from __future__ import annotations

import random

import pytest

from cellsmith.operators import graph


@pytest.fixture
def fifty_partitions(spark):
    """Shuffles make fifty partitions, however small."""
    names = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_small_graphs_take_few_tasks(spark, fifty_partitions):
    links = [(i, i + 1) for i in range(200)]
    random.Random(2).shuffle(links)
    nodes, edges = spark.range(201).toDF("form"), spark.createDataFrame(links, "src long, dst long")
    spark.sparkContext.setJobGroup("small graph", "components of a small graph")
    rows = graph.connected_components(spark, nodes, edges).collect()
    spark.sparkContext.setJobGroup("other", "other tests")
    assert len(rows) == 201 and {r.component for r in rows} == {0}
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("small graph") for s in tracker.getJobInfo(job).stageIds}
    assert sum(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 300


@pytest.mark.parametrize("task_links", [7, graph.TASK_LINKS])
def test_components_by_key(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    names = [f"{c}{i:02d}" for c in ("a", "é", "\U0001f600") for i in range(20)]
    links = [(k, a, b) for k in ("x", "y") for a, b in zip(names, names[1:]) if k == "x" or a[0] == b[0]]
    links += [("x", "a00", "a00"), ("x", "a03", "a01"), ("y", None, "a00"), (None, "a00", "a01"), *links[:5]]
    random.Random(3).shuffle(links)
    nodes = spark.createDataFrame([(k, n) for k in ("x", "y", None) for n in [*names, "alone"]], "key string, form string")
    edges = spark.createDataFrame(links, "key string, src string, dst string")
    rows = graph.connected_components(spark, nodes, edges, ["key"]).collect()
    expected = {("x", n): "a00" for n in names} | {("y", n): f"{n[0]}00" for n in names} | {(None, n): n for n in names}
    expected |= {(k, "alone"): "alone" for k in ("x", "y", None)}
    assert len(rows) == len(expected) and {(r.key, r.form): r.component for r in rows} == expected
