"""What the reports send between tasks: large tables only where they must."""

from __future__ import annotations

import re

import pytest

from cellsmith.plans.relations import joinable_columns
from cellsmith.sources.datasets import attach_headers


@pytest.fixture
def no_automatic_broadcast(spark):
    """Tables count as too large to be sent to every task, unless their size was checked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_records_stay_where_they_are_when_headers_join(spark, no_automatic_broadcast, capsys):
    records = spark.createDataFrame(
        [("a", i // 2, i, [f"v{i}"], 1) for i in range(5)], "dataset string, chunk long, record_no long, fields array<string>, n_fields int")
    joined = attach_headers(records)
    joined.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert {(r.record_no, tuple(r.header), r.n_columns) for r in joined.collect()} == {(i, ("v0",), 1) for i in range(5)}


def test_values_are_dealt_once(spark, no_automatic_broadcast, tmp_path, capsys):
    lines = [(d, i, line) for d in ("a", "b") for i, line in enumerate(["id", "x", " x", "y", "No Data"], 1)]
    spark.createDataFrame(lines, "dataset string, line_no long, line string").write.parquet(f"{tmp_path}/source_lines.parquet")
    found = joinable_columns(spark, str(tmp_path))
    found.explain()
    assert not re.search(r"hashpartitioning\(dataset#\d+, position#\d+, value#\d+", capsys.readouterr().out)
    assert {(r.dataset, r.other_dataset, r.n_values, r.n_shared) for r in found.collect()} == {("a", "b", 2, 2), ("b", "a", 2, 2)}
