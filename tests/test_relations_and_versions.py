"""Dependencies, joinable columns and version changes equal plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cellsmith.operators import relations
from cellsmith.plans.relations import column_dependencies, joinable_columns
from cellsmith.plans.versions import column_type_drift, dataset_version_changes
from tests.brute import BruteCorpus, value_type


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["odd", "sf0.001", "made"])
def folder(request, odd, sf0001, spark, tmp_path):
    if request.param != "made":
        return odd if request.param == "odd" else sf0001
    # Files made up for the test: moved, renamed and equally named columns, repeated records.
    files = {("a", 1): ["x\ty\tx", "1\t2\t3", "1\t2\t3", "4\t5\t6"], ("a", 2): ["x\tx\ty", "1\t3\t2", "4\t6\t5.5", '"q\tr"\t1\t2', '"q\tr"\t1\t2'],
             ("a", 0): ["z", "1", ""], ("b", 7): ["h"], ("b", 0): ["h\tk", "1\tNo Data", "4\t ", "7\t"], ("c", 0): ["z", "1", "1", "4"]}
    lines = [(d, v, i, line) for (d, v), own in files.items() for i, line in enumerate(own, 1)]
    df = spark.createDataFrame(lines, "dataset string, version long, line_no long, line string")
    df.where("version > 0").write.parquet(str(tmp_path / "source_versions.parquet"))
    df.where("version = 0").drop("version").write.parquet(str(tmp_path / "source_lines.parquet"))
    return str(tmp_path)


@pytest.fixture
def corpus(spark, folder):
    lines = spark.read.parquet(f"{folder}/source_lines.parquet").select("dataset", "line_no", "line").distinct()
    return BruteCorpus([tuple(r) for r in lines.collect()])


def test_column_dependencies(spark, folder, corpus):
    records = defaultdict(list)
    for d, _, _, _, fields in corpus.kept():
        records[d].append(fields)
    want = Counter()
    for d, own in records.items():
        for a in range(len(own[0])):
            for b in range(len(own[0])):
                if a != b:
                    groups = defaultdict(Counter)
                    for r in own:
                        groups[r[a]][r[b]] += 1
                    wrong = len(own) - sum(max(g.values()) for g in groups.values())
                    trivial = len(groups) == len(own) or len({r[b] for r in own}) == 1
                    want[d, a + 1, b + 1, len(own), len(groups), wrong, wrong == 0, trivial] += 1
    assert rows(column_dependencies(spark, folder)) == want


def test_more_pairs_of_values_make_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(relations, "TASK_PAIRS", 100)
    made = [[str(i % 50), str(i % 70), str(i % 10)] for i in range(400)]
    records = spark.createDataFrame([("a", r) for r in made], "dataset string, fields array<string>")
    counts = records.select("dataset", F.posexplode("fields").alias("position", "value")).groupBy(
        "dataset", (F.col("position") + 1).alias("position"), "value").agg(F.count("*").alias("n"))
    found = relations.column_dependencies(records, counts)
    want = {}
    for a in range(3):
        for b in {0, 1, 2} - {a}:
            groups = defaultdict(Counter)
            for r in made:
                groups[r[a]][r[b]] += 1
            want[a + 1, b + 1] = len(made) - sum(max(g.values()) for g in groups.values())
    assert {(r.determinant, r.dependent): r.n_exceptions for r in found.collect()} == want
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert ", 13), REPARTITION_BY_NUM" in plan and ", 26), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("list_columns", [1000, 2])
def test_joinable_columns(spark, folder, corpus, monkeypatch, list_columns):
    """Also when values stand in more columns than one list takes."""
    monkeypatch.setattr(relations, "LIST_COLUMNS", list_columns)
    values, raw, n = defaultdict(set), defaultdict(set), Counter()
    names = {(d, i): name for d in corpus.records for i, name in enumerate(corpus.header(d), 1)}
    for d, _, position, _, value in corpus.cells():
        raw[d, position].add(value)
        n[d, position] += 1
        if value.strip() not in ("", "No Data"):
            values[d, position].add(value.strip())
    want = Counter()
    for a, own in values.items():
        for b, others in values.items():
            if a[0] != b[0] and len(own & others) / len(own) >= 0.5:
                want[*a, *b, names[a], names[b], len(own), len(own & others), len(own & others) / len(own), len(raw[b]) == n[b]] += 1
    assert rows(joinable_columns(spark, folder)) == want


def runs_of(spark, folder):
    """Each dataset's runs in order: named columns and kept records."""
    old = spark.read.parquet(f"{folder}/source_versions.parquet").select("dataset", "version", "line_no", "line")
    now = spark.read.parquet(f"{folder}/source_lines.parquet").select("dataset", F.lit(10**9).alias("version"), "line_no", "line")
    files = BruteCorpus([((r.dataset, r.version), r.line_no, r.line) for r in old.unionByName(now).distinct().collect()])
    kept, out = defaultdict(list), defaultdict(list)
    for file, _, _, _, fields in files.kept():
        kept[file].append(fields)
    for file in sorted(files.records):
        seen = Counter()
        names = []
        for name in files.header(file):
            seen[name] += 1
            names.append((name, seen[name]))
        out[file[0]].append((names, kept[file]))
    return out


def test_column_type_drift(spark, folder):
    want = Counter()
    for d, runs in runs_of(spark, folder).items():
        for run, ((old, before), (new, after)) in enumerate(zip(runs, runs[1:]), 2):
            for name in set(old) & set(new):
                a, b = (Counter(t for r in records if (t := value_type(r[names.index(name)]))) for names, records in ((old, before), (new, after)))
                for t in a | b:
                    want[d, run, *name, t, a[t], b[t], a[t] / a.total() if a else None, b[t] / b.total() if b else None] += 1
    assert rows(column_type_drift(spark, folder)) == want


def test_dataset_version_changes(spark, folder):
    want = Counter()
    for d, runs in runs_of(spark, folder).items():
        for run, ((old, before), (new, after)) in enumerate(zip(runs, runs[1:]), 2):
            both = sorted(set(old) & set(new))
            a, b = (Counter(tuple(r[names.index(c)] for c in both) for r in records) for names, records in ((old, before), (new, after)))
            same = (a & b).total() if both else 0
            want[d, run, len(set(new) - set(old)), len(set(old) - set(new)), len(after) - same, len(before) - same, same] += 1
    assert rows(dataset_version_changes(spark, folder)) == want
