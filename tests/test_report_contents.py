"""Contents of corpus reports and of written results, against plain-Python versions."""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict

import pytest

from brute import BruteCorpus, value_type
from cellsmith.plans import catalog, corpus, semantic
from compare import as_bag
from conftest import data_root

TYPES = ["INTEGER (LONG)", "REAL", "DATE/TIME", "TEXT"]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def plain(spark, folder):
    """The parsed files, and the datasets that are catalogued."""
    lines = spark.read.parquet(f"{folder}/source_lines.parquet").select("dataset", "line_no", "line").collect()
    listed = {r.dataset for r in spark.read.parquet(f"{folder}/dataset_catalog.parquet").collect()}
    return BruteCorpus([tuple(r) for r in lines]), listed


def test_unquoted_lines(spark, folder, plain):
    want = [(d, i, line.count("\t") + 1, line.split("\t")) for d, lines in plain[0].lines.items()
            for i, line in enumerate(lines[1:], 2) if line != lines[0]]
    assert as_bag(corpus.parse_unquoted_lines(spark, folder).collect()) == as_bag(want)


def real_stats(values):
    reals = [float(v.strip()) for v in values if value_type(v) == "REAL"]
    return (len(reals), min(reals), max(reals), statistics.fmean(reals), statistics.pstdev(reals)) if reals else None


def test_real_statistics(spark, folder, plain):
    want = {column: found for column, values in plain[0].typed_cells().items() if (found := real_stats(values))}
    got = {(r.dataset, r.position): tuple(r)[2:] for r in corpus.real_column_stats(spark, folder).collect()}
    assert got.keys() == want.keys()
    for column, found in got.items():
        assert found == pytest.approx(want[column], rel=1e-9)


def test_type_summaries(spark, folder, plain):
    parsed, listed = plain
    sets = {column: {t for v in values if (t := value_type(v))} for column, values in parsed.typed_cells().items() if column[0] in listed}
    profiled = [d for d in parsed.records if d in listed]
    columns = sum(len(parsed.header(d)) for d in profiled)
    want = {(t, sum(t in own for own in sets.values()), len(profiled), columns) for t in TYPES}
    assert {tuple(r) for r in corpus.corpus_type_summary(spark, folder).collect()} == want
    mixed = Counter(tuple(t for t in TYPES if t in own) for own in sets.values() if len(own) > 1)
    assert {tuple(r.types): r.n_columns for r in corpus.type_set_counts(spark, folder).collect()} == mixed


def test_profile_documents(spark, folder, plain):
    parsed, listed = plain
    profiles, cells = defaultdict(list), parsed.typed_cells()
    for d, *column in parsed.profiles(listed):
        profiles[d].append(column)
    integers = {(d, p): found for d, p, *found in parsed.integer_stats()}
    lengths = {(d, p): found for d, p, *found in parsed.text_lengths()}
    extremes = {(d, p): found for d, p, *found in parsed.extreme_texts()}
    documents = {r.dataset_name: r for r in catalog.profile_document(spark, folder).collect()}
    assert documents.keys() == profiles.keys()
    for d, document in documents.items():
        assert document.key_column_candidates == [name for _, name, *_, is_key, _ in profiles[d] if is_key]
        assert [tuple(c)[:5] for c in document.columns] == [(name, non, empty, distinct, top) for _, name, non, empty, distinct, _, top in profiles[d]]
        for (position, *_), column in zip(profiles[d], document.columns):
            at = d, position
            found = {t.type: t for t in column.data_type}
            assert list(found) == [t for t in TYPES if any(value_type(v) == t for v in cells.get(at, ()))]
            if t := found.get("INTEGER (LONG)"):
                assert (t["count"], int(t.min_value), int(t.max_value), t.mean, t.stddev) == pytest.approx(integers[at], rel=1e-9)
            if t := found.get("REAL"):
                assert (t["count"], float(t.min_value), float(t.max_value), t.mean, t.stddev) == pytest.approx(real_stats(cells[at]), rel=1e-9)
            if t := found.get("TEXT"):
                assert (t["count"], t.average_length) == pytest.approx(lengths[at], rel=1e-9)
                assert [t.shortest_value, t.longest_value] == extremes[at]


def test_written_semantic_results(spark, folder, tmp_path):
    results = semantic.semantic_typing(spark, folder)
    semantic.write_semantic_results(results, str(tmp_path / "results"))
    back = spark.read.schema(results.schema).json(str(tmp_path / "results"))
    assert back.count() == semantic.extract_files(spark, folder).count() and as_bag(back.collect()) == as_bag(results.collect())
