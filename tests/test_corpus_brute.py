"""Corpus parsing and profiling against the plain-Python versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import BruteCorpus
from compare import as_bag
from cellsmith.operators import profile as P
from cellsmith.sources.datasets import ParsedDatasets

# Invented file contents for the test: quoted tabs and newlines, doubled
# quotes, a header copy, blank line, short and long rows, an unquoted field
# holding quotes, a quoted field with text after its closing quote, and a
# file that ends inside an open quoted field.
HANDMADE = {
    "aaaa-0001": [
        'id\t"na\tme"\tcity.name',
        '1\t"x""y"\tBronx',
        '2\t"multi',
        'line ""q"" end"\tQueens',
        'id\t"na\tme"\tcity.name',
        '',
        '3\tonly-two',
        '4\ta\tb\tc',
        '5\tsay "hi"\t Brooklyn ',
        '6\t"ab"cd\tNo Data',
        '7\t\t',
    ],
    "aaaa-0002": ['only\theader'],
    "aaaa-0003": ['a\tb', '1\t"never', 'closed', '2\t3'],
}


def _handmade_rows():
    return [(d, i + 1, line) for d, ls in HANDMADE.items() for i, line in enumerate(ls)]


def _rows(folder):
    t = pq.read_table(os.path.join(folder, "source_lines.parquet")).to_pylist()
    return [(r["dataset"], r["line_no"], r["line"]) for r in t]


def _cases(spark):
    from conftest import data_root
    root = data_root()
    return {
        "handmade": _handmade_rows(),
        "sf0.01": _rows(os.path.join(root, "sf0.01")),
        "odd": _rows(os.path.join(root, "odd")),
    }


@pytest.fixture(scope="module")
def cases(spark):
    return _cases(spark)


def _df(spark, rows):
    return spark.createDataFrame(rows, "dataset string, line_no bigint, line string")


@pytest.mark.parametrize("case", ["handmade", "sf0.01", "odd"])
@pytest.mark.parametrize("chunk_lines", [3, 1 << 17])
def test_records_and_cells(spark, cases, case, chunk_lines):
    rows = cases[case]
    brute = BruteCorpus(rows)
    parsed = ParsedDatasets(_df(spark, rows), chunk_lines=chunk_lines)
    got = parsed.quoted_records().select("dataset", "record_no", "first_line_no",
                                         "n_fields", "fields").collect()
    assert as_bag(got) == as_bag(brute.quoted_records())
    cells = parsed.cells().select("dataset", "record_no", "position", "column_name", "value").collect()
    assert as_bag(cells) == as_bag(brute.cells())


@pytest.mark.parametrize("case", ["handmade", "sf0.01", "odd"])
def test_profiles_and_stats(spark, cases, case):
    rows = cases[case]
    brute = BruteCorpus(rows)
    parsed = ParsedDatasets(_df(spark, rows), chunk_lines=5)
    counts = P.value_counts(parsed.cells())
    prof = P.column_profiles(parsed.columns(), counts,
                             parsed.record_counts().select("dataset", "n_records"), 5)
    assert as_bag(prof.collect()) == as_bag(brute.profiles())
    typed = P.with_value_type(counts)
    ints = P.integer_stats(typed).select("dataset", "position", "n", "min_value", "max_value",
                                         "mean", "stddev")
    assert as_bag(ints.collect()) == as_bag(brute.integer_stats())
    tl = P.text_lengths(typed).select("dataset", "position", "n", "average_length")
    assert as_bag(tl.collect()) == as_bag(brute.text_lengths())
    ex = P.extreme_texts(typed).select("dataset", "position", "shortest_values", "longest_values")
    assert as_bag(ex.collect()) == as_bag(brute.extreme_texts())


def test_handmade_details(spark):
    parsed = ParsedDatasets(_df(spark, _handmade_rows()), chunk_lines=2)
    recs = {r["record_no"]: r for r in parsed.quoted_records().where(
        F.col("dataset") == "aaaa-0001").collect()}
    assert recs[1]["fields"] == ["1", 'x"y', "Bronx"]
    assert recs[2]["fields"] == ["2", 'multi\nline "q" end', "Queens"]
    assert recs[2]["first_line_no"] == 3
    assert 3 not in recs  # the header copy
    assert recs[4]["fields"] == [""]
    assert recs[7]["fields"] == ["5", 'say "hi"', " Brooklyn "]
    assert recs[8]["fields"] == ["6", "abcd", "No Data"]
    ragged = {(r["record_no"], r["kind"]) for r in parsed.ragged().collect()}
    assert ragged == {(4, "short"), (5, "short"), (6, "long"), (2, "short")} - {(2, "short")}
    tail = parsed.quoted_records().where(F.col("dataset") == "aaaa-0003").collect()
    assert [r["fields"] for r in tail] == [["1", "never\nclosed\n2\t3"]]


def test_header_register_flags(spark):
    parsed = ParsedDatasets(_df(spark, [("h", 1, 'a\t"b.c"\t \ta'), ("h", 2, "1\t2\t3\t4")]))
    rows = {r["position"]: r for r in parsed.header_register().collect()}
    assert rows[2]["column_name"] == "b.c" and rows[2]["has_dot"]
    assert rows[3]["is_blank"] and not rows[3]["is_duplicate"]
    assert rows[1]["is_duplicate"] and rows[4]["is_duplicate"]
    assert {r["n_columns"] for r in rows.values()} == {4}


@pytest.mark.parametrize("case", ["handmade", "odd"])
def test_summary_and_quality_flags(spark, cases, case):
    from cellsmith.operators import profile as P
    from brute import value_type
    rows = cases[case]
    brute = BruteCorpus(rows)
    parsed = ParsedDatasets(_df(spark, rows), chunk_lines=5)
    counts = parsed.record_counts().collect()
    got = {r["dataset"]: (r["n_columns"], r["n_header_copies"], r["n_ragged"], r["n_records"])
           for r in counts}
    expected = {}
    for d, recs in brute.records.items():
        h = recs[0][1]
        copies = sum(1 for _, f in recs[1:] if f == h)
        ragged = sum(1 for _, f in recs[1:] if f != h and len(f) != len(h))
        kept = len(recs) - 1 - copies - ragged
        expected[d] = (len(h), copies, ragged, kept)
    assert got == expected
    typed = P.with_value_type(P.value_counts(parsed.cells()))
    sets = {(r["dataset"], r["position"]): r["types"]
            for r in P.column_type_sets(typed, skip_blank=True).collect()}
    order = ["INTEGER (LONG)", "REAL", "DATE/TIME", "TEXT"]
    for (d, p), vals in brute.typed_cells().items():
        present = {value_type(v) for v in vals if v.strip() not in ("", "No Data")}
        want = [t for t in order if t in present]
        assert sets.get((d, p), []) == want
