"""Composite keys, typed tables and request histories equal plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from cellsmith.operators import keys
from cellsmith.operators.requests import TEXT_COLUMNS
from cellsmith.plans.complaints import request_history
from cellsmith.plans.loading import load_datasets, typed_datasets
from cellsmith.plans.relations import composite_keys
from tests.brute import BruteCorpus

#: Files made up for the test: keys of no, one, two and all columns, and values that fit no or several types.
FILES = {
    "none": ["a\tb", "1\t2", "1\t2"], "header": ["a\tA\t"], "one": ["a\tb", "x\ty"],
    "pair": ["a\tb\tb\tc", "1\t1\t7\t", "1\t2\t7\t", "2\t1\t7\t", "2\t2\t7\t"],
    "all": ["p\tq\tr", *[f"{i & 1}\t{i >> 1 & 1}\t{i >> 2}" for i in range(8)]],
    "types": ["n\tx\tt\ts\tzip", *["007\t1\t02/28/2020\tu\t1"] * 40, "7\t-2.50\t2020-02-28\t\t-0", " 8 \t-2.5\t02/28/2020 12:00:00 AM\tNo Data\t0",
              "1234567890123456789\t1e5\t02/30/2020\tu \t٣", "No Data\t.5\t02/28/2020 13:00:00 PM\tU\t+1"],
}


@pytest.fixture(params=["odd", "sf0.001", "made"])
def folder(request, odd, sf0001, spark, tmp_path):
    if request.param != "made":
        return odd if request.param == "odd" else sf0001
    lines = [(d, i, line) for d, own in FILES.items() for i, line in enumerate(own, 1)]
    spark.createDataFrame(lines, "dataset string, line_no long, line string").write.parquet(str(tmp_path / "source_lines.parquet"))
    return str(tmp_path)


@pytest.fixture
def datasets(spark, folder):
    """Header and kept records of each dataset."""
    lines = spark.read.parquet(f"{folder}/source_lines.parquet").select("dataset", "line_no", "line").distinct()
    corpus = BruteCorpus([tuple(r) for r in lines.collect()])
    out = {d: (corpus.header(d), []) for d in corpus.records}
    for d, _, _, _, fields in corpus.kept():
        out[d][1].append(fields)
    return out


def test_composite_keys(spark, folder, datasets):
    want = set()
    for d, (header, records) in datasets.items():
        if len(set(map(tuple, records))) < len(records):
            continue
        for size in range(1, len(header) + 1):
            keys = [c for c in combinations(range(len(header)), size)
                    if len({tuple(r[i] for i in c) for r in records}) == len(records)]
            if keys:
                want |= {(d, tuple(i + 1 for i in c), tuple(header[i] for i in c), size) for c in keys}
                break
    got = [(r.dataset, tuple(r.positions), tuple(r.column_names), r.n_columns) for r in composite_keys(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_equal_records_are_settled_without_tests(spark, monkeypatch):
    monkeypatch.setattr(keys, "smallest_choices", lambda *_: pytest.fail("no set of columns can be a key"))
    records = spark.createDataFrame([("a", ["1", "2"])] * 2, "dataset string, fields array<string>")
    assert keys.composite_keys(records, {"a": 2}) == {"a": []}


def typed(text: str, kind: str):
    text = text.strip()
    if text in ("", "No Data"):
        return None
    if kind == "bigint":
        return int(text) if re.fullmatch("-?[0-9]{1,18}", text) else None
    if kind == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if kind == "string":
        return text
    for pattern, form in (("../../....", "%m/%d/%Y"), ("../../.... ..:..:.. [AP]M", "%m/%d/%Y %I:%M:%S %p"), ("....-..-..", "%Y-%m-%d")):
        if re.fullmatch(pattern, text) and text.isascii():
            try:
                return dt.datetime.strptime(text, form)
            except ValueError:
                pass
    return None


def test_typed_datasets(spark, folder, datasets, tmp_path):
    want, tables, rejected = set(), {}, 0
    for d, (header, records) in datasets.items():
        columns = []
        for i, name in enumerate(header):
            cells = [r[i] for r in records]
            filled = [c for c in cells if typed(c, "string") is not None]
            kind = next((k for k in ("bigint", "double", "timestamp")
                         if filled and sum(typed(c, k) is not None for c in filled) >= 0.95 * len(filled)), "string")
            values = [typed(c, kind) for c in cells]
            loaded = [v for v in values if v is not None]
            want.add((d, i + 1, name, kind, len(loaded), len(cells) - len(filled), len(filled) - len(loaded), len(set(loaded))))
            rejected += len(filled) - len(loaded)
            columns.append(values)
        tables[d] = sorted(map(repr, zip(*columns)))
    assert {tuple(r) for r in typed_datasets(spark, folder).collect()} == want
    out = str(tmp_path / "loaded")
    assert {tuple(r) for r in load_datasets(spark, folder, out).collect()} == want
    assert spark.read.parquet(f"{out}/rejected").count() == rejected
    for d in sorted(tables)[:6]:
        assert sorted(repr(tuple(r)) for r in spark.read.parquet(f"{out}/tables/{d}").collect()) == tables[d]


@pytest.mark.parametrize("source", ["odd", "sf0.001", "made"])
def test_request_history(spark, odd, sf0001, tmp_path, source):
    folder = {"odd": odd, "sf0.001": sf0001}.get(source, str(tmp_path))
    if source == "made":
        # Made-up copies: a change to null, to '' and back to the first state, and a copy sent twice.
        first = spark.read.parquet(f"{sf0001}/service_requests.parquet").limit(1).collect()[0].asDict()
        states = ["A", "A", None, "", "A", "A"]
        copies = [first | {"city": s, "received_at": dt.datetime(2020, 1, 1 + i)} for i, s in enumerate(states)]
        schema = spark.read.parquet(f"{sf0001}/service_requests.parquet").schema
        spark.createDataFrame([tuple(c[f] for f in schema.names) for c in copies + copies[2:4]], schema).write.parquet(
            f"{folder}/service_requests.parquet")
    feed = {(r.unique_key, r.received_at): r for r in spark.read.parquet(f"{folder}/service_requests.parquet").collect()}
    want = []
    for key, own in groupby(sorted(feed, key=lambda k: (k[0], k[1])), key=lambda k: k[0]):
        versions = []
        for at in own:
            state = [feed[at][c] for c in TEXT_COLUMNS]
            changed = [c for c, a, b in zip(TEXT_COLUMNS, state, versions[-1][5:]) if a != b] if versions else []
            if changed or not versions:
                if versions:
                    versions[-1][3] = at[1]
                versions.append([key, len(versions) + 1, at[1], None, changed, *state])
        want += versions
    got = sorted(([*r] for r in request_history(spark, folder).collect()), key=lambda r: r[:2])
    assert got == want
