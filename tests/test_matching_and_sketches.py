"""Edit-distance matching, cosine scoring and sketches against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cellsmith.plans import approx, matching, semantic
from conftest import data_root


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fuzzy_matches_equal_brute_force(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    terms = {r["term"]: r["semantic_type"]
             for r in semantic.dictionary_terms(spark, folder).collect()}
    vals = {v.strip().lower() for v in
            pq.read_table(os.path.join(folder, "column_extracts.parquet")).column("value").to_pylist()}
    expected = {}
    for v in vals:
        if v == "" or v in terms:
            continue
        best = min(((lev(v, t), t) for t in terms), default=None)
        if best and best[0] <= 2:
            expected[v] = (best[1], terms[best[1]], best[0])
    got = {r["value"]: (r["term"], r["semantic_type"], r["distance"])
           for r in matching.fuzzy_dictionary_matches(spark, folder).collect()}
    assert got == expected


def _cos(a, b):
    if a is None or b is None or not a or not b or len(a) != len(b) or None in a or None in b:
        return 0.0
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na == 0 or nb == 0:
        return 0.0
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cosine_matches_equal_brute_force(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    rows = pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()
    protos = {}
    for r in sorted(rows, key=lambda r: r["vec_id"]):
        if r["label"] is not None and r["label"] not in protos:
            protos[r["label"]] = r["embedding"]
    got = {r["vec_id"]: (r["best_label"], r["cosine"])
           for r in matching.cosine_prototype_matches(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        scores = sorted(((-_cos(r["embedding"], p), lab) for lab, p in protos.items()))
        best_label, c = got[r["vec_id"]]
        assert math.isclose(c, -scores[0][0], abs_tol=1e-9)
        # any label tied (within rounding) with the best is acceptable only if it is the smallest
        assert best_label == min(lab for s, lab in scores if abs(s - scores[0][0]) < 1e-12) or \
            math.isclose(_cos(r["embedding"], protos[best_label]), c, abs_tol=1e-9)


def test_frequent_values_within_bounds(spark, sf001):
    from cellsmith.plans.corpus import Corpus
    exact = {(r["dataset"], r["position"], r["value"]): r["n"]
             for r in Corpus(spark, sf001).value_counts().collect()}
    totals = Counter()
    for (d, p, _), n in exact.items():
        totals[(d, p)] += n
    got = {(r["dataset"], r["position"], r["value"]): r["n_estimate"]
           for r in approx.approx_frequent_values(spark, sf001).collect()}
    for key, n in exact.items():
        total = totals[key[:2]]
        if n >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        total = totals[key[:2]]
        assert exact[key] >= (0.01 - 0.001) * total
        assert abs(exact[key] - est) <= 0.001 * total


def test_distinct_estimates_within_bounds(spark, sf001):
    from cellsmith.plans.corpus import Corpus
    exact = {(r["dataset"], r["position"]): r["n_distinct"]
             for r in Corpus(spark, sf001).profiles().collect()}
    for r in approx.approx_distinct_values(spark, sf001).collect():
        e = exact[(r["dataset"], r["position"])]
        assert abs(r["n_distinct_estimate"] - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_zip_top3_within_bounds(spark, sf001):
    from cellsmith.plans import complaints
    from cellsmith.operators import ranking as R
    exact_counts = R.pair_counts(complaints._zip_year_requests(spark, sf001),
                                 ["year", "zip", "complaint_type"]).collect()
    by_group = {}
    for r in exact_counts:
        by_group.setdefault((r["year"], r["zip"]), {})[r["complaint_type"]] = r["n"]
    got = {(r["year"], r["zip"]): r for r in approx.approx_complaint_top3_by_zip(spark, sf001).collect()}
    assert set(got) == set(by_group)
    for key, counts in by_group.items():
        r = got[key]
        total = sum(counts.values())
        assert r["total"] == total
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        for k in (1, 2, 3):
            item, n = r[f"item_{k}"], r[f"n_{k}"]
            if len(ordered) < k:
                assert item is None and n is None
                continue
            assert abs(counts[item] - n) <= 0.005 * total
            kth = ordered[k - 1][1]
            reported = [r[f"item_{j}"] for j in range(1, k + 1)]
            for t, c in counts.items():
                if c > kth + 0.01 * total:
                    assert t in reported
