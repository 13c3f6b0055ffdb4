"""Variant clusters against union-find over all pairs of normal forms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from cellsmith.plans import complaints, variants
from test_matching_and_sketches import lev

FIELDS = variants.VARIANT_FIELDS


def _norm(v: str) -> str:
    return re.sub(r"\s+", " ", v.lower().strip())


def test_clusters_equal_union_find(spark, sf001):
    cur = complaints.service_request_current(spark, sf001).collect()
    counts = Counter()
    for r in cur:
        for f in FIELDS:
            if r[f] is not None:
                counts[(f, r[f])] += 1
    expected = {}
    for f in FIELDS:
        raw = {v: n for (ff, v), n in counts.items() if ff == f}
        forms = defaultdict(int)
        for v, n in raw.items():
            forms[_norm(v)] += n
        names = sorted(forms)
        parent = {x: x for x in names}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                if abs(len(a) - len(b)) <= 1 and lev(a, b) <= 1:
                    parent[find(a)] = find(b)
        groups = defaultdict(list)
        for x in names:
            groups[find(x)].append(x)
        rep = {}
        for members in groups.values():
            best = min(members, key=lambda m: (-forms[m], m))
            for m in members:
                rep[m] = (best, len(members))
        for v, n in raw.items():
            expected[(f, v)] = (n, *rep[_norm(v)])
    got = {(r["field"], r["value"]): (r["n"], r["representative"], r["cluster_size"])
           for r in variants.value_variant_clusters(spark, sf001).collect()}
    assert got == expected
