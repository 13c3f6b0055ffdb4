"""Hard negatives equal those of scoring all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cellsmith.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, vector array<float>"


def plain(rows, every, positives=5, negatives=5):
    ok = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows
          if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, y, v in ok:
        if i % every:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in ok if j != i))
        for s, p, _ in [x for x in scored if x[2] == y][:positives]:
            own = [(n, t) for t, n, z in scored if z != y and 80 * -s <= 100 * -t <= 100 * -s][:negatives]
            out |= {(i, p, r, n, -s, -t) for r, (n, t) in enumerate(own, 1)}
    return out


@pytest.fixture(params=[(8192, 16384), (37, 5)])
def blocks(request, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", request.param[0])
    monkeypatch.setattr(H, "BLOCK_ANCHORS", request.param[1])


def mined(df, every):
    return [tuple(r) for r in H.hard_negatives(H.whole_vectors(df), F.col("vec_id") % every == 0).collect()]


def test_equals_all_pairs(spark, blocks):
    """Made-up vectors around centres, with copies, ties, nulls, odd components and a rare label."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(300):
        at = rng.randrange(4)
        rows.append((i, at if rng.random() < 0.7 else rng.randrange(4), [round(c + rng.gauss(0, 0.4), 2) for c in centres[at]]))
    rows += [(300 + i, i % 4, rows[10][2]) for i in range(40)]
    rows += [(350, None, rows[1][2]), (360, 1, None), (370, 1, [None] * 20), (380, 2, [float("nan")] * 20), (390, 9, rows[3][2]),
             (400, 1, [float("inf")] * 20), (410, 9, [-x for x in rows[3][2]]), (420, 0, [0.0] * 20), (430, 0, [])]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = [(r.vec_id, r.label, r.vector) for r in df.collect()]
    got = mined(df, 10)
    assert len(got) == len(set(got)) and set(got) == plain(exact, 10)


def test_no_rows_or_anchors(spark):
    assert mined(spark.createDataFrame([], SCHEMA), 10) == []
    assert mined(spark.createDataFrame([(1, 1, [0.5])], SCHEMA), 10) == []


def test_search_leaves_dimensions_out():
    """The index holds fewer dimensions for a higher threshold, and still finds every pair."""
    import numpy as np
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(200, 32)) * np.linspace(10, 300, 32))
    index = H.Index(vectors)
    assert max(cut for cut, _ in index.parts(0.6)) > max(cut for cut, _ in index.parts(0.15))
    assert [cut for cut, _ in index.parts(-1.0)] == [0]
    scores = vectors[:20] @ vectors.T
    norms = np.sqrt((vectors**2).sum(axis=1))
    for level in H.LEVELS:
        query, row, score = index.search(vectors[:20], level)
        want = scores >= level * norms[:20, None] * norms.max()
        assert set(zip(query, row)) >= set(zip(*np.nonzero(want))) and (scores[query, row] == score).all()
