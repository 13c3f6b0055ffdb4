"""Fingerprints stay alike under edits and differ between unrelated texts."""

from __future__ import annotations

import random

from cellsmith.llm.piecewise_hash import compare_texts, fingerprints


def test_likeness(spark):
    """Made-up texts: a small edit, an unrelated text, and odd rows."""
    rng = random.Random(4)
    text, other = (" ".join(str(rng.randrange(10**5)) for _ in range(900)) for _ in range(2))
    edited = text[:2000] + "inserted" + text[2000:]
    df = spark.createDataFrame([(1, text, edited), (2, text, other), (3, text, text), (4, None, ""), (5, "ab", None)],
                               "id int, a string, b string")
    rows = {r.id: r for r in compare_texts(df, "a", {"b": "near"}).collect()}
    assert rows[1].near > 0.9 and rows[2].near < 0.3 and rows[3].near == rows[4].near == 1 and rows[5].near == 0


def test_neighbours_in_a_batch_change_nothing():
    texts = [b"some text " * 50, b"", b"abc", None, b"x" * 100_000]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]
