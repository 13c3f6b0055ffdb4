"""Removed words equal those that counting all windows finds."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from cellsmith.llm.repeated_phrases import WINDOW, documents_without_phrases, mark_passages, remove_repeated_phrases


def plain(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bytes]]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    count = Counter(tuple(w[s : s + WINDOW]) for w in words.values() for s in range(len(w) - WINDOW + 1))
    out = {}
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - WINDOW + 1):
            if count[tuple(own[s : s + WINDOW])] > 1:
                gone.update(range(s, s + WINDOW))
        out[i] = len(own), len(gone), b" ".join(w for p, w in enumerate(own) if p not in gone)
    return out


def test_made_up_overlaps(spark):
    """Made-up texts: cuts of shared passages, periodic text, and windows that just miss."""
    rng = random.Random(3)
    shared = [str(rng.randrange(10**6)) for _ in range(300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "x " * 200, 3: "a b c " * 40, 4: "x " * 34, 5: " ".join(shared)}
    for i in range(6, 60):
        a = rng.randrange(260)
        cut = shared[a : a + rng.choice([34, 35, 36, 60, 120])]
        noise = [str(rng.randrange(10**6)) for _ in range(rng.randrange(50))]
        texts[i] = " \n".join([" ".join(noise), "\t".join(cut), " ".join(noise[::-1])])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text.encode()) for r in remove_repeated_phrases(df).collect()}
    assert got == plain(texts)


def test_corpus_digests(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = {i: (n, m, hashlib.sha256(t).hexdigest()) for i, (n, m, t) in plain(texts).items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in documents_without_phrases(spark, odd).collect()}
    assert got == want


def test_empty_table(spark):
    assert remove_repeated_phrases(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_passage():
    """A passage with more different words than an automaton can tell apart."""
    size = 1_200_000
    hashes = np.tile(np.arange(size, dtype=np.uint64), 2)
    hashes[0] = size  # the first word differs
    marked = mark_passages(hashes, np.array([size, size]), np.array([1]), np.array([size]))
    assert not marked[0] and not marked[size] and marked.sum() == 2 * size - 2
