"""Repeated bytes equal those that a set of all windows finds."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cellsmith.llm import repeated_bytes, suffix_order
from cellsmith.llm.repeated_bytes import documents_without_repeated_bytes, remove_repeated_bytes

WINDOW = suffix_order.WINDOW


def plain(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    seen: set[bytes] = set()
    out = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for s in range(len(data) - WINDOW + 1):
            window = data[s : s + WINDOW]
            if window in seen:
                gone[s : s + WINDOW] = 1
            seen.add(window)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) > 0).sum()),
                  bytes(b for b, g in zip(data, gone) if not g))
    return out


def check(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in remove_repeated_bytes(df).collect()} == plain(texts)


def test_made_up_overlaps(spark, monkeypatch):
    """Made-up texts: cuts of shared passages, periodic text, copies, and windows that just miss."""
    rng = random.Random(3)
    shared = "".join(rng.choice("abc déf\n") for _ in range(900))
    texts: dict[int, str | None] = {0: None, 1: "", 2: "x" * 2000, 3: "ab" * 70, 4: "x" * 99, 5: shared, 6: shared, 7: "x" * 100, 8: "\0" * 150,
                                    9: "é" * 700, 10: ("0123456789" * 9 + "-") * 20}
    for i in range(11, 80):
        a = rng.randrange(860)
        noise = ["".join(rng.choice("abcdef") for _ in range(rng.randrange(150))) for _ in range(2)]
        texts[i] = noise[0] + shared[a : a + rng.choice([60, 98, 99, 100, 101, 300])] + noise[1]
    check(spark, texts)
    monkeypatch.setattr(repeated_bytes, "CHUNK", 701)  # long texts are read in chunks
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 3000)
    check(spark, texts)


def test_corpus_digests(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    want = {i: (*row[:3], hashlib.sha256(row[3]).hexdigest()) for i, row in plain(texts).items()}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeated_bytes(spark, odd).collect()} == want


def test_empty_table_and_further_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    more = spark.createDataFrame([(1, "a" * 120, 3, 4)], "doc_id int, text string, start int, repeats int")
    assert remove_repeated_bytes(more).first().n_removed == 119


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", max_size=250), max_size=6), st.integers(0, 200), st.booleans())
def test_suffix_order(parts, cut, on_disk):
    """Also with all queues and arrays in files."""
    parts = [p.encode() for p in parts + parts[:1] + [(parts or [""])[-1][cut:]]]
    text = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8)
    seen, want = set(), np.zeros(len(text), bool)
    for at in range(len(text) - WINDOW + 1):
        window = text[at : at + WINDOW].tobytes()
        want[at] = window in seen and 0 not in window
        seen.add(window)
    limits = suffix_order.MEMORY_ENTRIES, suffix_order.MEMORY_BYTES
    if on_disk:
        suffix_order.MEMORY_ENTRIES = suffix_order.MEMORY_BYTES = 0
    try:
        assert (suffix_order.repeated_windows(text) == want).all()
    finally:
        suffix_order.MEMORY_ENTRIES, suffix_order.MEMORY_BYTES = limits
