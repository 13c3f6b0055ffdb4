"""Verbatim and edited copies of benchmark items are found; other documents are not."""

from __future__ import annotations

import random

import numpy as np

from cellsmith.llm import contamination
from cellsmith.llm.contamination import align, find_leaks, fold_words
from cellsmith.llm.texts import hash_words


def test_copies_and_clean_documents(spark, monkeypatch):
    """Made-up items and documents, in blocks of a few items."""
    monkeypatch.setattr(contamination, "BLOCK_ITEMS", 7)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    items = {i: rng.sample(words, rng.randrange(12, 60)) for i in range(20)}
    docs, want = [], set()
    for doc in range(120):
        text = rng.choices(words, k=rng.randrange(30, 200))
        if doc % 3:
            item, at = rng.randrange(20), rng.randrange(len(text))
            copy = [w.upper() + "," for w in items[item]]
            if doc % 3 == 2:  # an edited copy: a word replaced, one missing
                copy[len(copy) // 2] = "other"
                del copy[-3]
            text[at:at] = copy
            want.add((doc, item))
        docs.append((doc, " ".join(text)))
    docs += [(200, None), (201, "")]
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, ""), (52, "...")],
        "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert all(r.score == 1 for r in rows if r.doc_id % 3 == 1)


def test_many_equally_edited_copies(spark):
    """Made-up documents: 1,000 hold an item with the same word changed, one holds it exactly."""
    item = [f"w{i}" for i in range(20)]
    edited = item[:10] + ["other"] + item[11:]
    docs = [(i, f"before{i} {' '.join(edited if i else item)} after{i}") for i in range(1001)]
    rows = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in rows} == set(range(1001))
    assert [r.doc_id for r in rows if r.score == 1] == [0]


def test_empty_tables(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark"))
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_equals_aligning_all_pairs(spark):
    """Made-up copies with words replaced, inserted and dropped at all rates; many items begin alike."""
    rng = random.Random(11)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(500)]
    word = lambda: rng.choice(common if rng.random() < 0.5 else rare)
    start = [word() for _ in range(9)]
    items = {i: start * (i % 2) + [word() for _ in range(rng.choice([1, 3, 5, 6, 8, 20, 40]))] for i in range(40)}
    docs = {}
    for doc in range(300):
        copy, rate = [], rng.random() * 0.6
        for i, w in enumerate(items[rng.randrange(40)]):
            copy += [w] if rng.random() > rate else [[], [word()], [w, word()]][rng.randrange(3)]
        docs[doc] = [word() for _ in range(rng.randrange(20))] + copy + [word() for _ in range(rng.randrange(20))]
    docs |= {300 + k: [w if i % 4 else "other" for i, w in enumerate(items[k])] for k in items}
    hashed = lambda words: hash_words(np.array([*fold_words(" ".join(words)), b""], object)[:-1])
    scores = {(d, i): align(hashed(item), hashed(text)) for d, text in docs.items() for i, item in items.items()}
    rows = find_leaks(spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string"),
                      spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in rows} == {pair: s for pair, s in scores.items() if s >= contamination.LEAK_SCORE}
