"""Each stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, score string"
ENGLISH, GERMAN = "the thing that they think of is there and then ", "und die einen sich nicht auch der schicht ich "


def documents(spark, texts, langs=()):
    rows = [(i, t, langs[i] if i < len(langs) else None, "web", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def kept(stage, spark, docs, folder=""):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r.n_removed == r.score == "own" for r in rows.values())
    return rows


def test_languages(spark):
    texts = [ENGLISH * 5, GERMAN * 5, ENGLISH * 2, GERMAN * 2, "12 34", "", None]
    rows = kept(P.keep_known_languages, spark, documents(spark, texts, ["en", "de"]))
    assert {i: r.lang for i, r in rows.items()} == {0: "en", 1: "de", 2: "en", 3: "de"}
    # no document has a known language
    assert {i: r.lang for i, r in kept(P.keep_known_languages, spark, documents(spark, texts)).items()} == dict.fromkeys(range(4))


def test_repeated_lines(spark):
    line = "A line that is long enough to count as repeated when it returns."
    texts = [f"{line}\nfirst", f"second\n{line}", line, f"\t\n{line}\n ", None, "", "  "]
    rows = kept(P.drop_repeated_lines, spark, documents(spark, texts))
    assert {i: r.text for i, r in rows.items()} == {0: texts[0], 1: "second", 4: None, 5: "", 6: "  "}
    assert rows[1].n_chars == 6


def test_similar_documents(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[::-1]), None, "", " ".join(words)]
    assert set(kept(P.keep_one_of_similar, spark, documents(spark, texts))) == {0, 2, 3, 4}


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up benchmark items, one of them a single word."""
    items = [(1, "which river flows through the old town of Lund"), (2, "Paris"), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_benchmark_leaks(spark, folder):
    texts = ["So: which river flows through the old town of Lund?", "I was in Paris, in the old town.", None, ""]
    assert set(kept(P.drop_benchmark_leaks, spark, documents(spark, texts), folder)) == {1, 2, 3}


def test_whole_run(spark, folder):
    texts = [ENGLISH * 5, ENGLISH * 5, "12", GERMAN * 3, "So: which river flows through the old town of Lund?"]
    documents(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    rows = {r.doc_id: r.ids for r in P.run(spark, folder).collect()}
    assert set(rows) == {0, 3} and all(rows.values())


def test_no_documents(spark, folder):
    docs = documents(spark, [])
    for _, stage in P.STAGES:
        assert stage(spark, docs, folder).count() == 0
