"""Held-out accuracy of the language and toxicity models, and their odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from cellsmith.llm.language_mix import BUCKETS, document_languages, identify, infer_mixture, learn_languages, trigrams
from cellsmith.llm.toxicity import document_toxicity, learn_toxicity, score


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names, table = learn_languages(docs)
    english = docs.where("lang = 'en' and length(text) > 900").orderBy("doc_id").first().text[:900]
    german = docs.where("lang = 'de' and length(text) > 600").orderBy("doc_id").first().text[:600]
    df = spark.createDataFrame([(1, english + " " + german), (2, None), (3, ""), (4, "12 345 !?"), (5, english)],
                               "id int, text string")
    rows = {r.id: r for r in identify(df, names, table).collect()}
    assert rows[1].lang_pred == "en" and set(rows[1].lang_shares) >= {"en", "de"} and rows[1].score < 0.85
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0.0) for i in (2, 3, 4))
    assert rows[5].lang_pred == "en" and rows[5].score > 0.95
    none, no_table = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify(df, none, no_table).collect()} == {"und"}


def test_short_passage_in_a_long_text():
    """Made-up languages of one word each; one has 1 % of the text's words."""
    table = np.full((BUCKETS, 2), 0.5)
    for i, word in enumerate(("water ", "fjolk ")):
        np.add.at(table[:, i], trigrams([word * 1000])[0], 1)
    shares = infer_mixture(["water " * 9900 + "fjolk " * 100], table / table.sum(axis=0))[0]
    assert shares[1] == pytest.approx(0.01, abs=0.002)


def test_toxicity_of_held_out_documents(spark, sf001):
    """With about 300 toxic training texts, rarer insults in smaller languages are still missed."""
    labels = spark.read.parquet(f"{sf001}/../sf0.1/labels.parquet")
    rows = document_toxicity(spark, f"{sf001}/../sf0.1").join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.65 and sum(clean) / len(clean) < 0.02


def test_toxicity_odd_rows(spark):
    """Made-up rows: one label only gives no model; null and empty texts get a score."""
    df = spark.createDataFrame([("fine words", 0), ("you fool", 1), (None, 0), ("", 1), ("x", None)],
                               "text string, toxic int")
    assert learn_toxicity(df.where("toxic = 0")) is None
    assert {r.score for r in score(df, None).collect()} == {0.0}
    scores = [r.score for r in score(df, learn_toxicity(df)).collect()]
    assert len(scores) == 5 and scores[2] == pytest.approx(scores[3]) and all(0 <= s <= 1 for s in scores)
