"""Date ranges, quantiles, hints and the learned classifier against their rules."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import BruteCorpus, value_type
from cellsmith.operators import semantic as S
from cellsmith.plans import approx, classifier, corpus, semantic
from conftest import data_root


def _date_key(s: str):
    m = re.match(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", s)
    if not m:
        return (0, s, "", s)
    clock = ""
    c = re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):([0-5][0-9])(?::([0-5][0-9]))? (AM|PM)", s)
    if c:
        h = int(c.group(1)) % 12 + (12 if c.group(4) == "PM" else 0)
        clock = f"{h:02d}:{c.group(2)}:{c.group(3) or '00'}"
    return (1, m.group(3) + m.group(1) + m.group(2), clock, s)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_date_ranges_follow_calendar_order(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    t = pq.read_table(os.path.join(folder, "source_lines.parquet")).to_pylist()
    brute = BruteCorpus([(r["dataset"], r["line_no"], r["line"]) for r in t])
    expected = {}
    for (d, p), vals in brute.typed_cells().items():
        dates = [v.strip() for v in vals if value_type(v) == "DATE/TIME"]
        if dates:
            ordered = sorted(dates, key=_date_key)
            expected[(d, p)] = (len(dates), ordered[0], ordered[-1])
    got = {(r["dataset"], r["position"]): (r["n"], r["min_value"], r["max_value"])
           for r in corpus.date_column_ranges(spark, folder).collect()}
    assert got == expected


def test_fixture_dates_order_by_month_not_time(spark):
    df = spark.createDataFrame([("d", 1, "01/15/2019 11:00:00 AM", 1), ("d", 1, "12/01/2019 01:00:00 AM", 1),
                                ("d", 1, "10:00", 1)], "dataset string, position int, value string, n long")
    from cellsmith.operators import profile as P
    r = P.date_ranges(P.with_value_type(df)).collect()[0]
    assert (r["min_value"], r["max_value"]) == ("10:00", "12/01/2019 01:00:00 AM")


def test_quantiles_within_rank_bounds(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "source_lines.parquet")).to_pylist()
    brute = BruteCorpus([(r["dataset"], r["line_no"], r["line"]) for r in t])
    got = {(r["dataset"], r["position"]): r for r in approx.approx_numeric_quantiles(spark, sf001).collect()}
    for key, vals in brute.typed_cells().items():
        xs = sorted(float(v.strip()) for v in vals if value_type(v) in ("REAL", "INTEGER (LONG)"))
        if not xs:
            assert key not in got
            continue
        r = got[key]
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_hints_move_leftover_weight(spark):
    hist = spark.createDataFrame(
        [("f1", "other", 4), ("f1", "street_name", 4), ("f1", "city", 6),
         ("f2", "street_name", 7), ("f2", "other", 9),
         ("f3", "other", 90), ("f3", "city", 10),
         ("f4", "other", 5)], "file_name string, semantic_type string, n long")
    hints = spark.createDataFrame([("f1", "street_name"), ("f2", "address"), ("f3", "person_name")],
                                  "file_name string, hint string")
    pred = {r["file_name"]: (r["prediction_type"], [tuple(x) for x in r["histogram"]])
            for r in S.predictions(S.apply_hints(hist, hints)).collect()}
    assert pred["f1"] == ("street_name", [("street_name", 8), ("city", 6)])
    assert pred["f2"][0] == "address"
    assert pred["f3"][0] == "person_name"
    assert pred["f4"] == ("other", [("other", 5)])


def test_evaluation_fixture(spark):
    scored = spark.createDataFrame([("city", "borough"), ("city", "city"), ("borough", "borough")],
                                   "true_type string, prediction_type string")
    labels = spark.createDataFrame([("city",), ("borough",), ("color",)], "semantic_type string")
    out = {r["semantic_type"]: tuple(r)[1:] for r in S.evaluation(scored, labels).collect()}
    assert out["city"] == (1, 2, 1, 1.0, 0.5)
    assert out["borough"] == (1, 1, 2, 0.5, 1.0)
    assert out["color"] == (0, 0, 0, None, None)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_learned_classifier_quality_bar(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    preds = {r["file_name"]: r for r in classifier.learned_semantic_classifier(spark, folder).collect()}
    truth = {r["file_name"]: r["true_type"]
             for r in semantic.ground_truth_labels(spark, folder).where("is_known").collect()}
    rules_pred = {r["file_name"]: r["prediction_type"] for r in semantic.semantic_typing(spark, folder).collect()}
    assert set(preds) == set(rules_pred)
    scored = [f for f in truth if f in preds]
    learned = sum(preds[f]["predicted_type"] == truth[f] for f in scored) / max(1, len(scored))
    rules_acc = sum(rules_pred[f] == truth[f] for f in scored) / max(1, len(scored))
    assert learned >= rules_acc - 0.05
    assert all(0.0 <= r["confidence"] <= 1.0 for r in preds.values())
