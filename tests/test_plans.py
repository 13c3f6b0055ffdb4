"""Physical plans: built-in expressions only, pruned scans, partial top-k."""

from __future__ import annotations

import pytest

from cellsmith.plans import complaints, corpus, feed, semantic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [corpus.profile_corpus, corpus.integer_column_stats,
                                 semantic.semantic_typing, semantic.hinted_predictions,
                                 complaints.complaint_top5_by_borough_year,
                                 complaints.complaint_top3_by_zip_year,
                                 feed.request_feed_semantic_types])
def test_no_python_and_no_single_partition(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
    assert "SinglePartition" not in text


def test_ranking_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(complaints.complaint_top5_by_borough_year(spark, sf001))
    assert "resolution_description" not in text
    assert "incident_address" not in text


def test_top_values_limit_before_shuffle(spark, sf001):
    from cellsmith.operators import profile as P
    c = corpus.Corpus(spark, sf001)
    df = P.top_values(c.value_counts(), 5)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_tagged_sources_rank_once(spark):
    from cellsmith.operators.requests import tag_sources
    from cellsmith.plans.complaints import borough_top_complaints
    from cellsmith.operators.ranking import pair_counts
    # Invented request rows for the test.
    one_year = spark.createDataFrame([("MANHATTAN", "Noise"), ("MANHATTAN", "Noise"), ("QUEENS", "Heat")],
                                     "borough string, complaint_type string")
    multi = spark.createDataFrame([("03/01/2010 09:00:00 AM", "MANHATTAN", "Heating"),
                                   ("unknown", "BRONX", "Noise")],
                                  "created_date string, borough string, complaint_type string")
    tagged = tag_sources({2005: one_year, None: multi}).where("year is not null")
    ranked = borough_top_complaints(pair_counts(tagged, ["year", "borough", "complaint_type"]), 5)
    assert sorted(tuple(r) for r in ranked.collect()) == [
        (2005, "MANHATTAN", 1, "Noise", 2), (2005, "QUEENS", 1, "Heat", 1),
        (2010, "MANHATTAN", 1, "Heating", 1)]
