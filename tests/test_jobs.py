"""Jobs that write files: corpus profiling, resumable runs, reports."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

from cellsmith.plans import catalog, complaints, semantic


def test_profile_corpus_job_writes_everything(spark, sf0001):
    out = tempfile.mkdtemp(prefix="corpus-job-")
    catalog.run_profile_corpus(spark, sf0001, out)
    profiles = spark.read.parquet(f"{out}/profiles")
    assert profiles.count() == catalog.Corpus(spark, sf0001, catalogued_only=True).profiles().count()
    spark.read.parquet(f"{out}/problems").collect()
    docs = glob.glob(f"{out}/documents/dataset=*/*.json")
    assert docs
    first = json.loads(open(docs[0]).readline())
    assert {"dataset_name", "key_column_candidates", "columns"} <= set(first)
    runs = spark.read.parquet(f"{out}/runs").collect()
    assert {r["status"] for r in runs} == {"succeeded"}


def test_resume_job_is_idempotent(spark, sf0001):
    out = tempfile.mkdtemp(prefix="resume-job-")
    pending = catalog.pending_datasets(spark, sf0001).count()
    first = catalog.run_resume_job(spark, sf0001, f"{out}/profiles", f"{out}/runs")
    assert first == pending
    assert catalog.run_resume_job(spark, sf0001, f"{out}/profiles", f"{out}/runs") == 0
    if first:
        n = spark.read.parquet(f"{out}/profiles").count()
        assert n == catalog.resume_profiling(spark, sf0001).count()


def test_one_failing_dataset_harms_no_other(spark, tmp_path, monkeypatch):
    """Made-up datasets; writing the results of one of them raises an error."""
    from pyspark.errors import PySparkException
    names = ["aaaa-0001", "0012", "cccc-0003", "dddd-0004"]
    spark.createDataFrame([(d,) for d in names], "dataset string").write.parquet(str(tmp_path / "dataset_catalog.parquet"))
    lines = [(d, i, line) for d in names for i, line in enumerate(["id", "7", "x\ty"], 1)]
    spark.createDataFrame(lines, "dataset string, line_no long, line string").write.parquet(str(tmp_path / "source_lines.parquet"))
    spark.createDataFrame([], catalog.RUN_LOG_SCHEMA).write.parquet(str(tmp_path / "run_log.parquet"))
    write = catalog.write_profile_documents

    def failing(docs, out, **options):
        if docs.where("dataset_name = 'cccc-0003'").count():
            raise PySparkException("no room for cccc-0003")
        write(docs, out, **options)

    monkeypatch.setattr(catalog, "write_profile_documents", failing)
    out = str(tmp_path / "out")
    catalog.run_profile_corpus(spark, str(tmp_path), out)
    good = set(names) - {"cccc-0003"}
    assert {r.dataset: r.status for r in spark.read.parquet(f"{out}/runs").collect()} == {d: "succeeded" if d in good else "failed" for d in names}
    for part in ("documents", "profiles"):
        assert good <= {name.removeprefix("dataset=") for name in os.listdir(f"{out}/{part}")}
    assert sorted(r.dataset for r in spark.read.parquet(f"{out}/problems").collect()) == sorted(good)


def test_yearly_reports_are_utf8_csv_with_header(spark, sf0001):
    out = tempfile.mkdtemp(prefix="reports-")
    complaints.write_yearly_reports(complaints.complaint_top5_by_borough_year(spark, sf0001), out)
    files = glob.glob(f"{out}/year=*/*.csv")
    assert files
    with open(files[0], encoding="utf-8") as f:
        header = next(csv.reader(f))
    assert header == ["borough", "rank", "complaint_type", "n"]


def test_labelling_sheet_is_one_file(spark, sf0001):
    out = tempfile.mkdtemp(prefix="sheet-")
    semantic.write_labelling_sheet(semantic.labelling_sheet(spark, sf0001), out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1


def test_profile_collection_round_trip(spark, sf0001):
    from compare import as_bag
    docs = catalog.profile_document(spark, sf0001)
    back = catalog.profile_collection(spark, sf0001)
    assert back.schema.simpleString() == docs.schema.simpleString()
    assert as_bag(back.collect()) == as_bag(docs.collect())


def test_watermarked_counts_match_batch_for_closed_days(spark, sf001):
    from pyspark.sql import functions as F
    from cellsmith.sources.tables import read_table
    from cellsmith.streaming import jobs
    got = {(r["created_day"], r["borough"]): r["n"]
           for r in jobs.stream_watermarked_daily_counts(spark, sf001).collect()}
    feed = read_table(spark, sf001, "service_requests").withColumn(
        "t", F.try_to_timestamp(F.col("created_date"), F.lit(jobs.CREATED_FORMAT)))
    want = {(r["d"], r["borough"]): r["n"] for r in
            feed.where(F.col("t").isNotNull()).groupBy(F.to_date("t").alias("d"), "borough")
            .agg(F.count_distinct("unique_key").alias("n")).collect()}
    assert got
    for key, n in got.items():
        assert want[key] == n


def test_command_line_report(spark, sf0001):
    from cellsmith.__main__ import main
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["report", "borough_complaint_pairs", sf0001, f"{out}/pairs"]) == 0
    assert spark.read.parquet(f"{out}/pairs").count() == \
        complaints.borough_complaint_pairs(spark, sf0001).count()
    assert main(["report", "no_such_report", sf0001, f"{out}/x"]) == 2
