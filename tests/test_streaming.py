"""Streams fed in several arrivals, with a restart, equal the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cellsmith.plans import complaints, corpus, semantic
from cellsmith.streaming import jobs
from compare import as_bag


def _split(src: str, name: str, dst: str, parts: int, order: str | None = None) -> list[str]:
    """Write table ``name`` as ``parts`` arrival files (by ``order`` if given)."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if order:
        t = t.sort_by(order)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture()
def arrivals(sf001):
    """A folder where the feed arrives in three files, the first two staged now."""
    stage = tempfile.mkdtemp(prefix="arrivals-stage-")
    live = tempfile.mkdtemp(prefix="arrivals-live-")
    files = _split(sf001, "service_requests", stage, 3, order="received_at")
    # The schema probe reads <name>.parquet, so keep the first part under that name too.
    shutil.copy(files[0], os.path.join(live, "service_requests.parquet"))
    for f in files[1:2]:
        shutil.copy(f, os.path.join(live, os.path.basename(f)))
    return stage, live, files


def test_upsert_survives_restart(spark, sf001, arrivals):
    stage, live, files = arrivals
    out = tempfile.mkdtemp(prefix="upsert-out-")
    jobs.run_request_upsert(spark, live, out, max_files_per_trigger=1)
    shutil.copy(files[2], os.path.join(live, os.path.basename(files[2])))
    store = jobs.run_request_upsert(spark, live, out, max_files_per_trigger=1)
    got = store.current().select(*complaints.current_requests(spark, sf001).columns)
    assert as_bag(got.collect()) == as_bag(complaints.service_request_current(spark, sf001).collect())


def test_borough_top_survives_restart(spark, sf001, arrivals):
    stage, live, files = arrivals
    out = tempfile.mkdtemp(prefix="top-out-")
    jobs.run_borough_top_complaints(spark, live, out, max_files_per_trigger=1)
    shutil.copy(files[2], os.path.join(live, os.path.basename(files[2])))
    jobs.run_borough_top_complaints(spark, live, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/report")
    want = complaints.complaint_top5_by_borough_year(spark, sf001)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_arrival_lag_equals_whole_table(spark, sf001, arrivals):
    stage, live, files = arrivals
    out = tempfile.mkdtemp(prefix="lag-out-")
    jobs.run_arrival_lag(spark, live, out, max_files_per_trigger=1)
    shutil.copy(files[2], os.path.join(live, os.path.basename(files[2])))
    jobs.run_arrival_lag(spark, live, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/lag")
    from cellsmith.sources.tables import read_table
    want = jobs.lag_counts(read_table(spark, sf001, "service_requests"))
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_extract_histograms_equal_batch(spark, sf001):
    live = tempfile.mkdtemp(prefix="extracts-live-")
    files = _split(sf001, "column_extracts", live, 2)
    shutil.copy(files[0], os.path.join(live, "column_extracts.parquet"))
    shutil.copy(os.path.join(sf001, "vocabulary.parquet"), os.path.join(live, "vocabulary.parquet"))
    os.remove(files[0])
    out = tempfile.mkdtemp(prefix="extracts-out-")
    jobs.run_extract_histograms(spark, live, out, max_files_per_trigger=1)
    got = jobs.extract_predictions(spark.read.parquet(f"{out}/weights"))
    want = semantic.semantic_typing(spark, sf001).drop("true_type")
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_incremental_profiles_equal_batch(spark, sf001):
    """Lines of one dataset arrive in several files, with a restart between."""
    live, stage = tempfile.mkdtemp(prefix="lines-live-"), tempfile.mkdtemp(prefix="lines-stage-")
    files = _split(sf001, "source_lines", stage, 3, order="line_no")
    shutil.copy(files[0], os.path.join(live, "source_lines.parquet"))
    out = tempfile.mkdtemp(prefix="profiles-out-")
    jobs.run_incremental_profiles(spark, live, out)
    for path in files[1:]:
        shutil.copy(path, os.path.join(live, os.path.basename(path)))
    jobs.run_incremental_profiles(spark, live, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/profiles").select(
        "dataset", "position", "column_name", "n_non_empty", "n_empty", "n_distinct",
        "is_key", "frequent_values")
    lines = corpus.Corpus(spark, sf001)
    assert as_bag(got.collect()) == as_bag(lines.profiles().collect())


def test_store_compaction_keeps_newest(spark, sf001):
    from cellsmith.plans.complaints import service_request_current
    from cellsmith.sources.tables import read_table
    from cellsmith.streaming.core import KeyedStore
    feed = read_table(spark, sf001, "service_requests")
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"), compact_every=2)
    parts = feed.randomSplit([1.0, 1.0, 1.0, 1.0, 1.0], seed=7)
    for i, p in enumerate(parts):
        store.merge(p, i)
    assert store._snapshot_version() == 4
    assert as_bag(store.current().collect()) == as_bag(service_request_current(spark, sf001).collect())
