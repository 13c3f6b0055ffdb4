"""From delivered files to tables and results, with files that can't be read among them."""

from __future__ import annotations

import gzip
import os
import tempfile

from cellsmith.__main__ import main
from cellsmith.plans import catalog, semantic
from cellsmith.plans import delivery as deliveries
from cellsmith.sources.tables import read_table


def _write(folder: str, name: str, text: str, cut: int = 0) -> None:
    """A gzipped file; with ``cut``, its last bytes are missing, as after a broken transfer."""
    data = gzip.compress(text.encode())
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data[: len(data) - cut])


def test_dataset_files_to_profiles(spark):
    # invented datasets; one file is deliberately damaged
    delivery, out = tempfile.mkdtemp(prefix="delivery-"), tempfile.mkdtemp(prefix="imported-")
    tables = f"{out}/tables"
    with open(f"{delivery}/datasets.tsv", "w", encoding="utf-8") as f:
        f.write("aaaa-0001\tTrees\nbbbb-0002\tStreets\ncccc-0003\tNot delivered\ndddd-0004\tParks\n")
    _write(delivery, "aaaa-0001.tsv.gz", "id\tkind\n1\toak\n2\telm\n")
    _write(delivery, "bbbb-0002.tsv.gz", "id\tname\n" + "".join(f"{i}\tstreet {i}\n" for i in range(500)), cut=20)
    _write(delivery, "dddd-0004.tsv.gz", "id\n7\n")
    _write(delivery, "eeee-0005.tsv.gz", "id\n8\n")

    assert main(["import-datasets", delivery, tables]) == 0
    assert _counts(spark, tables) == {"aaaa-0001": 3, "dddd-0004": 2}
    runs = read_table(spark, tables, "run_log").collect()
    assert [(r.run_id, r.dataset, r.status) for r in runs] == [(1, "bbbb-0002", "failed")]

    assert main(["profile-corpus", tables, f"{out}/results"]) == 0
    profiles = spark.read.parquet(f"{out}/results/profiles").collect()
    assert sorted((r.dataset, r.column_name) for r in profiles) == [
        ("aaaa-0001", "id"), ("aaaa-0001", "kind"), ("dddd-0004", "id")]

    # the damaged file is delivered again; nothing is imported twice
    _write(delivery, "bbbb-0002.tsv.gz", "id\tname\n1\tMain\n")
    assert main(["import-datasets", delivery, tables]) == 0
    assert _counts(spark, tables) == {"aaaa-0001": 3, "bbbb-0002": 2, "dddd-0004": 2}
    assert {r.dataset for r in catalog.pending_datasets(spark, tables).collect()} == {
        "aaaa-0001", "bbbb-0002", "dddd-0004"}


def _counts(spark, tables: str) -> dict[str, int]:
    return {r["dataset"]: r["count"] for r in read_table(spark, tables, "source_lines").groupBy("dataset").count().collect()}


def test_extracts_and_labels_to_tables(spark):
    delivery, tables = tempfile.mkdtemp(prefix="extracts-"), tempfile.mkdtemp(prefix="imported-")
    _write(delivery, "aaaa-0001.Kind.txt.gz", "oak\t3\nelm\t1\n")
    _write(delivery, "aaaa-0001.Bad.txt.gz", "x\t1\n" * 500, cut=12)
    with open(f"{delivery}/labels.csv", "w", encoding="utf-8") as f:
        f.write("file,true_type\naaaa-0001.Kind.txt.gz,other\n")
    for _ in range(2):
        assert main(["import-extracts", delivery, tables]) == 1  # one file can't be read
        assert main(["import-labels", f"{delivery}/labels.csv", tables]) == 0
    rows = read_table(spark, tables, "column_extracts").collect()
    assert sorted(map(tuple, rows)) == [("aaaa-0001.Kind.txt.gz", "elm", 1), ("aaaa-0001.Kind.txt.gz", "oak", 3)]
    assert [tuple(r) for r in read_table(spark, tables, "true_types").collect()] == [("aaaa-0001.Kind.txt.gz", "other")]
    assert semantic.extract_value_counts(spark, tables).count() == 2


def test_profiles_of_a_delivery(spark, monkeypatch):
    """Made-up files: one deliberately cut off, one empty, one with carriage returns and a quoted newline."""
    delivery, out = tempfile.mkdtemp(prefix="delivery-"), tempfile.mkdtemp(prefix="profiled-")
    with open(f"{delivery}/datasets.tsv", "w", encoding="utf-8") as f:
        f.write("aaaa-0001\tTrees\nbbbb-0002\naaaa-0001\tTrees\ncccc-0003\tNot delivered\ndddd-0004\tParks\neeee-0005\tNothing\n")
    _write(delivery, "aaaa-0001.tsv.gz", 'id\tkind\n1\t"o\nak"\n2\tel\rm\n3\n')
    _write(delivery, "bbbb-0002.tsv.gz", "id\tname\n" + "".join(f"{i}\tstreet {i}\n" for i in range(500)), cut=700)
    _write(delivery, "dddd-0004.tsv.gz", "id\n")
    _write(delivery, "eeee-0005.tsv.gz", "")
    for size in (1 << 30, 0):  # read whole, and by Spark's text reader
        monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", size)
        found = deliveries.profile_delivery(spark, f"{delivery}/datasets.tsv", delivery, f"{out}/{size}")
        rows = {r.dataset: r for r in found.collect()}
        assert {d: (r.outcome, r.n_records, r.n_ragged) for d, r in rows.items()} == {
            "aaaa-0001": ("profiled", 2, 1), "bbbb-0002": ("unreadable", None, None), "cccc-0003": ("no_file", None, None),
            "dddd-0004": ("profiled", 0, 0), "eeee-0005": ("profiled", 0, 0)}
        assert [(c.column_name, c.frequent_values) for c in rows["aaaa-0001"].profile] == [("id", ["1", "2"]), ("kind", ["el\rm", "o\nak"])]
        assert (len(rows["dddd-0004"].profile), rows["eeee-0005"].profile, rows["bbbb-0002"].profile) == (1, [], None)
        problems = spark.read.parquet(f"{out}/{size}/problems").collect()
        assert [r.dataset for r in problems] == ["bbbb-0002"] and problems[0].error
    deliveries.profile_delivery(spark, f"{delivery}/datasets.tsv", delivery, f"{out}/0")
    runs = spark.read.parquet(f"{out}/0/runs").collect()
    assert len({r.run_id for r in runs}) == len(runs) == 10
    assert {(r.dataset, r.status) for r in runs} == {("aaaa-0001", "succeeded"), ("bbbb-0002", "failed"), ("cccc-0003", "no_file"),
                                                     ("dddd-0004", "succeeded"), ("eeee-0005", "succeeded")}


def test_types_of_a_delivery(spark):
    """Made-up extracts: quoted tabs and newlines, a blank line, and a file deliberately cut off."""
    delivery, out = tempfile.mkdtemp(prefix="extracts-"), tempfile.mkdtemp(prefix="typed-")
    _write(delivery, "aaaa-0001.Zip.txt.gz", '10025\t7\n"a\tb\n""c"""\t2\n\n Elm St \nplain\t3\n')
    _write(delivery, "bbbb-0002.Zip.txt.gz", "10025\t7\n" * 900, cut=15)
    with open(f"{delivery}/labels.csv", "w", encoding="utf-8") as f:
        f.write("file,true_type\n'aaaa-0001.Zip.txt.gz',Zip_code\nbbbb-0002.Zip.txt.gz,zip_code\n")
    vocabulary = spark.createDataFrame([("plain", "color", 1)], "term string, semantic_type string, priority int")
    rows = {r.file_name: tuple(r)[1:] for r in deliveries.type_delivery(spark, delivery, f"{delivery}/labels.csv", vocabulary, out).collect()}
    assert rows == {"aaaa-0001.Zip.txt.gz": ("typed", 14, [("zip_code", 7), ("color", 3), ("other", 3), ("street_name", 1)], "zip_code", "zip_code", True),
                    "bbbb-0002.Zip.txt.gz": ("unreadable", None, None, None, "zip_code", None)}
    assert spark.read.json(f"{out}/types").count() == spark.read.parquet(f"{out}/problems").count() == 1
