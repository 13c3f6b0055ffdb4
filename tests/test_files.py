"""File readers: raw dataset files and column extracts round-trip to tables."""

from __future__ import annotations

import gzip
import os
import tempfile

from cellsmith.sources.datasets import ParsedDatasets
from cellsmith.sources.files import read_dataset_files, read_extract_files
from brute import BruteCorpus

# Invented file contents for the test.
FILE_A = 'id\tname\n1\t"two\nlines"\n2\tplain\nid\tname\n3\t"say ""hi"""\n'
FILE_B = "k\tv\n" + "".join(f"{i}\tvalue {i}\n" for i in range(5000))


def test_dataset_files_to_lines_and_records(spark):
    d = tempfile.mkdtemp(prefix="tsv-")
    with gzip.open(os.path.join(d, "aaaa-0001.tsv.gz"), "wt", encoding="utf-8") as f:
        f.write(FILE_A)
    with open(os.path.join(d, "bbbb-0002.tsv"), "w", encoding="utf-8") as f:
        f.write(FILE_B)
    # Small splits so the plain file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_dataset_files(spark, [os.path.join(d, "aaaa-0001.tsv.gz"),
                                           os.path.join(d, "bbbb-0002.tsv")])
        rows = sorted((r["dataset"], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted([("aaaa-0001", i + 1, x) for i, x in enumerate(FILE_A.splitlines())]
                      + [("bbbb-0002", i + 1, x) for i, x in enumerate(FILE_B.splitlines())])
    assert rows == expected
    parsed = ParsedDatasets(spark.createDataFrame(rows, "dataset string, line_no bigint, line string"))
    got = sorted(tuple(r) for r in parsed.quoted_records().select(
        "dataset", "record_no", "first_line_no", "n_fields", "fields").collect())
    want = sorted((a, b, c, d_, tuple(e)) for a, b, c, d_, e in BruteCorpus(rows).quoted_records())
    assert [(a, b, c, d_, tuple(e)) for a, b, c, d_, e in got] == want


def test_extract_files(spark):
    d = tempfile.mkdtemp(prefix="extracts-")
    p = os.path.join(d, "cccc-0003.Street.Name.txt.gz")
    with gzip.open(p, "wt", encoding="utf-8") as f:
        f.write('MAIN ST\t12\n"a ""quoted"" value"\t3\n\t4\nno count\n\nx\ty\t5\n')
    rows = sorted((tuple(r) for r in read_extract_files(spark, p).collect()), key=str)
    assert rows == sorted([("cccc-0003.Street.Name.txt.gz", "MAIN ST", 12),
                           ("cccc-0003.Street.Name.txt.gz", 'a "quoted" value', 3),
                           ("cccc-0003.Street.Name.txt.gz", "", 4),
                           ("cccc-0003.Street.Name.txt.gz", "no count", None),
                           ("cccc-0003.Street.Name.txt.gz", "", None),
                           ("cccc-0003.Street.Name.txt.gz", "x\ty", 5)], key=str)
