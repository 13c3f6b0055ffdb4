"""Readers and writers for delivered files. Only a newline ends a line.

* ``read_dataset_files``: raw dataset files (tab-separated text, optionally
  gzipped) into the line table ``dataset, line_no, line`` that
  ``sources.records`` parses.  The dataset id is the file name before its
  first dot.  Line numbers are exact even when Spark splits a large
  uncompressed file: each split's lines are numbered locally and offset by
  the line counts of the earlier splits of the same file (ordered by their
  byte offset), so no file is ever read by a single task just to number it.
* ``read_files_apart``: the same lines from many files, where a file that can't be
  read gives its error instead and harms no other one.
* ``read_extract_files``: headerless ``value<TAB>count`` column extracts named
  ``<dataset>.<column>.txt.gz`` into ``file_name, value, n``.
* ``read_label_csv``: the hand-assigned ``file,true_type`` sheet.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.sources.records import assemble_records

#: Lines that a task hands on at a time.
BATCH_LINES = 20_000


def numbered_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines of text files with their 1-based line numbers: file_name, line_no, line."""
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_id")))
    # Lines of one split are consecutive ids; number them within the split.
    splits = (raw.groupBy("file_name", "block")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(offsets, ["file_name", "block"])
            .select("file_name",
                    (F.col("_id") - F.col("_first") + F.col("_offset") + 1).cast("long").alias("line_no"),
                    "line"))


def dataset_lines(lines: DataFrame) -> DataFrame:
    """Lines of dataset files by dataset, the file name before its first dot."""
    return lines.select(F.substring_index("file_name", ".", 1).alias("dataset"), "line_no", "line")


def read_dataset_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines of raw dataset files with their 1-based line numbers."""
    return dataset_lines(numbered_lines(spark, paths))


def _lines_or_error(batches):
    """The lines of each file, or one row with its error."""
    names = ["file_name", "line_no", "line", "error"]

    def rows(name, numbers, lines, error=None):
        kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(([name] * len(lines), numbers, lines, [error] * len(lines)), kinds)], names)

    for batch in batches:
        for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
            opened = lambda: (gzip.GzipFile if name.endswith(".gz") else io.BufferedReader)(
                **{"fileobj" if name.endswith(".gz") else "raw": io.BytesIO(content.as_buffer())})
            try:
                with opened() as whole:  # to its end, before any line is handed on
                    while whole.read(1 << 20):
                        pass
            except (OSError, EOFError, zlib.error) as error:
                yield rows(name, [None], [None], f"{type(error).__name__}: {error}")
                continue
            done = 0
            with opened() as file:
                while lines := list(islice(file, BATCH_LINES)):
                    texts = [line.removesuffix(b"\n").decode(errors="replace") for line in lines]
                    yield rows(name, range(done + 1, done + len(lines) + 1), texts)
                    done += len(lines)


def read_files_apart(files: DataFrame) -> DataFrame:
    """Lines of files given by ``file_name`` and ``content``: file_name, line_no, line and error.

    A file that can't be read to its end, such as a half-delivered gzip file, has a single row with
    its ``error`` and no line. Bytes that are no UTF-8 become replacement characters. A task holds
    one file's content as delivered, and its lines in parts.
    """
    return files.select("file_name", "content").mapInArrow(_lines_or_error, "file_name string, line_no long, line string, error string")


def extract_values(lines: DataFrame) -> DataFrame:
    """Column extracts as ``file_name, value, n`` from their numbered lines (a missing count stays NULL).

    The count is a record's last field, if that is a whole number. A value in double quotes may hold
    tabs and newlines; it loses the quotes, and doubled quotes become single ones. An empty line is a
    blank value.
    """
    records = assemble_records(lines.withColumnRenamed("file_name", "dataset"))
    last = F.element_at("fields", -1)
    counted = (F.size("fields") > 1) & last.rlike(r"^[0-9]*\z")
    value = F.when(counted, F.slice("fields", 1, F.size("fields") - 1)).otherwise(F.col("fields"))
    return records.select(F.col("dataset").alias("file_name"), F.array_join(value, "\t").alias("value"),
                          F.when(counted, last.try_cast("long")).alias("n"))


def read_extract_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Column extract files as ``file_name, value, n``; see ``extract_values``."""
    return extract_values(numbered_lines(spark, paths))


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ground-truth sheet: ``file, true_type`` with a header."""
    return spark.read.option("header", True).schema("file string, true_type string").csv(path)
