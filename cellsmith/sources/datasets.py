"""Datasets from assembled records: headers, header copies, ragged records, cells.

The header is record 0 of each dataset.  Every other record is compared with
its header through a join on ``(dataset, chunk)``: the header is first copied
onto the small per-chunk table, so the join key of the large side never holds
more than one chunk of lines, however skewed the file sizes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.functions.text import strip
from cellsmith.operators.joins import sized_broadcast
from cellsmith.sources.records import DEFAULT_CHUNK_LINES, assemble_records
from cellsmith.sources.tables import stored


def attach_headers(records: DataFrame) -> DataFrame:
    """Every record with its dataset's header fields and count.

    The header is record 0.  It is copied onto the small per-chunk table
    first and joined on ``(dataset, chunk)``, so the big side's join key
    never holds more than one chunk of a file.  Where that table is small
    enough, it is sent to every task and the records aren't shuffled.
    """
    headers = (records.where(F.col("record_no") == 0)
               .select("dataset", F.col("fields").alias("header"),
                       F.col("n_fields").alias("n_columns")))
    chunk_headers = records.select("dataset", "chunk").distinct().join(headers, "dataset")
    return records.join(sized_broadcast(stored(chunk_headers, "chunk-headers")), ["dataset", "chunk"])


class ParsedDatasets:
    """The records of a line table, parsed once and shared by the reports.

    ``records`` holds every record after the header with its header fields
    attached; ``headers`` one row per dataset.  With ``materialize_to`` (a
    folder in shared storage) the records, headers attached, are written
    there once and read back, so reports built on them repeat neither the
    parse nor the header join.
    """

    def __init__(self, lines: DataFrame | None, chunk_lines: int = DEFAULT_CHUNK_LINES,
                 materialize_to: str | None = None, records: DataFrame | None = None):
        if records is None:
            records = attach_headers(assemble_records(lines, chunk_lines))
            if materialize_to:
                # Parse once: every report below reads the written records,
                # and the short lineage survives the loss of executors.
                records.write.mode("overwrite").parquet(materialize_to)
                records = lines.sparkSession.read.parquet(materialize_to)
        elif "header" not in records.columns:
            records = attach_headers(records)
        self._all = records
        self.headers = (records.where(F.col("record_no") == 0)
                        .select("dataset", "header", "n_columns"))
        self.records = (records.where(F.col("record_no") > 0)
                        .withColumn("is_header_copy", F.col("fields") == F.col("header")))

    def restrict(self, datasets: DataFrame) -> "ParsedDatasets":
        """The same parse limited to ``datasets`` (a ``dataset`` column)."""
        return ParsedDatasets(None, records=self._all.join(datasets, "dataset", "left_semi"))

    def quoted_records(self) -> DataFrame:
        """Records after the header, header copies dropped, ragged ones kept."""
        return (self.records.where(~F.col("is_header_copy"))
                .select("dataset", "record_no", "first_line_no", "n_fields", "fields"))

    def ragged(self) -> DataFrame:
        """Records whose field count differs from their header's."""
        return (self.records
                .where(~F.col("is_header_copy") & (F.col("n_fields") != F.col("n_columns")))
                .select("dataset", "record_no", "first_line_no",
                        F.col("n_columns").alias("expected"), F.col("n_fields").alias("found"),
                        F.when(F.col("n_fields") < F.col("n_columns"), "short")
                        .otherwise("long").alias("kind")))

    def kept_records(self) -> DataFrame:
        """Records that are neither header copies nor ragged."""
        return self.records.where(~F.col("is_header_copy")
                                  & (F.col("n_fields") == F.col("n_columns")))

    def cells(self) -> DataFrame:
        """One row per (dataset, record_no, position) of the kept records."""
        kept = self.kept_records()
        return kept.select(
            "dataset", "record_no",
            F.inline(F.arrays_zip(
                F.sequence(F.lit(1), F.col("n_fields")).alias("position"),
                F.col("header").alias("column_name"),
                F.col("fields").alias("value"))))

    def columns(self) -> DataFrame:
        """One row per (dataset, position) of every header, header-only files included."""
        return self.headers.select(
            "dataset", "n_columns",
            F.posexplode("header").alias("pos", "column_name")
        ).select("dataset", (F.col("pos") + 1).cast("int").alias("position"),
                 "column_name", "n_columns")

    def header_register(self) -> DataFrame:
        """Header names with blank, duplicate and dotted names flagged."""
        cols = self.columns()
        dup = (cols.groupBy("dataset", "column_name").agg(F.count("*").alias("_k")))
        return (cols.join(dup, ["dataset", "column_name"])
                .select("dataset", "position", "column_name",
                        (strip(F.col("column_name")) == "").alias("is_blank"),
                        (F.col("_k") > 1).alias("is_duplicate"),
                        F.col("column_name").contains(".").alias("has_dot"),
                        F.col("n_columns").cast("int").alias("n_columns")))

    def record_counts(self) -> DataFrame:
        """Per dataset: header copies, ragged and kept records (0 when absent)."""
        counts = (self.records.groupBy("dataset").agg(
            F.count_if(F.col("is_header_copy")).alias("n_header_copies"),
            F.count_if(~F.col("is_header_copy") & (F.col("n_fields") != F.col("n_columns")))
            .alias("n_ragged"),
            F.count_if(~F.col("is_header_copy") & (F.col("n_fields") == F.col("n_columns")))
            .alias("n_records")))
        return (self.headers.select("dataset", "n_columns").join(counts, "dataset", "left")
                .select("dataset", "n_columns",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("n_header_copies", "n_ragged", "n_records")]))


def unquoted_lines(lines: DataFrame) -> DataFrame:
    """Lines split on every tab with quotes kept; the header line and lines
    equal to it are dropped."""
    # One header line per dataset, broadcast after a size check so the big
    # side is never shuffled by the (skewed) dataset key.
    header = sized_broadcast(lines.where(F.col("line_no") == 1)
                             .select("dataset", F.col("line").alias("_header")))
    body = lines.where(F.col("line_no") > 1).join(header, "dataset", "left")
    line = F.coalesce(F.col("line"), F.lit(""))
    fields = F.split(line, "\t", -1)
    return (body.where(F.col("_header").isNull() | (line != F.col("_header")))
            .select("dataset", "line_no", F.size(fields).cast("int").alias("n_fields"),
                    fields.alias("fields")))
