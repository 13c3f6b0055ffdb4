"""Raw dataset files stored one physical line per row, assembled into records.

A dataset file arrives as rows ``(dataset, line_no, line)``.  Fields are
separated by tabs; a field whose first character is ``"`` is quoted: it runs
to the next ``"`` not followed by another ``"``, ``""`` inside it stands for
one quote, and it may continue on the following lines.  Whether a line
starts inside a quoted field therefore depends on every line before it.

That dependency is resolved with a distributed prefix scan instead of one
ordered pass per file, because a single file may hold a large share of all
lines:

1. Each line is classified, with two JVM regular expressions, by how it maps
   the quote state at its start (outside or inside a quoted field) to the
   state at its end.  There are only four such maps: identity, negation and
   the two constants.
2. Lines are split into chunks of consecutive line numbers.  A file of
   ``n`` lines gets chunks of ``max(chunk_lines, ceil(sqrt(n)))`` lines, so
   both the chunks and the per-file chunk table stay near ``sqrt(n)`` rows
   even for a file holding a large share of all lines.  Window passes per
   chunk compose the maps of the lines before each line, for both possible
   chunk start states, and count record starts under both.
3. A small per-chunk table is scanned in file order to fix the real start
   state of every chunk and the number of records before it.
4. Lines join their chunk row (both sides keyed by dataset and chunk, so no
   key holds more than one chunk of lines) and pick the matching hypothesis.

The lines with the results of step 2, and the chunk table, are written to
shared storage, so the window passes run once however often later steps read
the lines.  Lines that form a record on their own, the vast majority, never
shuffle again; only lines of records spanning several lines are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.operators.joins import sized_broadcast
from cellsmith.sources.tables import stored

# Smallest chunk, in lines.  A chunk is sorted and scanned by one task; Spark
# keeps a window partition in memory up to
# spark.sql.windowExec.buffer.in.memory.threshold rows (raised by
# session.build_session) and spills beyond it.
DEFAULT_CHUNK_LINES = 1 << 12

# Building blocks of the quoting grammar (Java regular expressions).  The
# quoted body is written as an unrolled loop so the matcher iterates once per
# doubled quote rather than once per character.
_BODY = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = '"' + _BODY + '"'                      # a closed quoted section
_OPEN = '"' + _BODY + r"\z"                      # a quoted field still open at the end
# One complete field at a field start: quoted (with any text after the
# closing quote up to the tab), unquoted, or empty.
_FIELD = r"(?:" + _QUOTED + r"[^\t]*+|[^\t\"][^\t]*+|(?=\t|\z))"

# Line starting outside quotes ends inside an open quoted field.
_OUT_TO_IN = r"^(?:" + _FIELD + r"\t)*+" + _OPEN
# Line starting inside a quoted field ends inside one (never closes it, or
# closes it and opens another in its last field).
_IN_TO_IN = r"^" + _BODY + r"(?:\z|\"[^\t]*+(?:\t" + _FIELD + r")*+\t" + _OPEN + r")"
# One field of a record, preceded by the tab that ends the previous one.
_RECORD_FIELD = r"\t(" + _QUOTED + r"[^\t]*+|" + _OPEN + r"|[^\t\"][^\t]*+|(?=\t|\z))"
_DECODE = r'^"(' + _BODY + r')(?:"([\s\S]*+))?\z'


def _parity(c: Column) -> Column:
    return (c % 2).cast("int")


def split_record(text: Column) -> Column:
    """Split one record's text into its decoded fields."""
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), text), F.lit(_RECORD_FIELD), 1)
    return F.transform(raw, decode_field)


def decode_field(field: Column) -> Column:
    """Decode one raw field: quoted fields lose their quotes and ``""`` -> ``"``."""
    body = F.regexp_replace(F.regexp_extract(field, _DECODE, 1), '""', '"')
    rest = F.regexp_extract(field, _DECODE, 2)
    return F.when(field.startswith('"'), F.concat(body, rest)).otherwise(field)


def chunk_sizes(lines: DataFrame, min_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Chunk size per dataset: ``max(min_lines, ceil(sqrt(lines)))``.

    One row per dataset; it is broadcast after a size check.
    """
    sizes = lines.groupBy("dataset").agg(
        F.greatest(F.lit(min_lines), F.ceil(F.sqrt(F.count(F.lit(1))))).cast("long").alias("_size"))
    return sized_broadcast(sizes)


def line_states(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Resolve, for every line, the quote state at its start and its record.

    Returns ``dataset, chunk, line_no, line, starts_inside, record_no,
    first_line_no, ends_inside``: ``record_no`` is 0 for the header record
    and counts records from 1 after it; ``first_line_no`` is the line the
    record starts on.  ``(dataset, line_no)`` must identify a line.
    """
    base = (lines.select("dataset", "line_no", F.coalesce("line", F.lit("")).alias("line"))
            .join(chunk_sizes(lines, chunk_lines), "dataset")
            .withColumn("chunk", F.floor((F.col("line_no") - 1) / F.col("_size")).cast("long"))
            .drop("_size")
            .withColumn("f0", F.col("line").rlike(_OUT_TO_IN).cast("int"))
            .withColumn("f1", F.col("line").rlike(_IN_TO_IN).cast("int"))
            # Pin the layout to (dataset, chunk): an upstream partitioning by
            # dataset alone would otherwise satisfy the window and put a whole
            # file into one task.
            .repartition("dataset", "chunk"))

    w = Window.partitionBy("dataset", "chunk").orderBy("line_no")
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Three window passes over the same sorted chunk: running count of
    # negating lines; the last constant line before each line (its value
    # adjusted by the parity of negations up to it); then record starts and
    # last record start under both chunk start states.
    is_not = ((F.col("f0") == 1) & (F.col("f1") == 0)).cast("int")
    is_const = F.col("f0") == F.col("f1")
    scan = base.withColumn("_nots", F.sum(is_not).over(w_upto))
    scan = scan.withColumn("_last_v", F.last(
        F.when(is_const, F.col("f0").bitwiseXOR(_parity(F.col("_nots")))), ignorenulls=True
    ).over(w_before))
    parity_before = _parity(F.col("_nots") - is_not)
    starts = {s: F.coalesce(F.col("_last_v"), F.lit(s)).bitwiseXOR(parity_before) for s in (0, 1)}
    scan = scan.select("*", *[starts[s].alias(f"_in{s}") for s in (0, 1)])
    running = []
    for s in (0, 1):
        is_start = (F.col(f"_in{s}") == 0).cast("int")
        running += [F.sum(is_start).over(w_upto).alias(f"_n{s}"),
                    F.max(F.when(is_start == 1, F.col("line_no"))).over(w_upto).alias(f"_l{s}"),
                    F.when(F.col(f"_in{s}") == 0, F.col("f0")).otherwise(F.col("f1")).alias(f"_e{s}")]
    scan = stored(scan.select("*", *running).drop("_nots", "_last_v", "f0", "f1"), "line-scan")

    # Per-chunk summary under both hypotheses: its last line carries the
    # totals because the sums above run up to the current row.
    last = F.struct(*[F.col(c) for c in ("line_no", "_e0", "_e1", "_n0", "_n1", "_l0", "_l1")])
    chunks = (scan.groupBy("dataset", "chunk").agg(F.max(last).alias("s"))
              .select("dataset", "chunk", *[F.col(f"s.{c}").alias(c)
                                            for c in ("_e0", "_e1", "_n0", "_n1", "_l0", "_l1")]))
    chunks = stored(resolve_chunk_states(chunks), "chunk-states")

    joined = scan.join(chunks, ["dataset", "chunk"])
    pick = lambda name: F.when(F.col("_S") == 0, F.col(f"{name}0")).otherwise(F.col(f"{name}1"))
    return joined.select(
        "dataset", "chunk", "line_no", "line",
        (pick("_in") == 1).alias("starts_inside"),
        (F.col("_records_before") + pick("_n") - 1).alias("record_no"),
        F.coalesce(pick("_l"), F.col("_last_start_before")).alias("first_line_no"),
        (pick("_e") == 1).alias("ends_inside"),
    )


def resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Fix each chunk's start state and the records and last record start
    before it, scanning the small chunk table in file order per dataset."""
    wd = Window.partitionBy("dataset").orderBy("chunk")
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    upto = wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A chunk maps its start state to its end state by (_e0, _e1); compose
    # those maps with the same parity trick as for lines.  The first chunk
    # of a file starts outside quotes.
    is_not = ((F.col("_e0") == 1) & (F.col("_e1") == 0)).cast("int")
    is_const = F.col("_e0") == F.col("_e1")
    c = (chunks
         .withColumn("_nots", F.sum(is_not).over(upto))
         .withColumn("_v", F.when(is_const, F.col("_e0").bitwiseXOR(_parity(F.col("_nots")))))
         .withColumn("_last_v", F.last("_v", ignorenulls=True).over(before))
         .withColumn("_S", F.coalesce(F.col("_last_v"), F.lit(0))
                     .bitwiseXOR(_parity(F.col("_nots") - is_not))))
    picked_n = F.when(F.col("_S") == 0, F.col("_n0")).otherwise(F.col("_n1"))
    picked_l = F.when(F.col("_S") == 0, F.col("_l0")).otherwise(F.col("_l1"))
    c = (c.withColumn("_records_before",
                      F.coalesce(F.sum(picked_n).over(before), F.lit(0)).cast("long"))
         .withColumn("_last_start_before", F.max(picked_l).over(before)))
    return c.select("dataset", "chunk", "_S", "_records_before", "_last_start_before")


def assemble_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Group physical lines into records of decoded fields.

    Returns ``dataset, chunk, record_no, first_line_no, n_fields, fields``
    for every record including the header (``record_no`` 0).
    """
    states = line_states(lines, chunk_lines)
    single = (F.col("line_no") == F.col("first_line_no")) & ~F.col("ends_inside")
    one_line = (states.where(single)
                .select("dataset", "chunk", "record_no", "first_line_no", F.col("line").alias("text")))
    multi = (states.where(~single)
             .groupBy("dataset", "record_no", "first_line_no")
             .agg(F.min("chunk").alias("chunk"),
                  F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
             .select("dataset", "chunk", "record_no", "first_line_no",
                     F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text")))
    records = one_line.unionByName(multi)
    fields = split_record(F.col("text"))
    return records.select("dataset", "chunk", "record_no", "first_line_no",
                          F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))
