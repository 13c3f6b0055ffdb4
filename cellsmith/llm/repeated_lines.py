"""Runs of lines that repeat across documents, found by prefix doubling; later copies are deleted.

The suffixes of all documents' line sequences are named by their first 1, 2, 4, ...
lines: two names of one length make the name of twice that length. Suffixes with
equal names are neighbours in the suffix array, and each name held more than once
is an interval whose common prefix is at least that long. Only such suffixes go on
to the next length, so the work shrinks with every round. Two overlapping names make
the name of a run of any length between.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.sources.tables import read_table, stored

#: Repeated runs with fewer characters are left alone: short lines repeat by chance.
LEAST_CHARS = 50


def _repeated(named: DataFrame) -> DataFrame:
    """Runs whose name occurs more than once; ``later`` marks all but the first occurrence."""
    at = F.struct("doc_id", "pos")
    names = named.groupBy("name").agg(F.count("*").alias("n"), F.min(at).alias("first")).where("n > 1")
    return named.join(names, "name").select(*named.columns, (F.col("first") != at).alias("later"))


def _shortest_runs(lines: DataFrame, least_chars: int) -> DataFrame:
    """Runs of several lines, doc_id, pos and length, that just reach ``least_chars``.

    These are the shortest from each line on and the shortest up to each line. Every
    longer run is the union of such runs and lines within it. Lines that don't repeat may
    be missing: no repeated run crosses them.
    """
    doc = Window.partitionBy("doc_id")
    by = doc.orderBy("pos")
    lines = (lines.select("doc_id", "pos", "chars", F.sum("chars").over(by).alias("upto"),
                          F.lag("pos").over(by).alias("before"), F.lead("pos").over(by).alias("after"))
             .withColumn("back", F.col("chars") - F.col("upto")))  # minus the characters before the line
    far = (Window.unboundedPreceding, -least_chars)
    start = F.coalesce(F.max("after").over(doc.orderBy("upto").rangeBetween(*far)),
                       F.when(F.col("upto") >= least_chars, F.min("pos").over(doc)))
    end = F.coalesce(F.min("before").over(doc.orderBy("back").rangeBetween(*far)),
                     F.when(F.max("upto").over(doc) + F.col("back") >= least_chars, F.max("pos").over(doc)))
    runs = lines.select("doc_id", "pos", start.alias("start"), end.alias("end")).select("doc_id", F.explode(F.array(
        F.struct(F.col("start").alias("pos"), F.col("pos").alias("end")), F.struct("pos", "end"))).alias("run"))
    return (runs.select("doc_id", "run.pos", (F.col("run.end") - F.col("run.pos") + 1).alias("length"))
            .where("length > 1").distinct())


def repeated_runs(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Line ranges to delete per document: doc_id and ``runs``, an array of (start, end).

    A range is the union of later copies of repeated runs, of any number of lines, with
    at least ``least_chars`` characters. The first copy, by doc_id and line, always stays.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    level = stored(_repeated(lines.select("doc_id", "pos", F.xxhash64("line").alias("name"),
                                           F.length("line").cast("long").alias("chars"))), "line-runs")
    found = [level.where(F.col("later") & (F.col("chars") >= least_chars)).select("doc_id", "pos", F.lit(1).alias("length"))]
    shortest = stored(_shortest_runs(level, least_chars), "shortest-runs")
    # binary digits of the lengths, at most 31 values
    digits = {row[0] for row in shortest.select(F.length(F.bin("length"))).distinct().collect()}
    length = 1
    while length.bit_length() < max(digits, default=0) and not level.isEmpty():
        second = level.select("doc_id", (F.col("pos") - length).alias("pos"), F.col("name").alias("name2"))
        level = stored(_repeated(level.select("doc_id", "pos", "name").join(second, ["doc_id", "pos"]).select(
            "doc_id", "pos", F.xxhash64("name", "name2").alias("name"))), "line-runs")
        length *= 2
        if length.bit_length() in digits:
            tail = level.select("doc_id", F.col("pos").alias("tail"), F.col("name").alias("name2"))
            runs = (shortest.where(F.col("length").between(length, 2 * length - 1))
                    .withColumn("tail", F.col("pos") + F.col("length") - length)
                    .join(level.select("doc_id", "pos", "name"), ["doc_id", "pos"]).join(tail, ["doc_id", "tail"])
                    .select("doc_id", "pos", "length", F.xxhash64("length", "name", "name2").alias("name")))
            found.append(_repeated(runs).where("later").select("doc_id", "pos", "length"))
    # runs open and close; a range lasts while any of them is open
    edges = (reduce(DataFrame.unionByName, found)
             .select("doc_id", F.explode(F.array(F.struct(F.col("pos").alias("at"), F.lit(1).alias("step")),
                                                 F.struct((F.col("pos") + F.col("length")).alias("at"),
                                                          F.lit(-1).alias("step")))).alias("e"))
             .groupBy("doc_id", "e.at").agg(F.sum("e.step").alias("step")))
    by = Window.partitionBy("doc_id").orderBy("at")
    edges = edges.withColumn("open", F.sum("step").over(by))
    edges = (edges.withColumn("was", F.lag("open", 1, 0).over(by)).where("(open = 0) != (was = 0)")
             .withColumn("end", F.lead("at").over(by)).where("open > 0"))
    return edges.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("at").alias("start"), "end")).alias("runs"))


def delete_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents without later copies of repeated lines; ``n_lines`` and ``n_removed`` are added.

    Needs columns doc_id (unique) and text. A null text stays null with no lines;
    a text of which all lines are later copies becomes empty. Other columns pass
    through, except columns already named like the added ones.
    """
    docs = docs.drop("n_lines", "n_removed", "runs")
    runs = repeated_runs(docs.select("doc_id", "text"), least_chars)
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (r.start <= i) & (i < r.end)))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r.end - r.start)
    return docs.join(runs, "doc_id", "left").select(
        *(F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else c for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated lines, and how many went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs)
