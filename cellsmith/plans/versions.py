"""What changed in a dataset from one profiling run to the next.

A dataset's runs read its earlier file versions, oldest first, and then its present file. A
column is known by its header name and, where a header has that name several times, by its
number among them from the left, so columns may move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsmith.operators import profile as P
from cellsmith.operators.joins import sized_broadcast
from cellsmith.session import scratch_path
from cellsmith.sources.datasets import ParsedDatasets
from cellsmith.sources.tables import read_table

_COLUMN = ["dataset", "run", "column_name", "name_copy"]


def run_lines(versions: DataFrame, current: DataFrame) -> DataFrame:
    """The lines that each run read: dataset, run (from 1), line_no and line."""
    by = Window.partitionBy("dataset").orderBy("version")
    runs = versions.select("dataset", "version").distinct().withColumn("run", F.row_number().over(by))
    earlier = runs.groupBy("dataset").agg(F.max("run").alias("run"))
    now = current.join(sized_broadcast(earlier), "dataset", "left").withColumn("run", F.coalesce("run", F.lit(0)) + 1)
    columns = ["dataset", "run", "line_no", "line"]
    return versions.join(sized_broadcast(runs), ["dataset", "version"]).select(columns).unionByName(now.select(columns))


class Runs:
    """The files of all runs, parsed once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        lines = run_lines(read_table(spark, folder, "source_versions"), read_table(spark, folder, "source_lines"))
        file = F.concat_ws("\t", "dataset", "run").alias("dataset")  # the parser knows files by one name
        self.parsed = ParsedDatasets(lines.select(file, "line_no", "line"), materialize_to=scratch_path(spark, "run-records"))

    @staticmethod
    def _by_run(df: DataFrame) -> DataFrame:
        return df.withColumn("run", F.split_part("dataset", F.lit("\t"), F.lit(2)).cast("int")).withColumn(
            "dataset", F.split_part("dataset", F.lit("\t"), F.lit(1)))

    def runs(self) -> DataFrame:
        return self._by_run(self.parsed.headers.select("dataset"))

    def columns(self) -> DataFrame:
        """Every header column of every run: dataset, run, column_name, name_copy and position."""
        copies = Window.partitionBy("dataset", "run", "column_name").orderBy("position")
        return self._by_run(self.parsed.columns()).select(
            "dataset", "run", "column_name", F.row_number().over(copies).alias("name_copy"), "position")

    def records(self) -> DataFrame:
        return self._by_run(self.parsed.kept_records().select("dataset", "fields"))

    def typed_counts(self) -> DataFrame:
        return self._by_run(P.with_value_type(P.value_counts(self.parsed.cells())))


def column_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per value type of each column in one run and the run before, as counts and shares."""
    runs = Runs(spark, folder)
    columns = runs.columns()
    counts = (runs.typed_counts().where("type is not null").groupBy("dataset", "run", "position", "type").agg(F.sum("n").alias("n"))
              .join(columns, ["dataset", "run", "position"]))
    both = columns.select(_COLUMN).join(columns.withColumn("run", F.col("run") + 1).select(_COLUMN), _COLUMN)
    none = F.lit(0).cast("long")
    after = counts.select(*_COLUMN, "type", none.alias("n_before"), F.col("n").alias("n_after"))
    before = counts.withColumn("run", F.col("run") + 1).select(*_COLUMN, "type", F.col("n").alias("n_before"), none.alias("n_after"))
    changes = (after.unionByName(before).groupBy(*_COLUMN, "type")
               .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).join(both, _COLUMN))
    column = Window.partitionBy(*_COLUMN)
    share = lambda n: F.when(F.sum(n).over(column) > 0, F.col(n) / F.sum(n).over(column))
    return changes.select(*_COLUMN, "type", "n_before", "n_after",
                          share("n_before").alias("share_before"), share("n_after").alias("share_after"))


def dataset_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed and unchanged, and columns added and dropped, from each run to the next.

    Records are compared by the columns that both headers have, and repeated ones count each time.
    """
    runs = Runs(spark, folder)
    columns = runs.columns()
    previous = columns.select("dataset", (F.col("run") + 1).alias("run"), "column_name", "name_copy", F.col("position").alias("was"))
    compared = runs.runs().where("run > 1")
    headers = (columns.join(previous, _COLUMN, "full_outer").join(compared, ["dataset", "run"], "left_semi").groupBy("dataset", "run").agg(
        F.count_if(F.col("was").isNull()).cast("int").alias("n_columns_added"), F.count_if(F.col("position").isNull()).cast("int").alias("n_columns_dropped"),
        # positions of the shared columns, in the same order for both runs
        F.array_sort(F.collect_list(F.when(F.expr("was is not null and position is not null"),
                                           F.struct("column_name", "name_copy", "position", "was")))).alias("shared")))
    shared = sized_broadcast(headers.select("dataset", "run", "shared"))

    def sides(records: DataFrame, position: str, is_new: int) -> DataFrame:
        values = F.transform("shared", lambda c: F.element_at("fields", c[position]))
        return records.join(shared, ["dataset", "run"]).select(
            "dataset", "run", F.unhex(F.sha2(F.to_json(values), 256)).alias("record"),
            (F.size("shared") > 0).alias("comparable"), F.lit(is_new).alias("new"), F.lit(1 - is_new).alias("old"))

    records = runs.records()
    both = sides(records, "position", 1).unionByName(sides(records.withColumn("run", F.col("run") + 1), "was", 0))
    same = F.when(F.col("comparable"), F.least("new", "old")).otherwise(0)
    changes = (both.groupBy("dataset", "run", "record", "comparable").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
               .withColumn("same", same).groupBy("dataset", "run").agg(*[F.sum(c).alias(c) for c in ("new", "old", "same")]))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (headers.join(changes, ["dataset", "run"], "left")
            .select("dataset", "run", "n_columns_added", "n_columns_dropped", count(F.col("new") - F.col("same")).alias("n_added"),
                    count(F.col("old") - F.col("same")).alias("n_removed"), count(F.col("same")).alias("n_unchanged")))
