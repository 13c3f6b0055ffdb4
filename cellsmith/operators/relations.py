"""Relations between columns: functional dependencies and shared values."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.operators.joins import sized_broadcast

#: Columns per list of those that hold a value. Longer lists are cut, so that no task
#: pairs more than the square of this many columns at a time.
LIST_COLUMNS = 1000
#: Pairs of values that a task counts, about. More pairs make more tasks, not larger ones.
TASK_PAIRS = 1_000_000


def combined(rows: DataFrame, keys: Sequence[str], how: str, tasks: int) -> DataFrame:
    """The ``sum`` or ``max`` of column n for each group, in a given number of tasks.

    Rows of a group are first combined within each batch, so that frequent values are not sent one by one.
    """
    keys = list(keys)

    def within(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys).aggregate([("n", how)])
            yield from groups.select([*keys, f"n_{how}"]).rename_columns([*keys, "n"]).to_batches()

    rows = rows.select(*keys, "n")
    return rows.mapInArrow(within, rows.schema).repartition(tasks, *keys).groupBy(*keys).agg(F.expr(f"{how}(n)").alias("n"))


def column_dependencies(records: DataFrame, counts: DataFrame) -> DataFrame:
    """How far each column of a dataset determines each other one.

    ``records``: dataset and fields; ``counts``: the records' value counts (dataset, position, value,
    n). Returns dataset, determinant, dependent, n_records, n_groups (values of the determinant),
    n_exceptions (the fewest records to remove so that each of these values occurs with one value of
    the dependent), holds and is_trivial.

    Keys and constants are settled from the value counts. Only pairs of other columns are counted
    record by record, both directions at once; values are compared by 64-bit hashes there.
    """
    columns = counts.groupBy("dataset", "position").agg(
        F.count("*").alias("n_groups"), F.max("n").alias("commonest"), F.sum("n").alias("n_records"))
    varied = (columns.where("n_groups > 1 and n_groups < n_records").groupBy("dataset")
              .agg(F.array_sort(F.collect_list(F.col("position").cast("int"))).alias("varied"), F.max("n_records").alias("n_records"))
              .where(F.size("varied") > 1))
    n_pairs = varied.agg(F.sum(F.col("n_records") * F.size("varied") * (F.size("varied") - 1) / 2)).first()[0] or 0
    tasks = 1 + int(n_pairs // TASK_PAIRS)
    pairs = F.expr("""flatten(transform(varied, (a, i) -> transform(slice(varied, i + 2, size(varied)), (b, j) ->
        named_struct('a', a, 'b', b, 'x', hashes[i], 'y', hashes[i + 1 + j]))))""")
    together = (records.join(sized_broadcast(varied), "dataset")
                .withColumn("hashes", F.transform("varied", lambda p: F.xxhash64(F.element_at("fields", p))))
                .select("dataset", F.inline(pairs)).withColumn("n", F.lit(1).cast("long")))
    together = combined(together, ["dataset", "a", "b", "x", "y"], "sum", tasks)
    one_way = lambda a, b, x: F.struct(F.col(a).alias("determinant"), F.col(b).alias("dependent"), F.col(x).alias("value"))
    both_ways = together.select("dataset", "n", F.inline(F.array(one_way("a", "b", "x"), one_way("b", "a", "y"))))
    kept = (combined(both_ways, ["dataset", "determinant", "dependent", "value"], "max", 2 * tasks)
            .groupBy("dataset", "determinant", "dependent").agg(F.sum("n").alias("kept")))
    determinant = columns.select("dataset", F.col("position").cast("int").alias("determinant"), "n_groups", "n_records")
    dependent = columns.select("dataset", F.col("position").cast("int").alias("dependent"),
                               F.col("n_groups").alias("n_values"), "commonest")
    trivial = (F.col("n_groups") == F.col("n_records")) | (F.col("n_values") == 1)
    exceptions = (F.when(trivial, 0)
                  .when(F.col("n_groups") == 1, F.col("n_records") - F.col("commonest"))
                  .when(F.col("n_values") == F.col("n_records"), F.col("n_records") - F.col("n_groups"))
                  .otherwise(F.col("n_records") - F.col("kept")))
    return (determinant.join(dependent, "dataset").where("determinant != dependent")
            .join(kept, ["dataset", "determinant", "dependent"], "left")
            .select("dataset", "determinant", "dependent", "n_records", "n_groups",
                    exceptions.cast("long").alias("n_exceptions"), (exceptions == 0).alias("holds"), trivial.alias("is_trivial")))


def shared_values(values: DataFrame) -> DataFrame:
    """How many values each two columns of different datasets have in common.

    ``values``: the distinct values of each column (dataset, position, value). Returns dataset,
    position, other_dataset, other_position and n_shared, in both directions, for columns that share
    any. An index leads from each value to its columns; the list of a value found in very many
    columns is cut into parts, and each two parts are paired by themselves.
    """
    column = F.struct("dataset", "position")
    holders = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / LIST_COLUMNS).cast("int")
    lists = (values.join(holders, "value").withColumn("parts", parts)
             .groupBy("value", "parts", F.pmod(F.xxhash64("dataset", "position"), "parts").cast("int").alias("part"))
             .agg(F.collect_list(column).alias("columns")))
    others = lists.select("value", F.col("part").alias("other_part"), F.col("columns").alias("others"))
    return (lists.select("value", "columns", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
            .join(others, ["value", "other_part"])
            .select("others", F.inline("columns"))
            .select("dataset", "position", F.explode("others").alias("other"))
            .where(F.col("dataset") != F.col("other.dataset"))
            .groupBy("dataset", "position", F.col("other.dataset").alias("other_dataset"), F.col("other.position").alias("other_position"))
            .agg(F.count("*").alias("n_shared")))
