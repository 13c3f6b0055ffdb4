"""The fewest columns that together identify every record of a dataset."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsmith.sources.tables import stored

#: Sets of columns tested per dataset in one pass over the records.
TESTS_PER_PASS = 64


def smallest_choices(differences: list[frozenset[int]], columns: list[int]) -> Iterator[tuple[int, ...]]:
    """All smallest non-empty sets of ``columns`` that have a column in each of ``differences``.

    None if a difference is empty.
    """
    def extend(chosen: frozenset[int], left_out: frozenset[int], size: int) -> Iterator[frozenset[int]]:
        missed = [d - left_out for d in differences if not d & chosen]
        if len(chosen) == size:
            if not missed:
                yield chosen
            return
        for column in sorted(min(missed, key=len) if missed else set(columns) - chosen - left_out):
            yield from extend(chosen | {column}, left_out, size)
            left_out |= {column}

    for size in range(1, len(columns) + 1):
        found = False
        for choice in extend(frozenset(), frozenset(), size):
            found = True
            yield tuple(sorted(choice))
        if found:
            return


def composite_keys(records: DataFrame, widths: dict[str, int]) -> dict[str, list[tuple[int, ...]]]:
    """The smallest keys of each dataset, as positions from 1; none where two records are equal.

    ``records``: dataset and fields; ``widths``: number of columns of each dataset, also of those
    without records. Two records that agree in some columns rule out every key among these. So each
    pass tests only sets of columns that tell apart all pairs found so far, and each set that fails
    adds the pair that agrees in most columns. Per tested set, one such pair reaches the driver.

    Records are dealt evenly once, so that a pass over a single dataset keeps all tasks busy. This
    also finds equal records, whose datasets need no tests.
    """
    spark = records.sparkSession
    rows = stored(records.select("dataset", F.transform("fields", lambda v: F.xxhash64(v)).alias("own"))
                  .groupBy("dataset", "own").agg(F.count("*").alias("n")), "record-hashes")
    differences: dict[str, set[frozenset[int]]] = defaultdict(set)
    keys: dict[str, list[tuple[int, ...]]] = {dataset: [] for dataset in widths}
    open_ = set(widths) - {r.dataset for r in rows.where("n > 1").select("dataset").distinct().toLocalIterator()}
    while open_:
        tests = []
        for dataset in sorted(open_):
            known, new = set(keys[dataset]), []
            for choice in smallest_choices(sorted(differences[dataset], key=sorted), list(range(1, widths[dataset] + 1))):
                if choice not in known:
                    new.append(choice)
                if len(new) == TESTS_PER_PASS:
                    break
            if new:
                tests.append((dataset, new))
            else:
                open_.remove(dataset)
        if not tests:
            break
        tested = spark.createDataFrame(tests, "dataset string, tests array<array<int>>")
        values = F.transform("test", lambda p: F.element_at("own", p))
        pairs = (rows.join(F.broadcast(tested), "dataset").select("dataset", "own", F.explode("tests").alias("test"))
                 .groupBy("dataset", "test", F.xxhash64(values).alias("x"), F.xxhash64(F.lit(1), values).alias("y"))
                 .agg(F.count("*").alias("n"), F.min("own").alias("a"), F.max("own").alias("b")).where("n > 1"))
        differ = F.expr("filter(sequence(1, size(a)), i -> element_at(a, i) != element_at(b, i))")
        failed = (pairs.select("dataset", "test", differ.alias("differ")).groupBy("dataset", "test")
                  .agg(F.min(F.struct(F.size("differ"), "differ"))["differ"].alias("differ")).collect())
        wrong = {(r.dataset, tuple(r.test)) for r in failed}
        for r in failed:
            differences[r.dataset].add(frozenset(r.differ))
        for dataset, new in tests:
            keys[dataset] += [choice for choice in new if (dataset, choice) not in wrong]
    return keys
