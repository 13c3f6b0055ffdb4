"""Column profiling over weighted value counts.

Every statistic is derived from ``value_counts`` (one row per column and
distinct raw value with its number of occurrences), which is far smaller than
the cells when values repeat.  Regular expressions therefore run once per
distinct value, and a hot value costs no more than a rare one.  Keys of a
column are ``(dataset, position)`` throughout; callers may pass any other key
columns with ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellsmith.functions import rules
from cellsmith.functions.text import strip

COLUMN_KEY = ("dataset", "position")


def value_counts(cells: DataFrame, keys: Sequence[str] = COLUMN_KEY,
                 value: str = "value", weight: str | None = None) -> DataFrame:
    """Occurrences of each distinct raw value per column (partial and final
    aggregation, so hot values collapse before the shuffle)."""
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return cells.groupBy(*keys, value).agg(n.alias("n"))


def with_value_type(counts: DataFrame, value: str = "value") -> DataFrame:
    """Add ``type`` (value type of the stripped value) and ``is_empty``."""
    return counts.withColumn("type", rules.value_type(F.col(value))) \
                 .withColumn("is_empty", rules.is_empty(F.col(value)))


def top_values(counts: DataFrame, k: int, keys: Sequence[str] = COLUMN_KEY,
               value: str = "value", out: str = "frequent_values",
               transform_value=strip) -> DataFrame:
    """The ``k`` values of highest weight per column, ties by value ascending,
    as an array (each value passed through ``transform_value`` afterwards).

    The ``row_number() <= k`` filter lets Spark apply a partial group limit
    before the shuffle, so a column with millions of distinct values sends
    only ``k`` rows per map task to its ranking task.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(value))
    top = counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k)
    shown = transform_value(F.col(value)) if transform_value else F.col(value)
    return (top.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_rk"), shown.alias("v")))).alias("_t"))
            .select(*keys, F.transform("_t", lambda t: t["v"]).alias(out)))


def top_pairs(counts: DataFrame, k: int, keys: Sequence[str] = COLUMN_KEY,
              value: str = "value", out: str = "freq_item") -> DataFrame:
    """Up to ``k`` ``(value, n)`` pairs per column, n descending then value."""
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(value))
    top = counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k)
    return (top.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_rk", value, "n"))).alias("_t"))
            .select(*keys, F.transform("_t", lambda t: F.struct(t[value].alias("value"),
                                                                t["n"].alias("n"))).alias(out)))


def completeness(counts: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """Empty and non-empty occurrences and distinct raw values per column."""
    empty = rules.is_empty(F.col("value"))
    return counts.groupBy(*keys).agg(
        F.sum(F.when(~empty, F.col("n")).otherwise(0)).cast("long").alias("n_non_empty"),
        F.sum(F.when(empty, F.col("n")).otherwise(0)).cast("long").alias("n_empty"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"))


def column_profiles(columns: DataFrame, counts: DataFrame, n_records: DataFrame,
                    k: int = 5) -> DataFrame:
    """Profile of every header column.

    ``columns``: ``dataset, position, column_name``; ``counts``: value counts;
    ``n_records``: ``dataset, n_records`` (kept records per dataset).  Columns
    of files without records get zero counts, an empty list and ``is_key``.
    """
    comp = completeness(counts)
    freq = top_values(counts, k)
    return (columns.select("dataset", "position", "column_name")
            .join(n_records.select("dataset", "n_records"), "dataset", "left")
            .join(comp, list(COLUMN_KEY), "left")
            .join(freq, list(COLUMN_KEY), "left")
            .select("dataset", F.col("position").cast("int").alias("position"), "column_name",
                    F.coalesce("n_non_empty", F.lit(0)).cast("long").alias("n_non_empty"),
                    F.coalesce("n_empty", F.lit(0)).cast("long").alias("n_empty"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    (F.coalesce("n_distinct", F.lit(0))
                     == F.coalesce("n_records", F.lit(0))).alias("is_key"),
                    F.coalesce("frequent_values", F.array().cast("array<string>"))
                    .alias("frequent_values")))


def _numeric_stats(typed: DataFrame, type_name: str, cast: str,
                   keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """Count, extremes, mean and population deviation of one numeric type.

    Works on weighted values in two passes: the weighted mean per column
    first, then the weighted squared deviations from it, which keeps full
    precision where the sum-of-squares shortcut would cancel.
    """
    x = strip(F.col("value")).cast(cast)
    vals = (typed.where(F.col("type") == type_name)
            .select(*keys, x.alias("x"), "n"))
    # Integers (at most ten digits) sum exactly as decimals; reals as doubles.
    weighted = (F.col("x").cast("decimal(20,0)") if cast == "long" else F.col("x")) * F.col("n")
    exact_sum = F.sum(weighted)
    first = vals.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        exact_sum.alias("_sum"))
    first = first.withColumn("mean", F.col("_sum").cast("double") / F.col("n")).drop("_sum")
    dev = (vals.join(first.select(*keys, "mean"), list(keys))
           .groupBy(*keys)
           .agg(F.sum(F.col("n") * F.pow(F.col("x").cast("double") - F.col("mean"), 2))
                .alias("_ss")))
    return (first.join(dev, list(keys))
            .select(*keys, "n", "min_value", "max_value", "mean",
                    F.sqrt(F.col("_ss") / F.col("n")).alias("stddev")))


def integer_stats(typed: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    return _numeric_stats(typed, rules.INTEGER, "long", keys)


def real_stats(typed: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    return _numeric_stats(typed, rules.REAL, "double", keys)


_DATED = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})"
_CLOCK = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):([0-5][0-9])(?::([0-5][0-9]))? (AM|PM)$"


def date_order_key(stripped: Column) -> Column:
    """Calendar order of a DATE/TIME value as a comparable struct.

    Time-only values come first by their text; dated values follow by
    ``YYYYMMDD`` text, then by the 24-hour time of an ``hh:mm[:ss] AM|PM``
    suffix ('' when absent or unreadable), then by the value itself.
    """
    dated = stripped.rlike(_DATED)
    ymd = F.concat(F.regexp_extract(stripped, _DATED, 3), F.regexp_extract(stripped, _DATED, 1),
                   F.regexp_extract(stripped, _DATED, 2))
    hh = F.regexp_extract(stripped, _CLOCK, 1)
    mm = F.regexp_extract(stripped, _CLOCK, 2)
    ss = F.regexp_extract(stripped, _CLOCK, 3)
    ampm = F.regexp_extract(stripped, _CLOCK, 4)
    hour = (hh.try_cast("int") % 12) + F.when(ampm == "PM", 12).otherwise(0)
    clock = F.when(stripped.rlike(_CLOCK),
                   F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), mm, F.lit(":"),
                            F.when(ss == "", F.lit("00")).otherwise(ss))).otherwise(F.lit(""))
    return F.struct(dated.cast("int").alias("k0"),
                    F.when(dated, ymd).otherwise(stripped).alias("k1"),
                    F.when(dated, clock).otherwise(F.lit("")).alias("k2"),
                    stripped.alias("k3"))


def date_ranges(typed: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """Number of DATE/TIME cells and the earliest and latest stripped values."""
    s = strip(F.col("value"))
    dates = typed.where(F.col("type") == rules.DATE).select(*keys, "n", date_order_key(s).alias("k"))
    return (dates.groupBy(*keys)
            .agg(F.sum("n").cast("long").alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi"))
            .select(*keys, "n", F.col("lo.k3").alias("min_value"), F.col("hi.k3").alias("max_value")))


def text_lengths(typed: DataFrame, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """TEXT cells and their mean stripped length over occurrences."""
    t = typed.where(F.col("type") == rules.TEXT)
    return (t.groupBy(*keys)
            .agg(F.sum("n").cast("long").alias("n"),
                 F.sum(F.col("n") * F.length(strip(F.col("value")))).alias("_len"))
            .select(*keys, "n", (F.col("_len") / F.col("n")).cast("double").alias("average_length")))


def extreme_texts(typed: DataFrame, k: int = 5, keys: Sequence[str] = COLUMN_KEY) -> DataFrame:
    """The ``k`` shortest and ``k`` longest distinct stripped TEXT values."""
    distinct = (typed.where(F.col("type") == rules.TEXT)
                .select(*keys, strip(F.col("value")).alias("v")).distinct()
                .withColumn("len", F.length("v")))
    out = None
    for name, order in (("shortest_values", F.asc("len")), ("longest_values", F.desc("len"))):
        w = Window.partitionBy(*keys).orderBy(order, F.asc("v"))
        ranked = distinct.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k)
        part = (ranked.groupBy(*keys)
                .agg(F.array_sort(F.collect_list(F.struct("_rk", "v"))).alias("_t"))
                .select(*keys, F.transform("_t", lambda t: t["v"]).alias(name)))
        out = part if out is None else out.join(part, list(keys))
    return out


def column_type_sets(typed: DataFrame, keys: Sequence[str] = COLUMN_KEY,
                     skip_blank: bool = False) -> DataFrame:
    """Value types present in each column, in report order.

    With ``skip_blank`` cells whose stripped value is '' are ignored, so a
    column of blanks and integers is not reported as mixed.
    """
    t = typed.where(F.col("type").isNotNull())
    if skip_blank:
        t = t.where(strip(F.col("value")) != "")
    present = t.select(*keys, "type").distinct()
    return (present.groupBy(*keys).agg(F.collect_set("type").alias("_s"))
            .select(*keys, rules.ordered_types(F.col("_s")).alias("types")))
