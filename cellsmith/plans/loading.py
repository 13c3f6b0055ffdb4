"""Raw dataset files as tables with typed columns; cells that don't fit are set aside.

A column gets the first type that nearly all its non-empty cells fit, so a few bad cells don't turn a
column of numbers into text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellsmith.functions.text import strip
from cellsmith.operators.joins import sized_broadcast
from cellsmith.plans.corpus import Corpus
from cellsmith.sources.tables import stored

#: Column types in the order tried; a column that fits none is a string.
DATA_TYPES = ("bigint", "double", "timestamp")
MIN_SHARE = 0.95
#: Tables written at the same time, since most are too small to keep a cluster busy.
TABLES_AT_ONCE = 16


def _timestamp(text: Column) -> Column:
    """``MM/dd/yyyy``, alone or with `` hh:mm:ss AM|PM``, or ``yyyy-MM-dd``; null if not such a time."""
    part = lambda at, size: F.substring(text, at, size).cast("int")
    make = lambda *parts: F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)"))
    day, zero = (part(7, 4), part(1, 2), part(4, 2)), F.lit(0)
    hour = part(12, 2) % 12 + F.when(F.endswith(text, F.lit("PM")), 12).otherwise(0)
    return (F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), make(*day, zero, zero, zero))
            .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"),
                  make(*day, hour, part(15, 2), part(18, 2)))
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), make(part(1, 4), part(6, 2), part(9, 2), zero, zero, zero)))


def typed_value(value: Column, data_type: str) -> Column:
    """The stripped cell as ``data_type``; null if it is empty, ``No Data``, or doesn't fit."""
    text = strip(value)
    text = F.when(~text.isin("", "No Data"), text)
    if data_type == "bigint":
        return F.when(text.rlike(r"^-?[0-9]{1,18}\z"), text).cast("bigint")
    if data_type == "double":
        return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text).cast("double") + 0.0
    return _timestamp(text) if data_type == "timestamp" else text


def column_types(columns: DataFrame, counts: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Type of every header column, with its loaded, empty, rejected and distinct loaded cells.

    ``counts`` are value counts, so each distinct value is tried once. Distinct values are compared as
    the column's type: ``007`` and ``7`` are one bigint.
    """
    typed = counts.select("dataset", "position", "n", typed_value(F.col("value"), "string").alias("string"),
                          *[typed_value(F.col("value"), t).alias(t) for t in DATA_TYPES])
    total = lambda t: F.sum(F.when(F.col(t).isNotNull(), F.col("n")).otherwise(0))
    sums = typed.groupBy("dataset", "position").agg(F.sum("n").alias("n_cells"), total("string").alias("n_filled"),
                                                    *[total(t).alias(f"n_{t}") for t in DATA_TYPES])
    choice, loaded, shown = F.lit("string"), F.col("n_filled"), F.col("string")
    for t in reversed(DATA_TYPES):
        fits = (F.col("n_filled") > 0) & (F.col(f"n_{t}") >= min_share * F.col("n_filled"))
        choice, loaded = F.when(fits, F.lit(t)).otherwise(choice), F.when(fits, F.col(f"n_{t}")).otherwise(loaded)
        shown = F.when(F.col("data_type") == t, F.col(t).cast("string")).otherwise(shown)
    types = sums.withColumn("data_type", choice).withColumn("n_loaded", loaded)
    distinct = (typed.join(types.select("dataset", "position", "data_type"), ["dataset", "position"])
                .groupBy("dataset", "position").agg(F.count_distinct(shown).alias("n_distinct")))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (columns.join(types, ["dataset", "position"], "left").join(distinct, ["dataset", "position"], "left")
            .select("dataset", F.col("position").cast("int").alias("position"), "column_name",
                    F.coalesce("data_type", F.lit("string")).alias("data_type"), number(F.col("n_loaded")).alias("n_loaded"),
                    number(F.col("n_cells") - F.col("n_filled")).alias("n_empty"),
                    number(F.col("n_filled") - F.col("n_loaded")).alias("n_rejected"), number(F.col("n_distinct")).alias("n_distinct")))


def typed_datasets(spark: SparkSession, folder: str, min_share: float = MIN_SHARE) -> DataFrame:
    """The type that each column of each dataset is loaded with, and how many of its cells fit."""
    corpus = Corpus(spark, folder)
    return column_types(corpus.parsed.columns(), corpus.value_counts(), min_share)


def table_columns(header: list[str]) -> list[str]:
    """Distinct column names, in any case: blank ones are numbered, repeated ones get a number added."""
    names: list[str] = []
    used: set[str] = set()
    for position, name in enumerate(header, 1):
        name = base = name.strip() or f"column_{position}"
        copy = 1
        while name.lower() in used:
            copy += 1
            name = f"{base}_{copy}"
        used.add(name.lower())
        names.append(name)
    return names


def load_datasets(spark: SparkSession, folder: str, out: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Write each dataset as a typed table ``<out>/tables/<dataset>``, columns in header order.

    Cells that don't fit are null there, and go to ``<out>/rejected`` with dataset, record_no, position
    and value. Returns the column types, which are also written to ``<out>/columns``.
    """
    parsed = Corpus(spark, folder).parsed
    typed_datasets(spark, folder, min_share).write.mode("overwrite").parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")

    types = sized_broadcast(columns.where("data_type != 'string'").select("dataset", "position", "data_type"))
    fits = F.lit(False)
    for t in DATA_TYPES:
        fits = fits | ((F.col("data_type") == t) & typed_value(F.col("value"), t).isNotNull())
    (parsed.cells().join(types, ["dataset", "position"]).where(typed_value(F.col("value"), "string").isNotNull() & ~fits)
     .select("dataset", "record_no", "position", "value").write.mode("overwrite").parquet(f"{out}/rejected"))

    # every table has columns of its own, so each is written by itself from its part of the records
    records = stored(parsed.kept_records().select("dataset", "record_no", "fields").sortWithinPartitions("dataset"), "kept-records")
    listed = columns.groupBy("dataset").agg(F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("own"))

    def write(row: Row) -> None:
        names = table_columns([c.column_name for c in row.own])
        cells = [typed_value(F.element_at("fields", c.position), c.data_type).alias(name) for c, name in zip(row.own, names)]
        records.where(F.col("dataset") == row.dataset).select(*cells).write.mode("overwrite").parquet(f"{out}/tables/{row.dataset}")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(write, listed.toLocalIterator()))
    return columns
