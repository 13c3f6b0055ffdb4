"""Intermediate tables written once per session and shared by reports.

Several reports over the same delivered files need the same parse or the
same typed value counts.  They are written to the shared checkpoint folder
the first time and read back afterwards; the key covers the name, length and
modification time of every input file, so replaced files are read anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsmith.session import scratch_path

_WRITTEN: dict[tuple, str] = {}


def files_key(spark: SparkSession, *tables: DataFrame) -> tuple:
    """Session id, and a digest of the input files of each table.

    Reads no column data; only the digest of each table reaches the driver.
    """
    def digest(table: DataFrame) -> tuple:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        return tuple(table.select(file.alias("file")).distinct().agg(
            F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first())

    return spark.sparkContext.applicationId, *map(digest, tables)


def forget_written() -> None:
    """Make the next reports build their intermediate tables anew."""
    _WRITTEN.clear()


def reuse(spark: SparkSession, key: tuple, purpose: str,
          build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table written for ``key``, writing it with ``build`` first
    if this session has not written it (or its copy is gone)."""
    path = _WRITTEN.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except Exception:  # the scratch copy is gone; build it again
            _WRITTEN.pop(key, None)
    path = scratch_path(spark, purpose)
    build().write.mode("overwrite").parquet(path)
    _WRITTEN[key] = path
    return spark.read.parquet(path)
