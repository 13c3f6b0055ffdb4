"""Stream sources, a keyed current-state store and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellsmith.operators.requests import latest_copies


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    New files named ``<name>*.parquet`` (or a ``<name>.parquet`` folder of
    part files) are picked up as they land; the schema is taken from the
    files already present.
    """
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    if files.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(files).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.

    Progress is kept in ``checkpoint``; running again with the same folder
    resumes after the last committed batch.
    """
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class KeyedStore:
    """Current state keyed by ``key``, the newest ``order`` value winning.

    Each micro-batch is reduced to its newest copy per key and written to its
    own ``batch=<id>`` folder, replacing that folder if the batch is replayed
    after a failure.  Reading takes the newest copy per key over the latest
    snapshot and the batch folders written after it, so late or repeated
    copies never replace a newer one and the result does not depend on the
    order in which batches arrived.  Every ``compact_every`` batches the
    state is folded into a new snapshot, which bounds what a read scans; the
    folders it supersedes are skipped by partition pruning (reclaiming their
    storage is left to the storage's retention policy).
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "unique_key",
                 order: str = "received_at", compact_every: int = 50):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order
        self.compact_every = compact_every

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_copies(batch, self.key, self.order)
        newest.write.mode("overwrite").parquet(f"{self.path}/deltas/batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _snapshot_version(self, before: int | None = None) -> int | None:
        try:
            snaps = self.spark.read.parquet(f"{self.path}/snapshots")
        except AnalysisException:
            return None
        if before is not None:
            snaps = snaps.where(F.col("version") < before)
        versions = snaps.select("version").distinct().collect()
        return max((r["version"] for r in versions), default=None)

    def _state(self, through: int | None = None) -> DataFrame | None:
        """Newest copies over the latest snapshot older than ``through`` (any
        when None) and the batch folders after it, up to ``through``."""
        version = self._snapshot_version(before=through)
        parts = []
        if version is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/snapshots")
                         .where(F.col("version") == version).drop("version"))
        try:
            deltas = self.spark.read.parquet(f"{self.path}/deltas")
            if version is not None:
                deltas = deltas.where(F.col("batch") > version)
            if through is not None:
                deltas = deltas.where(F.col("batch") <= through)
            parts.append(deltas.drop("batch"))
        except AnalysisException:
            pass
        if not parts:
            return None
        both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_copies(both, self.key, self.order)

    def compact(self, through_batch: int) -> None:
        """Write the state up to ``through_batch`` as a snapshot.  It is built
        from older snapshots and batch folders only, so a replay rewrites the
        same snapshot without reading it."""
        state = self._state(through=through_batch)
        if state is None:
            return
        (state.withColumn("version", F.lit(through_batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version")
         .parquet(f"{self.path}/snapshots"))

    def state_through(self, batch_id: int) -> DataFrame | None:
        """Newest copy per key over batches up to ``batch_id`` (None if none)."""
        if batch_id < 0:
            return None
        return self._state(through=batch_id)

    def current(self, schema_like: DataFrame | None = None) -> DataFrame:
        state = self._state()
        if state is None:
            if schema_like is None:
                raise ValueError("the store is empty")
            return schema_like.limit(0)
        return state
