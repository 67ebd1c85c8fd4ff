"""An idempotent sink for streaming aggregates in update mode.

``foreachBatch`` writes each micro-batch's changed rows to its own folder
``batch_id=N`` with ``overwrite``, so a retried batch replaces its own output
and never doubles rows.  Readers take, per key, the row of the highest batch
id, which is the current value of an update-mode aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    State of a keyed aggregate grows with the number of keys, not with
    replays; RocksDB keeps it off the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


class VersionedTable:
    """A folder of per-batch versions of keyed rows, with optional compaction.

    Each micro-batch's changed rows go to ``<path>/batch_id=N``.  With
    ``keys`` and ``compact_every`` set, every ``compact_every`` batches the
    current row per key is folded into a base table ``<path>_base/upto=N``;
    readers then merge only the newest base with the versions written after
    it, so the read cost stays bounded however long the stream runs.  Older
    versions and bases are left in place for the operator to prune.
    """

    def __init__(self, path: str, keys=None, compact_every: int | None = None,
                 base_partition: str | None = None):
        self.path = path.rstrip("/")
        self.base_path = f"{self.path}_base"
        self.keys = tuple(keys) if keys else None
        self.compact_every = compact_every
        self.base_partition = base_partition

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch (overwriting a retried one) and compact when due."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.keys and self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def seed(self, rows: DataFrame) -> None:
        """Store ``rows`` as the base that every batch goes on top of; seeding again is harmless."""
        rows.write.mode("overwrite").parquet(f"{self.base_path}/upto=-1")

    def writer(self):
        """A ``foreachBatch`` function that stores each micro-batch."""
        return self.write_batch

    @staticmethod
    def _read(spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def versions(self, spark: SparkSession) -> DataFrame | None:
        """Every stored per-batch version, with its ``batch_id``."""
        return self._read(spark, self.path)

    def _batches(self, spark: SparkSession, first: int, last: int) -> DataFrame | None:
        """The versions of the batches ``first`` to ``last``, listing no other folders.

        Batches are numbered without gaps; should one be missing, all are listed.
        """
        if first > last:
            return None
        try:
            return spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch_id={n}" for n in range(first, last + 1)])
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        rows = self.versions(spark)
        return None if rows is None else rows.where(F.col("batch_id").between(first, last))

    def snapshot_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the batch before ``batch_id`` stored, for tables that every batch writes whole."""
        rows = self._batches(spark, batch_id - 1, batch_id - 1) if batch_id else None
        return None if rows is None else rows.drop("batch_id")

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Newest base (as versions stamped with its batch) plus the versions after it."""
        bases, newest = self._read(spark, self.base_path), None
        if bases is not None:
            if upto is not None:
                bases = bases.where(F.col("upto") <= upto)
            newest = bases.select(F.max("upto")).first()[0]
        since = -1 if newest is None else newest
        if upto is not None:
            rows = self._batches(spark, since + 1, upto)
        else:
            rows = self.versions(spark)
            rows = None if rows is None else rows.where(F.col("batch_id") > since)
        if newest is None:
            return rows
        base = bases.where(F.col("upto") == newest).withColumnRenamed("upto", "batch_id")
        return base if rows is None else base.unionByName(rows)

    def _latest_rows(self, rows: DataFrame, keys) -> DataFrame:
        fields = [c for c in rows.columns if c not in keys and c != "batch_id"]
        best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in fields])).alias("w")
        return rows.groupBy(*keys).agg(best).select(*keys, F.col("w")["batch_id"].alias("batch_id"),
                                                     *[F.col("w")[c].alias(c) for c in fields])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold everything up to batch ``upto`` into a new base (idempotent for a retried batch)."""
        rows = self._current(spark, upto)
        if rows is None:
            return
        latest = self._latest_rows(rows, self.keys).drop("batch_id")
        writer = latest.write.mode("overwrite")
        if self.base_partition:
            writer = writer.partitionBy(self.base_partition)
        writer.parquet(f"{self.base_path}/upto={upto}")

    def latest(self, spark: SparkSession, keys, schema: str, before: int | None = None, where: Column | None = None) -> DataFrame:
        """The current row per key (the highest batch id), typed by ``schema``;
        with ``before``, as it stood before that batch was written.  ``where`` tests
        keys only, so that it can reach the files."""
        rows = self._current(spark, None if before is None else before - 1)
        if rows is None:
            return spark.createDataFrame([], schema)
        if where is not None:
            rows = rows.where(where)
        names = [f.split()[0] for f in schema.split(",")]
        return self._latest_rows(rows, keys).select(*names)


def run_available(writer, spark: SparkSession | None = None) -> None:
    """Start a stream that processes all input available now, then wait for it.

    With ``spark`` given (a one-shot run on a fresh checkpoint), the stream is
    started with its state in RocksDB (unless a provider is configured) and
    with no more state partitions than the cluster's default parallelism.  The
    stream's clone of the session takes these settings at start; the caller's
    values are restored right after.
    """
    saved = {}
    if spark is not None:
        parts = "spark.sql.shuffle.partitions"
        provider = "spark.sql.streaming.stateStore.providerClass"
        saved = {parts: spark.conf.get(parts), provider: spark.conf.get(provider, None)}
        spark.conf.set(parts, str(max(1, min(int(saved[parts]), spark.sparkContext.defaultParallelism))))
        use_rocksdb_state(spark)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
