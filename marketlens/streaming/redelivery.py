"""The feed with redelivered copies removed, however far apart they arrive.

A source that delivers at least once repeats records after a failure, at times
long after the first copy.  What has been seen is kept as bitmaps: a stored row
covers 32,768 neighbouring positions with a bit each, and no longer needs its bits
once all of them are there.  So the state grows with the gaps in the feed and
hardly with its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import MESSAGE_SCHEMA
from marketlens.session import work_dir
from marketlens.sources.feed import feed_table_stream
from marketlens.streaming.sinks import VersionedTable, run_available

BUCKET_POSITIONS = 1 << 15


def _has_bit(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("long"), (place % 8).cast("int")) == 1


class FirstCopies:
    """``foreachBatch`` handler that stores each message once, in the batch of its first copy.

    ``position`` numbers the messages, nearly without gaps, among those that agree in
    ``within``; neither may be null.  The feed's ``seq`` does so by itself, and a topic's
    ``msg_offset`` within (topic, shard).  A retried batch is tested against what earlier
    batches stored and replaces its own output.
    """

    def __init__(self, folder: str, position: str = "seq", within: tuple[str, ...] = (), compact_every: int = 100):
        self.position, self.within = position, tuple(within)
        self.keys = (*self.within, "bucket")
        self.messages = VersionedTable(f"{folder}/messages")
        self.seen = VersionedTable(f"{folder}/seen", keys=self.keys, compact_every=compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket, place = F.bitmap_bucket_number(self.position), F.bitmap_bit_position(self.position)
        low, high = batch.agg(F.min(bucket), F.max(bucket)).first()
        kinds = [f"{c} {batch.schema[c].dataType.simpleString()}" for c in self.within]
        seen = self.seen.latest(spark, self.keys, ", ".join([*kinds, "bucket long", "bits binary"]), before=batch_id,
                                where=F.col("bucket").between(F.lit(low), F.lit(high))).withColumn("known", F.lit(True))
        fresh = (batch.dropDuplicates([*self.within, self.position]).withColumn("bucket", bucket)
                      .join(seen, list(self.keys), "left")
                      .where(F.col("known").isNull() | (F.col("bits").isNotNull() & ~_has_bit(F.col("bits"), place))))
        self.messages.write_batch(fresh.select(*batch.columns), batch_id)
        new = (self.messages.snapshot_before(spark, batch_id + 1).withColumn("bucket", bucket)
                   .groupBy(*self.keys).agg(F.bitmap_construct_agg(place).alias("bits")))
        old = seen.join(new.select(*self.keys), list(self.keys), "left_semi").select(*new.columns)
        bits = F.bitmap_or_agg("bits")
        self.seen.write_batch(new.unionByName(old).groupBy(*self.keys).agg(
            F.when(F.bitmap_count(bits) < BUCKET_POSITIONS, bits).alias("bits")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every message stored so far."""
        rows = self.messages.versions(spark)
        return spark.createDataFrame([], MESSAGE_SCHEMA) if rows is None else rows.drop("batch_id")


def first_copies_writer(stream: DataFrame, copies: FirstCopies, checkpoint: str):
    """The stream writer that passes each message on as soon as its first copy arrives."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(copies)


def dedup_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table streamed through the removal of copies; each seq once, read back from the store."""
    out = work_dir(spark, "dedup")
    copies = FirstCopies(out)
    run_available(first_copies_writer(feed_table_stream(spark, data_dir), copies, f"{out}/checkpoint"), spark)
    return copies.read(spark)


# DuckDB restatement, used to check the stream.
DEDUP_REDELIVERED_MESSAGES_SQL = """SELECT seq, topic, shard, msg_offset, key, value, ingest_ts FROM bar_messages
QUALIFY row_number() OVER (PARTITION BY seq) = 1"""
