"""Records that arrive too late to be counted, reported instead of dropped.

A record is late if it was sent well before a record that stands ahead of it in its
shard.  Each micro-batch counts its records per second, late ones apart, and keeps
the late ones unchanged in a table of their own, so counts and late records together
always make up the feed.

What a batch needs of those before it is one row per shard: the highest offset and
the newest time so far.  Offsets rise from batch to batch, so how the feed is cut
into batches changes nothing.  A record at or below the highest offset is a copy
delivered again, and is as late as its first copy was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import running_max_before
from marketlens.schemas import MESSAGE_SCHEMA
from marketlens.session import work_dir
from marketlens.sources.feed import feed_table_stream
from marketlens.streaming.sinks import VersionedTable, run_available

ALLOWANCE = "5 minutes"
REACHED_SCHEMA = "shard int, top_offset long, newest timestamp"
RATE_SCHEMA = "window_start timestamp, ticks long, late_ticks long"


class LateReport:
    """``foreachBatch`` handler that keeps the counts and the late records of a feed under ``folder``."""

    def __init__(self, folder: str, allowance: str = ALLOWANCE, every: str = "1 second"):
        self.reached, self.counts, self.late = (VersionedTable(f"{folder}/{name}") for name in ("reached", "counts", "late"))
        self.allowance, self.every = allowance, every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            reached = self.reached.snapshot_before(batch.sparkSession, batch_id)
            if reached is None:
                reached = batch.sparkSession.createDataFrame([], REACHED_SCHEMA)
            judged = self.judge(batch, reached, batch_id).persist()
            try:
                judged.where("late").select(*batch.columns).write.mode("overwrite").parquet(f"{self.late.path}/batch_id={batch_id}")
                self.counts.write_batch(judged.groupBy(F.window("ingest_ts", self.every).start.alias("window_start")).agg(
                    F.count_if(~F.col("late")).alias("ticks"), F.count_if("late").alias("late_ticks")), batch_id)
            finally:
                judged.unpersist()
            now = batch.groupBy("shard").agg(F.max("msg_offset").alias("top_offset"), F.max("ingest_ts").alias("newest"))
            self.reached.write_batch(reached.unionByName(now).groupBy("shard").agg(
                F.max("top_offset").alias("top_offset"), F.max("newest").alias("newest")), batch_id)
        finally:
            batch.unpersist()

    def judge(self, batch: DataFrame, reached: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch with ``late``."""
        placed = batch.join(reached, "shard", "left")
        again = F.coalesce(F.col("msg_offset") <= F.col("top_offset"), F.lit(False))
        ahead = running_max_before(placed.where(~again), "shard", "msg_offset", "ingest_ts", "ahead")
        overdue = F.col("ingest_ts") < F.greatest("ahead", "newest") - F.expr(f"INTERVAL {self.allowance}")
        judged = ahead.select(*batch.columns, F.coalesce(overdue, F.lit(False)).alias("late"))
        copies = placed.where(again).select(*batch.columns)
        if copies.isEmpty():
            return judged
        known = self.late.versions(batch.sparkSession)
        known = (known.where(F.col("batch_id") < batch_id) if known is not None else batch.limit(0)).select("shard", "msg_offset").distinct()
        marked = copies.join(known.withColumn("late", F.lit(True)), ["shard", "msg_offset"], "left")
        return judged.unionByName(marked.select(*batch.columns, F.coalesce("late", F.lit(False)).alias("late")))


def late_report_writer(stream: DataFrame, folder: str, checkpoint: str, allowance: str = ALLOWANCE):
    """The stream writer of the late report."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(LateReport(folder, allowance))


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Records per window of arrival time, late ones apart."""
    counts = LateReport(folder).counts.versions(spark)
    if counts is None:
        return spark.createDataFrame([], RATE_SCHEMA)
    return counts.groupBy("window_start").agg(F.sum("ticks").alias("ticks"), F.sum("late_ticks").alias("late_ticks"))


def read_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """The late records, as they came."""
    late = LateReport(folder).late.versions(spark)
    return spark.createDataFrame([], MESSAGE_SCHEMA) if late is None else late.drop("batch_id")


def tick_rate_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per second of arrival time, with those that came over five minutes late counted apart and kept."""
    out = work_dir(spark, "late-report")
    run_available(late_report_writer(feed_table_stream(spark, data_dir), out, f"{out}/checkpoint"), spark)
    return read_rates(spark, out)


# DuckDB restatement of the final counts, used to check the stream.
TICK_RATE_LATE_REPORT_SQL = """WITH placed AS (
  SELECT ingest_ts, max(ingest_ts) OVER (PARTITION BY shard ORDER BY msg_offset
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM bar_messages)
SELECT date_trunc('second', ingest_ts) AS window_start,
       count(*) FILTER (WHERE NOT coalesce(ingest_ts < ahead - INTERVAL 5 MINUTE, false)) AS ticks,
       count(*) FILTER (WHERE ingest_ts < ahead - INTERVAL 5 MINUTE) AS late_ticks
FROM placed GROUP BY 1"""
