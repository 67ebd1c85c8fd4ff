"""Continuous, restartable ingest of feed messages into the JSON tick store.

Each record becomes one tick row (redelivered copies included; nothing is
validated or dropped) with its ``seq`` and ``ingest_ts``, appended as
JSON-lines files.  The file sink's commit log and the checkpoint of processed
offsets make a restart resume exactly where the last committed micro-batch
ended: nothing is lost and nothing is written twice.

    python -m marketlens.streaming.ingest --source DIR [--glob PATTERN] \
        --store DIR --checkpoint DIR
    python -m marketlens.streaming.ingest --kafka-servers HOST:PORT --topic T \
        --store DIR --checkpoint DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import STORED_TICK_SCHEMA
from marketlens.plans.duckdb_sql import DECODED_MESSAGES_CTE
from marketlens.session import build_session, use_utc, work_dir
from marketlens.sources.feed import decode_ticks, feed_stream, feed_table_stream, kafka_feed_stream, land_feed_files
from marketlens.sources.tables import path_exists, read_table
from marketlens.sources.tick_store import has_commit_log, note_earlier_files, read_committed
from marketlens.streaming.sinks import run_available

# Timestamps keep their microseconds in the JSON store.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TICK_COLUMNS = [f.name for f in STORED_TICK_SCHEMA.fields]


def tick_writer(stream: DataFrame, store: str, checkpoint: str):
    """The append-only JSON sink of decoded ticks.

    The store may already hold tick files, which its readers keep.  But a store that one
    checkpoint has written to takes no other: Spark would skip the new stream's first
    batches, as their numbers are in the commit log.
    """
    spark = stream.sparkSession
    if has_commit_log(spark, store) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"the store {store} belongs to another checkpoint than {checkpoint}: records would be lost")
    note_earlier_files(spark, store)
    ticks = decode_ticks(stream)
    return (ticks.writeStream.format("json")
                 .outputMode("append")
                 .option("timestampFormat", TIMESTAMP_FORMAT)
                 .option("checkpointLocation", checkpoint)
                 .option("path", store))


def start_ingest(stream: DataFrame, store: str, checkpoint: str, trigger: str | None = None):
    """Start the ingest; returns the running query."""
    writer = tick_writer(stream, store, checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store folder read through its commit log (never a file glob)."""
    use_utc(spark)
    ticks = read_committed(spark, store, spark.read.schema(STORED_TICK_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json)
    return spark.createDataFrame([], STORED_TICK_SCHEMA) if ticks is None else ticks


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed table as a stream and read the store back."""
    out = work_dir(spark, "ingest")
    stream = feed_table_stream(spark, data_dir)
    run_available(tick_writer(stream, f"{out}/store", f"{out}/checkpoint"), spark)
    return read_store(spark, f"{out}/store")


def restart_check(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Stop the ingest part way and restart it from the same checkpoint.

    The feed is replayed into a landing folder in two arrivals split at the
    median ``seq``.  The first run commits micro-batches over the first
    arrival and stops; the second run, on the same checkpoint and store,
    picks up only the new files; a third run finds nothing new and adds no
    rows.  The result is the store read back as a folder.
    """
    landing, store, ckpt = f"{out}/landing", f"{out}/store", f"{out}/checkpoint"
    split = messages.select(F.percentile_approx("seq", 0.5)).first()[0]
    first = messages.where(F.col("seq") <= F.lit(split))
    rest = messages.where(~(F.col("seq") <= F.lit(split)) | F.col("seq").isNull())
    land_feed_files(first, landing, 2)
    run_available(tick_writer(feed_stream(spark, landing, max_files_per_trigger=1), store, ckpt), spark)
    land_feed_files(rest, landing, 2)
    for _ in range(2):
        run_available(tick_writer(feed_stream(spark, landing, max_files_per_trigger=1), store, ckpt), spark)
    return read_store(spark, store)


def ingest_ticks_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest stopped part way and restarted on its checkpoint; the store read back."""
    return restart_check(spark, read_table(spark, data_dir, "bar_messages"), work_dir(spark, "ingest-restart"))


def main(argv=None) -> None:
    """Command-line entry point: run the ingest until stopped."""
    p = argparse.ArgumentParser(description="Ingest feed messages into the JSON tick store.")
    p.add_argument("--source", help="folder of feed Parquet files")
    p.add_argument("--glob", help="file name pattern inside the source folder")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="bar_feed")
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", help="processing-time trigger, e.g. '3 seconds'")
    a = p.parse_args(argv)
    spark = build_session("ingest-ticks")
    if a.kafka_servers:
        stream = kafka_feed_stream(spark, a.kafka_servers, a.topic)
    else:
        stream = feed_stream(spark, a.source, glob=a.glob)
    query = start_ingest(stream, a.store, a.checkpoint, a.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()


# DuckDB restatement of the store's rows, used to check the jobs.
INGEST_TICKS_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT Date_text AS Date, Ticker, Open, High, Low, Close, Volume, seq, ingest_ts FROM decoded"""

INGEST_TICKS_RESTART_SQL = INGEST_TICKS_SQL
