"""Live views kept current from the feed stream.

* current bars: one row per (Ticker, Date), the highest ``seq`` winning, as
  an update-mode aggregate refreshed every few seconds;
* a running daily sector rollup over those current bars, kept by adding each
  changed bar's contribution (the old bar retracted, the new one added);
* the merged price series, history under live bars, as a stored table.

No watermark is put on the trading ``Date``: the feed replays old bars at any
time, so state is keyed by ticker-day and kept in RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.series import SERIES_COLUMNS, history_slice, keep_winner, live_slice
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import DECODED_MESSAGES_CTE, TYPED_BARS_CTE, merged_series_sql
from marketlens.session import work_dir
from marketlens.sources.feed import dated_ticks, feed_stream, feed_table_stream
from marketlens.streaming.sinks import VersionedTable, run_available, use_rocksdb_state

BAR_FIELDS = ["Open", "High", "Low", "Close", "Volume", "seq", "ingest_ts"]
CURRENT_SCHEMA = ("Ticker string, Date date, Open double, High double, Low double, Close double, "
                  "Volume bigint, seq bigint, ingest_ts timestamp")
ROLLUP_SCHEMA = "Date_Only date, Sector string, Avg_Close_Price double, Total_Volume bigint"


def current_bars_stream(stream: DataFrame, extra=()) -> DataFrame:
    """Update-mode aggregate: the highest-seq record per (Ticker, Date), whole row."""
    ticks = dated_ticks(stream, extra_fields=extra)
    fields = ["seq"] + [c for c in BAR_FIELDS if c != "seq"] + list(extra)
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("w")
    return (ticks.groupBy("Ticker", "Date").agg(best)
                 .select("Ticker", "Date", *[F.col("w")[c].alias(c) for c in fields]))


def start_live_latest_bars(stream: DataFrame, table: VersionedTable, checkpoint: str,
                           refresh: str | None = "3 seconds"):
    """Keep the current bars stored, refreshed every ``refresh``."""
    use_rocksdb_state(stream.sparkSession)
    writer = (current_bars_stream(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(table.writer()))
    if refresh:
        writer = writer.trigger(processingTime=refresh)
    return writer.start()


def current_bars_table(folder: str, compact_every: int = 100) -> VersionedTable:
    """The stored current bars, compacted every ``compact_every`` micro-batches."""
    return VersionedTable(folder, keys=("Ticker", "Date"), compact_every=compact_every)


def live_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table run through the current-bars stream; the stored result read back."""
    out = work_dir(spark, "live-bars")
    table = current_bars_table(f"{out}/bars")
    writer = (current_bars_stream(feed_table_stream(spark, data_dir))
              .writeStream.outputMode("update")
              .option("checkpointLocation", f"{out}/checkpoint")
              .foreachBatch(table.writer()))
    run_available(writer, spark)
    return table.latest(spark, ("Ticker", "Date"), CURRENT_SCHEMA)


SERIES_SCHEMA = ("Ticker string, Date date, Open double, High double, Low double, Close double, Volume bigint, "
                 "is_live boolean, seq bigint")


def price_series_writer(stream: DataFrame, bars: DataFrame, folder: str, checkpoint: str, compact_every: int = 100):
    """The stored price series' stream writer: history from ``bars`` first, then each changed live bar over it."""
    table = VersionedTable(f"{folder}/series", keys=("Ticker", "Date"), compact_every=compact_every)
    table.seed(keep_winner(history_slice(bars)).select(*SERIES_COLUMNS))
    return (live_slice(current_bars_stream(stream)).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(table.writer()))


def start_live_price_series(stream: DataFrame, bars: DataFrame, folder: str, checkpoint: str,
                            refresh: str = "3 seconds"):
    """Keep the merged price series current; read it with ``read_live_price_series``."""
    use_rocksdb_state(stream.sparkSession)
    return price_series_writer(stream, bars, folder, checkpoint).trigger(processingTime=refresh).start()


def read_live_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price series as of the last refresh."""
    return VersionedTable(f"{folder}/series").latest(spark, ("Ticker", "Date"), SERIES_SCHEMA)


def live_price_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price series that the feed keeps current, so that charts need not merge the tick store on every read."""
    out = work_dir(spark, "live-series")
    stream = feed_table_stream(spark, data_dir)
    run_available(price_series_writer(stream, inputs.bars(spark, data_dir), out, f"{out}/checkpoint"), spark)
    return read_live_price_series(spark, out)


SNAPSHOT_SCHEMA = ("Date_Only date, Sector string, price_sum decimal(38,18), price_n long, "
                   "volume_sum long, volume_n long, bars long")


class SectorRollupUpdater:
    """``foreachBatch`` handler for the running sector rollup.

    The stream's update-mode aggregate hands over the new current bar of every
    ticker-day that changed.  The handler looks up those keys' previous bars in
    the stored current-bars table (its base is partitioned by Date, so the
    lookup reads only the touched dates), turns them into signed contributions
    (the old bar retracted, the new one added), adds them to the previous
    rollup snapshot and stores this batch's snapshot, then stores the new bars.

    Sums are exact decimals and counts, so retractions leave no drift.  The
    snapshot has one row per (date, sector), bounded by the calendar and the
    sector list.  A retried batch reads the same predecessors and rewrites the
    same output.
    """

    def __init__(self, bars: VersionedTable, snapshots: VersionedTable):
        self.bars = bars
        self.snapshots = snapshots

    def previous_snapshot(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rollup snapshot written by the last batch before ``batch_id``."""
        rows = self.snapshots.snapshot_before(spark, batch_id)
        return spark.createDataFrame([], SNAPSHOT_SCHEMA) if rows is None else rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            signed = (self.previous_bars(batch, batch_id).select("Date", "Sector", "Close", "Volume", F.lit(-1).cast("long").alias("sign"))
                         .unionByName(batch.select("Date", "Sector", "Close", "Volume",
                                                   F.lit(1).cast("long").alias("sign"))))
            self.snapshots.write_batch(self.add(spark, signed, batch_id), batch_id)
            self.bars.write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def previous_bars(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The stored bars that a batch replaces, looked up among its own dates only."""
        dates = [r[0] for r in batch.select("Date").distinct().collect()]  # bounded by the calendar
        stored = self.bars.latest(batch.sparkSession, ("Ticker", "Date"), CURRENT_SCHEMA + ", Sector string", before=batch_id,
                                  where=F.col("Date").isin(dates))
        return stored.join(batch.select("Ticker", "Date"), ["Ticker", "Date"], "left_semi")

    def add(self, spark: SparkSession, signed: DataFrame, batch_id: int) -> DataFrame:
        """The previous snapshot plus a batch's signed contributions."""
        sign = F.col("sign")
        price = F.col("Close").cast("decimal(38,18)")
        change = signed.groupBy(F.col("Date").alias("Date_Only"), "Sector").agg(
            F.sum(F.when(F.col("Close").isNotNull(), price * sign)).alias("price_sum"),
            F.sum(F.when(F.col("Close").isNotNull(), sign)).alias("price_n"),
            F.sum(F.when(F.col("Volume").isNotNull(), F.col("Volume") * sign)).alias("volume_sum"),
            F.sum(F.when(F.col("Volume").isNotNull(), sign)).alias("volume_n"),
            F.sum(sign).alias("bars"))
        return (self.previous_snapshot(spark, batch_id).unionByName(change)
                .groupBy("Date_Only", "Sector").agg(
                    F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(38,18)").alias("price_sum"),
                    F.coalesce(F.sum("price_n"), F.lit(0)).cast("long").alias("price_n"),
                    F.coalesce(F.sum("volume_sum"), F.lit(0)).cast("long").alias("volume_sum"),
                    F.coalesce(F.sum("volume_n"), F.lit(0)).cast("long").alias("volume_n"),
                    F.sum("bars").cast("long").alias("bars"))
                .where(F.col("bars") > 0))


def latest_snapshot(table: VersionedTable, spark: SparkSession) -> DataFrame:
    """The rollup as of the last stored snapshot."""
    rows = table.versions(spark)
    if rows is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    last = rows.select(F.max("batch_id")).scalar()
    snap = rows.where(F.col("batch_id") == last)
    return snap.select(
        "Date_Only", "Sector",
        F.when(F.col("price_n") > 0, F.col("price_sum").cast("double") / F.col("price_n")).alias("Avg_Close_Price"),
        F.when(F.col("volume_n") > 0, F.col("volume_sum")).cast("long").alias("Total_Volume"))


def sector_rollup_writer(stream: DataFrame, folder: str, checkpoint: str, compact_every: int = 100):
    """The running sector rollup's stream writer (message Sector, an empty one null)."""
    current = current_bars_stream(stream, extra=("Sector",)).withColumn(
        "Sector", F.when(F.col("Sector") != "", F.col("Sector")))
    bars = VersionedTable(f"{folder}/bars", keys=("Ticker", "Date"), compact_every=compact_every,
                          base_partition="Date")
    updater = SectorRollupUpdater(bars, VersionedTable(f"{folder}/rollup"))
    return (current.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(updater))


def start_live_sector_daily(stream: DataFrame, folder: str, checkpoint: str, refresh: str = "3 seconds"):
    """Keep the running sector rollup current; read it with ``read_live_sector_daily``."""
    use_rocksdb_state(stream.sparkSession)
    return sector_rollup_writer(stream, folder, checkpoint).trigger(processingTime=refresh).start()


def read_live_sector_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The running rollup as of its last snapshot."""
    return latest_snapshot(VersionedTable(f"{folder}/rollup"), spark)


def live_sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running daily sector rollup over the feed's current bars (an empty Sector is null)."""
    out = work_dir(spark, "live-sectors")
    stream = feed_table_stream(spark, data_dir)
    run_available(sector_rollup_writer(stream, out, f"{out}/checkpoint"), spark)
    return read_live_sector_daily(spark, out)


# DuckDB restatements of the final results, used to check the streams.
LIVE_LATEST_BARS_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT Ticker, Date, Open, High, Low, Close, Volume, seq, ingest_ts FROM current_live"""

LIVE_PRICE_SERIES_SQL = f"""WITH {TYPED_BARS_CTE},
{DECODED_MESSAGES_CTE},
{merged_series_sql('current_live')}
SELECT Ticker, Date, Open, High, Low, Close, Volume, is_live, seq FROM series"""

LIVE_SECTOR_DAILY_SQL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT Date AS Date_Only, CASE WHEN Sector = '' THEN NULL ELSE Sector END AS Sector,
       avg(Close) AS Avg_Close_Price, CAST(sum(Volume) AS BIGINT) AS Total_Volume
FROM current_live GROUP BY ALL"""


def main(argv=None) -> None:
    """Command-line entry point: keep the current bars (and optionally the
    running sector rollup) stored from a feed, refreshed every few seconds."""
    import argparse

    from marketlens.session import build_session
    from marketlens.sources.feed import kafka_feed_stream

    p = argparse.ArgumentParser(description="Keep live current bars from the feed.")
    p.add_argument("--source", help="folder of feed Parquet files")
    p.add_argument("--glob", help="file name pattern inside the source folder")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="bar_feed")
    p.add_argument("--out", required=True, help="folder of the stored views")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--refresh", default="3 seconds")
    p.add_argument("--with-sector-rollup", action="store_true")
    a = p.parse_args(argv)
    spark = build_session("live-views")

    def stream():
        if a.kafka_servers:
            return kafka_feed_stream(spark, a.kafka_servers, a.topic)
        return feed_stream(spark, a.source, glob=a.glob)

    queries = [start_live_latest_bars(stream(), current_bars_table(f"{a.out}/bars"),
                                      f"{a.checkpoint}/bars", a.refresh)]
    if a.with_sector_rollup:
        queries.append(start_live_sector_daily(stream(), f"{a.out}/sectors", f"{a.checkpoint}/sectors", a.refresh))
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
