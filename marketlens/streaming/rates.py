"""Feed-rate aggregates over arrival time (``ingest_ts``), never the trading date.

Windows are aligned to whole UTC units.  A watermark on ``ingest_ts`` with a
lateness allowance lets records that arrive up to ten minutes behind later
ones still count in their own window, while bounding the window state.  The
aggregates run in update mode into a versioned sink; rankings, which a stream
cannot compute, run on the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.payload import decode_fields, payload_text
from marketlens.plans.duckdb_sql import json_object_sql, json_text_sql
from marketlens.session import work_dir
from marketlens.sources.feed import feed_stream, feed_table_stream
from marketlens.streaming.lateness import late_report_writer
from marketlens.streaming.sinks import VersionedTable, run_available, use_rocksdb_state

LATENESS = "15 minutes"


def _ticker(stream: DataFrame) -> DataFrame:
    d = decode_fields(payload_text(F.col("value")), "Ticker string")
    return stream.select("ingest_ts", d["Ticker"].alias("Ticker"))


def tick_rate_stream(stream: DataFrame, every: str = "1 second", lateness: str = LATENESS) -> DataFrame:
    """Records per window of arrival time; every record counts."""
    return (stream.withWatermark("ingest_ts", lateness)
                  .groupBy(F.window("ingest_ts", every).alias("w"))
                  .agg(F.count(F.lit(1)).alias("ticks"))
                  .select(F.col("w.start").alias("window_start"), "ticks"))


def ticker_counts_stream(stream: DataFrame, every: str, lateness: str = LATENESS) -> DataFrame:
    """Records per (window, Ticker) for records that decode to a Ticker."""
    return (_ticker(stream).where(F.col("Ticker").isNotNull())
            .withWatermark("ingest_ts", lateness)
            .groupBy(F.window("ingest_ts", every).alias("w"), "Ticker")
            .agg(F.count(F.lit(1)).alias("ticks"))
            .select(F.col("w.start").alias("window_start"), "Ticker", "ticks"))


def distinct_tickers_stream(stream: DataFrame, every: str = "1 minute", rsd: float = 0.01,
                            lateness: str = LATENESS) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers per window (0 when none decode)."""
    return (_ticker(stream).withWatermark("ingest_ts", lateness)
            .groupBy(F.window("ingest_ts", every).alias("w"))
            .agg(F.approx_count_distinct("Ticker", rsd).alias("est"))
            .select(F.col("w.start").alias("window_start"), F.col("est").cast("double").alias("tickers_est")))


def _run_versioned(spark: SparkSession, agg: DataFrame, name: str, keys) -> VersionedTable:
    out = work_dir(spark, name)
    table = VersionedTable(f"{out}/table", keys=keys, compact_every=100)
    run_available(agg.writeStream.outputMode("update")
                  .option("checkpointLocation", f"{out}/checkpoint")
                  .foreachBatch(table.writer()), spark)
    return table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_table_stream(spark, data_dir)


def tick_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per second of arrival time, every record counted."""
    table = _run_versioned(spark, tick_rate_stream(_feed(spark, data_dir)), "tick-rate", ("window_start",))
    return table.latest(spark, ("window_start",), "window_start timestamp, ticks bigint")


def top_per_window(counts: DataFrame, k: int) -> DataFrame:
    """The k tickers with most records per window, ties by Ticker (byte order)."""
    w = Window.partitionBy("window_start").orderBy(F.desc("ticks"), F.asc("Ticker"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_start", "rank", "Ticker", "ticks")


def most_active_tickers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per minute of arrival time, the ``k`` tickers with the most records."""
    table = _run_versioned(spark, ticker_counts_stream(_feed(spark, data_dir), "1 minute"), "most-active",
                           ("window_start", "Ticker"))
    counts = table.latest(spark, ("window_start", "Ticker"), "window_start timestamp, Ticker string, ticks bigint")
    return top_per_window(counts, k)


def approx_distinct_tickers_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers per minute of arrival time."""
    table = _run_versioned(spark, distinct_tickers_stream(_feed(spark, data_dir)), "distinct-tickers",
                           ("window_start",))
    return table.latest(spark, ("window_start",), "window_start timestamp, tickers_est double")


def heavy_tickers(counts: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Tickers carrying at least ``min_share`` of their window's ticker-bearing records."""
    totals = counts.groupBy("window_start").agg(F.sum("ticks").alias("total"))
    shares = counts.join(totals, "window_start").withColumn("share_est", F.col("ticks") / F.col("total"))
    return shares.where(F.col("share_est") >= F.lit(min_share)).select("window_start", "Ticker", "share_est")


def approx_heavy_tickers(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Per hour, the heavy tickers and their share.

    The per-(hour, ticker) counts are exact; their state is bounded by the
    tickers active in an open hour, so no sketch is needed for the shares.
    """
    table = _run_versioned(spark, ticker_counts_stream(_feed(spark, data_dir), "1 hour"), "heavy-tickers",
                           ("window_start", "Ticker"))
    counts = table.latest(spark, ("window_start", "Ticker"), "window_start timestamp, Ticker string, ticks bigint")
    return heavy_tickers(counts, min_share)


# DuckDB restatements of the final results, used to check the streams.
TICK_RATE_SQL = """SELECT date_trunc('second', ingest_ts) AS window_start, CAST(count(*) AS BIGINT) AS ticks
FROM bar_messages GROUP BY 1"""

_TICKERS_CTE = f"""tickers AS (
  SELECT ingest_ts, {json_text_sql(json_object_sql('decode(value)'), 'Ticker')} AS Ticker FROM bar_messages)"""

MOST_ACTIVE_TICKERS_SQL = f"""WITH {_TICKERS_CTE},
counts AS (SELECT date_trunc('minute', ingest_ts) AS window_start, Ticker, count(*) AS ticks
           FROM tickers WHERE Ticker IS NOT NULL GROUP BY ALL)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY ticks DESC, Ticker) AS INTEGER) AS rank,
       Ticker, CAST(ticks AS BIGINT) AS ticks
FROM counts QUALIFY rank <= 5"""

EXACT_DISTINCT_TICKERS_PER_MINUTE_SQL = f"""WITH {_TICKERS_CTE}
SELECT date_trunc('minute', ingest_ts) AS window_start, CAST(count(DISTINCT Ticker) AS DOUBLE) AS tickers_est
FROM tickers GROUP BY 1"""

EXACT_TICKER_SHARES_PER_HOUR_SQL = f"""WITH {_TICKERS_CTE},
counts AS (SELECT date_trunc('hour', ingest_ts) AS window_start, Ticker, count(*) AS n
           FROM tickers WHERE Ticker IS NOT NULL GROUP BY ALL)
SELECT window_start, Ticker, n / sum(n) OVER (PARTITION BY window_start) AS share FROM counts"""


def _minute_counts(stream: DataFrame) -> DataFrame:
    return ticker_counts_stream(stream, "1 minute")


def _hour_counts(stream: DataFrame) -> DataFrame:
    return ticker_counts_stream(stream, "1 hour")


# Each stored view: how it is built from the feed stream, and its key.
RATE_VIEWS = {
    "tick_rate": (tick_rate_stream, ("window_start",)),
    "ticker_minutes": (_minute_counts, ("window_start", "Ticker")),
    "ticker_hours": (_hour_counts, ("window_start", "Ticker")),
    "distinct_tickers": (distinct_tickers_stream, ("window_start",)),
}


def start_rate_views(stream_factory, folder: str, checkpoint: str, refresh: str = "3 seconds") -> list:
    """Start the feed-rate views as streams refreshed every ``refresh``.

    ``stream_factory()`` returns a fresh feed stream for each view.  Each view
    is stored under ``folder/<name>``; read the rankings with
    ``top_per_window`` and ``heavy_tickers`` over ``VersionedTable.latest``.

    The views leave out records that are later than their allowance.  The late report
    under ``folder/late_report`` counts and keeps those, so that none is lost silently.
    """
    queries = []
    for name, (build, keys) in RATE_VIEWS.items():
        table = VersionedTable(f"{folder}/{name}", keys=keys, compact_every=100)
        queries.append(build(stream_factory()).writeStream.outputMode("update")
                       .option("checkpointLocation", f"{checkpoint}/{name}")
                       .foreachBatch(table.writer())
                       .trigger(processingTime=refresh).start())
    report = late_report_writer(stream_factory(), f"{folder}/late_report", f"{checkpoint}/late_report", LATENESS)
    return [*queries, report.trigger(processingTime=refresh).start()]


def main(argv=None) -> None:
    """Command-line entry point: keep the feed-rate views current until stopped."""
    import argparse

    from marketlens.session import build_session
    from marketlens.sources.feed import kafka_feed_stream

    p = argparse.ArgumentParser(description="Keep feed-rate views (tick rate, active tickers) current.")
    p.add_argument("--source", help="folder of feed Parquet files")
    p.add_argument("--glob", help="file name pattern inside the source folder")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="bar_feed")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--refresh", default="3 seconds")
    a = p.parse_args(argv)
    spark = build_session("feed-rates")
    use_rocksdb_state(spark)

    def stream():
        if a.kafka_servers:
            return kafka_feed_stream(spark, a.kafka_servers, a.topic)
        return feed_stream(spark, a.source, glob=a.glob)

    start_rate_views(stream, a.out, a.checkpoint, a.refresh)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
