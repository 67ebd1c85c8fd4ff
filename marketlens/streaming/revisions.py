"""Every price version that the feed gave for a bar, and when it held.

The feed sends bars again, at times with other prices.  Charts show the newest;
the stored versions let a past chart be drawn as it looked then.  Records may
arrive in any order, so the prices behind the versions are kept too, and a
micro-batch works out the versions of the bars it touches anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.duckdb_sql import DECODED_MESSAGES_CTE
from marketlens.session import work_dir
from marketlens.sources.feed import dated_ticks, feed_table_stream
from marketlens.streaming.sinks import VersionedTable, run_available, use_rocksdb_state

PRICES = ("Open", "High", "Low", "Close")
RECORD_SCHEMA = "Ticker string, Date date, seq long, ingest_ts timestamp, Open double, High double, Low double, Close double"
VERSION_SCHEMA = ("Ticker string, Date date, version long, Open double, High double, Low double, Close double, "
                  "from_seq long, to_seq long, from_ts timestamp")
SCAN_BLOCK = 1 << 20


def _changes(records: DataFrame, *keys) -> DataFrame:
    """The records whose prices differ from those of the record before them."""
    prices = F.struct(*PRICES)
    before = F.lag(prices).over(Window.partitionBy("Ticker", "Date", *keys).orderBy("seq"))
    return records.withColumn("_same", prices.eqNullSafe(before)).where(~F.col("_same")).drop("_same")


def price_versions(records: DataFrame, block: int = SCAN_BLOCK) -> DataFrame:
    """The versions of every bar from its records, each (Ticker, Date, seq) once.

    Repeats go within blocks of ``seq`` first: a bar that is sent without end is read by
    many tasks, and only its changes meet in one.
    """
    changes = _changes(_changes(records, F.floor(F.col("seq") / block)))
    by_seq = Window.partitionBy("Ticker", "Date").orderBy("seq")
    return changes.select("Ticker", "Date", F.row_number().over(by_seq).cast("long").alias("version"), *PRICES,
                          F.col("seq").alias("from_seq"), F.lead("seq").over(by_seq).alias("to_seq"), F.col("ingest_ts").alias("from_ts"))


class RevisionKeeper:
    """``foreachBatch`` handler that keeps the versions stored.

    A bar never loses versions as records come in, so a batch replaces all earlier rows
    of the bars it touches.  A retried batch replaces its own output.
    """

    def __init__(self, folder: str, compact_every: int = 1000):
        self.records = VersionedTable(f"{folder}/records", keys=("Ticker", "Date", "seq"), compact_every=compact_every, base_partition="Date")
        self.versions = VersionedTable(f"{folder}/versions", keys=("Ticker", "Date", "version"), compact_every=compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.records.write_batch(batch.repartitionByRange("Date", "Ticker", "seq").sortWithinPartitions("Date"), batch_id)
        touched = self.records.snapshot_before(spark, batch_id + 1).select("Ticker", "Date").distinct()
        dates = [r[0] for r in touched.select("Date").distinct().collect()]  # bounded by the calendar
        known = self.records.latest(spark, self.records.keys, RECORD_SCHEMA, before=batch_id + 1, where=F.col("Date").isin(dates))
        self.versions.write_batch(price_versions(known.join(touched, ["Ticker", "Date"], "left_semi")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The versions as of the last refresh."""
        return self.versions.latest(spark, self.versions.keys, VERSION_SCHEMA)


def revisions_writer(stream: DataFrame, keeper: RevisionKeeper, checkpoint: str):
    """The stream writer that keeps the price versions of ``stream`` (feed records)."""
    records = dated_ticks(stream).select("Ticker", "Date", "seq", "ingest_ts", *PRICES)
    return records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keeper)


def start_bar_revisions(stream: DataFrame, folder: str, checkpoint: str, refresh: str = "1 minute"):
    """Keep the versions current; read them with ``RevisionKeeper(folder).read``."""
    use_rocksdb_state(stream.sparkSession)
    return revisions_writer(stream, RevisionKeeper(folder), checkpoint).trigger(processingTime=refresh).start()


def prices_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The bars as they stood once the feed had reached ``seq``."""
    held = (F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    return versions.where(held).select("Ticker", "Date", *PRICES)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price version of every bar on the feed, kept by a stream and read back."""
    out = work_dir(spark, "revisions")
    keeper = RevisionKeeper(out)
    run_available(revisions_writer(feed_table_stream(spark, data_dir), keeper, f"{out}/checkpoint"), spark)
    return keeper.read(spark)


# DuckDB restatement, used to check the stream.
BAR_REVISIONS_SQL = f"""WITH {DECODED_MESSAGES_CTE},
records AS (SELECT DISTINCT Ticker, Date, seq, ingest_ts, Open, High, Low, Close FROM live_ticks),
changes AS (SELECT *, (Open, High, Low, Close) IS DISTINCT FROM lag((Open, High, Low, Close)) OVER bar
                      OR row_number() OVER bar = 1 AS new_version
            FROM records WINDOW bar AS (PARTITION BY Ticker, Date ORDER BY seq))
SELECT Ticker, Date, row_number() OVER bar AS version, Open, High, Low, Close, seq AS from_seq,
       lead(seq) OVER bar AS to_seq, ingest_ts AS from_ts
FROM changes WHERE new_version WINDOW bar AS (PARTITION BY Ticker, Date ORDER BY seq)"""
