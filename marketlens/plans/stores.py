"""Keyed stores kept current from the live feed: the bar history table and the daily rollup.

Without a table format that supports ``MERGE``, a merge is done the Spark way:
the stored table is partitioned by month, only the partitions that live bars
touch are read (a filter on the partition column prunes the rest), the
merged rows are staged, and those partitions alone are replaced with a dynamic
partition overwrite.  Reruns are idempotent: a live row beats history and the
highest ``seq`` beats older live rows, so merging the same messages again
writes the same rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.operators.feed import current_live_bars
from marketlens.operators.sectors import ticker_sectors
from marketlens.operators.series import keep_winner
from marketlens.plans import inputs
from marketlens.plans.feed import history_per_key
from marketlens.plans.sectors import rollup_with_sectors
from marketlens.session import work_dir
from marketlens.plans.duckdb_sql import DECODED_MESSAGES_CTE, TYPED_BARS_CTE
from marketlens.plans.feed import HISTORY_PER_KEY_CTE
from marketlens.plans.sectors import TICKER_SECTORS_SQL_CTE

STORE_COLUMNS = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "source", "seq"]
ROLLUP_COLUMNS = ["Date_Only", "Sector", "Avg_Close_Price", "Total_Volume"]
# Stored layouts, month being the partition column; declared so that an empty
# store (no partitions yet) still reads as a typed, empty table.
STORE_SCHEMA = ("Ticker string, Date date, Open double, High double, Low double, Close double, "
                "Volume bigint, source string, seq bigint, month date")
ROLLUP_STORE_SCHEMA = "Date_Only date, Sector string, Avg_Close_Price double, Total_Volume bigint, month date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_months(spark: SparkSession, path: str, schema: str, dates: DataFrame, date_col: str) -> DataFrame:
    """The stored rows of the months that ``dates`` touches; other partitions are not read.

    The months are listed first: a few hundred values at most, however much data.
    """
    months = [r[0] for r in dates.select(month_start(date_col)).distinct().collect()]
    return _read(spark, path, schema).where(F.col("month").isin(months))


def _clustered(df: DataFrame, part_col: str) -> DataFrame:
    """Rows grouped by the partition column before a partitioned write.

    The ``rebalance`` hint shuffles by ``part_col`` and lets adaptive
    execution size the output from measured bytes: a large month is split
    over several tasks and small ones are merged, so there are few files per
    partition and no oversized task.
    """
    return df.hint("rebalance", part_col)


def _write_partitioned(df: DataFrame, target: str, part_col: str) -> None:
    _clustered(df, part_col).write.mode("overwrite").partitionBy(part_col).parquet(target)


def _overwrite_partitions(df: DataFrame, target: str, part_col: str) -> None:
    (_clustered(df, part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(part_col).parquet(target))


def write_history_store(history: DataFrame, target: str) -> str:
    """Store one-per-key history bars as the initial bar table (partitioned by month)."""
    rows = history.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume",
                          F.lit("history").alias("source"), F.lit(None).cast("long").alias("seq"))
    _write_partitioned(rows.withColumn("month", month_start("Date")), target, "month")
    return target


def merge_live_bars(spark: SparkSession, target: str, live: DataFrame) -> DataFrame:
    """Upsert current live bars into the bar table by (Ticker, Date).

    ``live`` is read twice (for the touched months and for the merge), so
    callers should persist it.  Returns the live rows as merged, with their month.
    """
    incoming = live.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume",
                           F.lit("live").alias("source"), F.col("seq").cast("long"),
                           month_start("Date").alias("month"))
    stored = _read_months(spark, target, STORE_SCHEMA, incoming, "Date")
    ranked = stored.unionByName(incoming).withColumn("is_live", F.col("source") == "live")
    merged = keep_winner(ranked, rank_fields=("is_live", "seq", "Close", "Volume", "Open", "High", "Low"),
                         carry=("source", "month"))
    staging = work_dir(spark, "bar-merge-staging")
    _write_partitioned(merged.select(*STORE_COLUMNS, "month"), staging, "month")
    _overwrite_partitions(_read(spark, staging, STORE_SCHEMA), target, "month")
    return incoming


def read_store(spark: SparkSession, target: str) -> DataFrame:
    """The stored bar table without its partition column."""
    return _read(spark, target, STORE_SCHEMA).select(*STORE_COLUMNS)


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table after merging the feed's current bars into the stored history."""
    target = work_dir(spark, "bar-history")
    write_history_store(history_per_key(inputs.bars(spark, data_dir)), target)
    live = current_live_bars(inputs.messages(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merge_live_bars(spark, target, live)
    finally:
        live.unpersist()
    return read_store(spark, target)


def write_rollup_store(rollup: DataFrame, target: str) -> str:
    """Store a rollup partitioned by month."""
    _write_partitioned(rollup.withColumn("month", month_start("Date_Only")), target, "month")
    return target


def refresh_rollup_days(spark: SparkSession, rollup_target: str, bar_store: DataFrame,
                        sectors: DataFrame, touched_days: DataFrame) -> None:
    """Recompute the rollup for ``touched_days`` only and replace those days in place.

    Untouched days of a touched month are carried over from the stored rollup;
    untouched months are not read or written.
    """
    days = touched_days.select(F.col("Date").alias("Date_Only")).distinct()
    fresh = rollup_with_sectors(bar_store.join(days.withColumnRenamed("Date_Only", "Date"), "Date", "left_semi"),
                                sectors=sectors)
    fresh = fresh.withColumn("month", month_start("Date_Only"))
    kept = (_read_months(spark, rollup_target, ROLLUP_STORE_SCHEMA, days, "Date_Only")
            .join(days, "Date_Only", "left_anti"))
    staging = work_dir(spark, "rollup-merge-staging")
    _write_partitioned(kept.unionByName(fresh).select(*ROLLUP_COLUMNS, "month"), staging, "month")
    _overwrite_partitions(_read(spark, staging, ROLLUP_STORE_SCHEMA), rollup_target, "month")


def incremental_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily rollup after the feed's current bars reach the bar table.

    The rollup is defined over the keyed bar table (one bar per ticker-day,
    each ticker under its usual sector), so a recomputed day and a stored day
    follow the same rule.  Only the days the live bars touch are recomputed.
    """
    bars = inputs.bars(spark, data_dir)
    bar_target = work_dir(spark, "bar-store")
    rollup_target = work_dir(spark, "rollup-store")
    # One row per ticker, reused by both rollup passes.
    sectors = ticker_sectors(bars).persist(StorageLevel.MEMORY_AND_DISK)
    live = current_live_bars(inputs.messages(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_history_store(history_per_key(bars), bar_target)
        write_rollup_store(rollup_with_sectors(read_store(spark, bar_target), sectors=sectors), rollup_target)
        merge_live_bars(spark, bar_target, live)
        refresh_rollup_days(spark, rollup_target, read_store(spark, bar_target), sectors, live.select("Date"))
    finally:
        sectors.unpersist()
        live.unpersist()
    return _read(spark, rollup_target, ROLLUP_STORE_SCHEMA).select(*ROLLUP_COLUMNS)


# DuckDB restatements, used to check the jobs.
_UPSERT_CTES = f"""{TYPED_BARS_CTE},
{DECODED_MESSAGES_CTE},
{HISTORY_PER_KEY_CTE},
store AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, 'live' AS source, seq FROM current_live
  UNION ALL
  SELECT h.Ticker, h.Date, h.Open, h.High, h.Low, h.Close, h.Volume, 'history', CAST(NULL AS BIGINT)
  FROM history h ANTI JOIN current_live l ON h.Ticker = l.Ticker AND h.Date = l.Date)"""

UPSERT_BAR_HISTORY_SQL = f"""WITH {_UPSERT_CTES}
SELECT * FROM store"""

INCREMENTAL_ROLLUP_MERGE_SQL = f"""WITH {_UPSERT_CTES},
{TICKER_SECTORS_SQL_CTE}
SELECT s.Date AS Date_Only, t.Sector, avg(s.Close) AS Avg_Close_Price, CAST(sum(s.Volume) AS BIGINT) AS Total_Volume
FROM store s LEFT JOIN ticker_sector t USING (Ticker) GROUP BY ALL"""
