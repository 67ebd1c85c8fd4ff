"""Tick-store jobs: scanning, bad-line reports and compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.series import keep_winner
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import STORE_TICKS_CTE, iso_date_sql, json_object_sql, json_text_sql
from marketlens.session import work_dir
from marketlens.sources.tables import read_parquet
from marketlens.sources.tick_store import bad_lines, committed_lines, file_health, scan_tick_lines

COMPACT_COLUMNS = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "seq", "ingest_ts"]
COMPACT_SCHEMA = ("Ticker string, Open double, High double, Low double, Close double, Volume bigint, "
                  "seq bigint, ingest_ts timestamp, Date date")


RETENTION = dt.timedelta(hours=1)


def scan_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed, dated ticks of the store, repeats kept."""
    return scan_tick_lines(inputs.tick_lines(spark, data_dir))


def tick_store_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed store lines the readers drop, with the reason (not_json or no_date)."""
    return bad_lines(inputs.tick_lines(spark, data_dir))


def tick_store_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store file, committed or not: lines, lines that pass, and lines dropped as
    not JSON or without a date, to spot bad batches before they are compacted."""
    return file_health(inputs.tick_lines(spark, data_dir))


def current_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per (Ticker, Date): highest seq, then the greatest (Close, Volume, Open, High, Low)."""
    with_ticker = ticks.where(ticks["Ticker"].isNotNull())
    best = keep_winner(with_ticker, rank_fields=("seq", "Close", "Volume", "Open", "High", "Low"),
                       carry=("ingest_ts",))
    return best.select(*COMPACT_COLUMNS)


def compact_store(ticks: DataFrame, target: str) -> str:
    """Write the current ticks as a table partitioned by Date (never by ticker).

    The ``rebalance`` hint groups rows by Date with output partitions sized by
    adaptive execution, so the table gets about one file per date rather than
    one per task and date, and a busy date is still split across tasks.
    """
    rows = current_ticks(ticks).hint("rebalance", "Date")
    rows.write.mode("overwrite").partitionBy("Date").parquet(target)
    return target


def compact_tick_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted store, read back from the written table; the source is untouched."""
    target = work_dir(spark, "compact-ticks")
    compact_store(scan_tick_store(spark, data_dir), target)
    return spark.read.schema(COMPACT_SCHEMA).parquet(target).select(*COMPACT_COLUMNS)


def archived_ticks(spark: SparkSession, archive: str) -> DataFrame:
    """The ticks of an archive; none if nothing has been archived yet."""
    return read_parquet(spark, archive, COMPACT_SCHEMA, missing_ok=True).select(*COMPACT_COLUMNS)


def archive_old_files(lines: DataFrame, archive: str, horizon: dt.timedelta = RETENTION) -> DataFrame:
    """Move the ticks of old store files into the folder ``archive``; returns the lines that stay live.

    A committed file is old once the newest one was written more than ``horizon``
    after it.  The archive has one current tick per ticker and date, partitioned by
    Date.  Only dates that newly old files touch are read and written again, and
    merging a file twice changes nothing, so a run that failed can be repeated.
    """
    spark, done = lines.sparkSession, f"{archive}_files"
    committed = committed_lines(lines)
    files = committed.groupBy("file_name").agg(F.max("written_at").alias("written_at"))
    old = files.where(F.col("written_at") < files.select(F.max("written_at")).scalar() - F.lit(horizon))
    known = read_parquet(spark, done, "file_name string", missing_ok=True)
    fresh = work_dir(spark, "newly-old-files")
    old.select("file_name").join(known, "file_name", "left_anti").write.parquet(fresh)
    names = spark.read.schema("file_name string").parquet(fresh)
    ticks = scan_tick_lines(committed.join(names, "file_name", "left_semi"))
    dates = [r[0] for r in ticks.select("Date").distinct().collect()]  # bounded by the calendar
    if dates:
        staging = work_dir(spark, "tick-archive-staging")
        before = archived_ticks(spark, archive).where(F.col("Date").isin(dates))
        current_ticks(before.unionByName(ticks)).write.parquet(staging)
        (spark.read.schema(COMPACT_SCHEMA).parquet(staging).hint("rebalance", "Date")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Date").parquet(archive))
    names.write.mode("append").parquet(done)
    return committed.join(spark.read.schema("file_name string").parquet(done), "file_name", "left_anti")


def tick_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick store after its old files moved to the archive, so that live scans stay short: both places."""
    archive = work_dir(spark, "tick-archive")
    live = scan_tick_lines(archive_old_files(inputs.tick_lines(spark, data_dir), archive))
    places = [ticks.select(F.lit(place).alias("place"), *COMPACT_COLUMNS)
              for place, ticks in (("archive", archived_ticks(spark, archive)), ("live", live))]
    return places[0].unionByName(places[1])


# DuckDB restatements, used to check the jobs.
SCAN_TICK_STORE_SQL = f"""WITH {STORE_TICKS_CTE} SELECT * FROM store_ticks"""

TICK_STORE_BAD_LINES_SQL = f"""WITH {STORE_TICKS_CTE}
SELECT file_name, line_no, batch_id, CASE WHEN j IS NULL THEN 'not_json' ELSE 'no_date' END AS reason
FROM store_parsed WHERE j IS NULL OR Date IS NULL"""

COMPACT_TICK_STORE_SQL = f"""WITH {STORE_TICKS_CTE}
SELECT Ticker, Date, Open, High, Low, Close, Volume, seq, ingest_ts FROM store_ticks WHERE Ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY seq DESC NULLS LAST, Close DESC NULLS LAST,
    Volume DESC NULLS LAST, Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST) = 1"""

TICK_STORE_FILE_HEALTH_SQL = f"""WITH store_all AS (
  SELECT file_name, batch_id, committed, {json_object_sql('line')} AS j FROM tick_lines),
parsed AS (SELECT *, {iso_date_sql(json_text_sql('j', 'Date'))} AS Date FROM store_all)
SELECT file_name, max(batch_id) AS batch_id, bool_and(committed) AS committed, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE Date IS NOT NULL) AS BIGINT) AS dated,
       CAST(count(*) FILTER (WHERE j IS NULL) AS BIGINT) AS not_json,
       CAST(count(*) FILTER (WHERE j IS NOT NULL AND Date IS NULL) AS BIGINT) AS no_date
FROM parsed GROUP BY file_name"""

TICK_STORE_RETENTION_SQL = f"""WITH {STORE_TICKS_CTE},
files AS (SELECT file_name, max(written_at) AS written_at FROM tick_lines WHERE committed GROUP BY file_name),
old AS (SELECT file_name FROM files WHERE written_at < (SELECT max(written_at) FROM files) - INTERVAL 1 HOUR),
archive AS (
  SELECT * FROM store_parsed SEMI JOIN old USING (file_name) WHERE Date IS NOT NULL AND Ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY seq DESC NULLS LAST, Close DESC NULLS LAST,
      Volume DESC NULLS LAST, Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST, ingest_ts DESC NULLS LAST) = 1),
live AS (SELECT * FROM store_parsed ANTI JOIN old USING (file_name) WHERE Date IS NOT NULL)
SELECT 'archive' AS place, Ticker, Date, Open, High, Low, Close, Volume, seq, ingest_ts FROM archive
UNION ALL SELECT 'live', Ticker, Date, Open, High, Low, Close, Volume, seq, ingest_ts FROM live"""
