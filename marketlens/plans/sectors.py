"""Sector jobs: the daily rollup (a batch entry point), summaries and leadership.

Run the rollup job from the command line::

    python -m marketlens.plans.sectors --bars BARS --primary OUT [--fallback DIR] \
        [--export DIR] [--format parquet|csv]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import sectors as ops
from marketlens.operators.series import price_series
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import ROLLUP_CTE, SERIES_CTE
from marketlens.session import build_session, work_dir
from marketlens.sources.bars import load_bars
from marketlens.sources.rollup_csv import (export_sorted_csv, read_rollup_csv,
                                           write_rollup_csv, write_rollup_with_fallback)

ROLLUP_COLUMNS = ["Date_Only", "Sector", "Avg_Close_Price", "Total_Volume"]


def run_rollup_job(spark: SparkSession, bars_path: str, primary: str, fallback: str | None = None,
                   export: str | None = None, fmt: str = "parquet", start=None, end=None) -> str:
    """Build the daily rollup and store it; returns the folder written.

    The rollup is computed once and written to the primary folder (or the
    fallback if that write fails); the sorted export is then made from the
    written copy instead of recomputing the plan.
    """
    rollup = ops.sector_daily(load_bars(spark, bars_path, fmt), start, end)
    used = write_rollup_with_fallback(rollup, primary, fallback)
    if export:
        export_sorted_csv(read_rollup_csv(spark, used, missing_ok=False), export)
    return used


def sector_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup over the whole bar file, as stored by the batch job."""
    out = work_dir(spark, "sector-rollup")
    used = run_rollup_job(spark, f"{data_dir}/daily_bars.parquet", f"{out}/primary",
                          f"{out}/fallback", f"{out}/export")
    return read_rollup_csv(spark, used, missing_ok=False)


def rollup_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup written as headed CSV and read back with declared types."""
    folder = work_dir(spark, "rollup-csv")
    write_rollup_csv(inputs.rollup(spark, data_dir), folder)
    return read_rollup_csv(spark, folder)


def summary_from_store_or_bars(spark: SparkSession, data_dir: str, rollup_path: str | None = None,
                               start=None, end=None) -> DataFrame:
    """The sector summary, taking a stored rollup as input when one exists."""
    if rollup_path is not None:
        stored = read_rollup_csv(spark, rollup_path, missing_ok=True)
        if not stored.isEmpty():
            return ops.sector_summary(stored, start, end)
    return ops.sector_summary(inputs.rollup(spark, data_dir), start, end)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector over the rollup's full dated range, read from the stored rollup.

    The batch rollup job stores the rollup first (as it would have on its own
    schedule); the summary then takes that stored copy as its input.
    """
    out = work_dir(spark, "sector-summary")
    stored = run_rollup_job(spark, f"{data_dir}/daily_bars.parquet", f"{out}/rollup")
    return summary_from_store_or_bars(spark, data_dir, rollup_path=stored)


def sector_summary_range(spark: SparkSession, data_dir: str,
                         start="2023-10-01", end="2024-03-31") -> DataFrame:
    """Per sector over a chosen range of any length; an empty range gives no rows."""
    return ops.sector_summary(inputs.rollup(spark, data_dir), start, end)


def sector_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month and sector: mean of daily means and total volume."""
    return ops.sector_summary_by_month(inputs.rollup(spark, data_dir))


def sector_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each sector leads all sectors on mean close and on total volume, over the whole range."""
    return ops.sector_leadership(inputs.rollup(spark, data_dir))


def sector_leadership_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector leadership counted per calendar year."""
    return ops.sector_leadership(inputs.rollup(spark, data_dir), by_year=True)


def rollup_with_sectors(series: DataFrame, bars: DataFrame | None = None,
                        sectors: DataFrame | None = None) -> DataFrame:
    """Daily rollup over a keyed bar series, each ticker under its usual sector.

    Pass ``sectors`` (from ``ticker_sectors``) to reuse one ticker map; it has
    one row per ticker, so the join is left to adaptive execution to broadcast.
    """
    if sectors is None:
        sectors = ops.ticker_sectors(bars)
    tagged = series.join(sectors, "Ticker", "left")
    return ops.sector_daily(tagged)


def sector_daily_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup over the merged history and live series."""
    bars = inputs.bars(spark, data_dir)
    series = price_series(bars, inputs.live_ticks(spark, data_dir))
    return rollup_with_sectors(series, bars)


def main(argv=None) -> None:
    """Command-line entry point of the rollup job."""
    p = argparse.ArgumentParser(description="Daily sector rollup of a bar file.")
    p.add_argument("--bars", required=True)
    p.add_argument("--primary", required=True)
    p.add_argument("--fallback")
    p.add_argument("--export", help="folder of the sorted copy; by default beside the primary folder")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--start")
    p.add_argument("--end")
    a = p.parse_args(argv)
    spark = build_session("sector-daily-rollup")
    export = a.export or f"{a.primary.rstrip('/')}_sorted"
    used = run_rollup_job(spark, a.bars, a.primary, a.fallback, export, a.format, a.start, a.end)
    print(f"rollup written to {used}, sorted copy to {export}")


if __name__ == "__main__":
    main()


# DuckDB restatements, used to check the jobs.
SECTOR_DAILY_ROLLUP_SQL = f"""WITH {ROLLUP_CTE}
SELECT Date_Only, Sector, Avg_Close_Price, Total_Volume FROM rollup"""

_SUMMARY = """SELECT {keys}Sector, avg(Avg_Close_Price) AS Avg_Close_Price,
       CAST(coalesce(sum(Total_Volume), 0) AS BIGINT) AS Total_Volume,
       coalesce(sum(Total_Volume), 0) / 1e9 AS Total_Volume_Billion
FROM {source} WHERE Sector IS NOT NULL AND Date_Only IS NOT NULL {cond} GROUP BY ALL"""

SECTOR_SUMMARY_SQL = f"""WITH {ROLLUP_CTE}
{_SUMMARY.format(keys='', source='rollup', cond='')}"""

SECTOR_SUMMARY_RANGE_SQL = f"""WITH {ROLLUP_CTE}
{_SUMMARY.format(keys='', source='rollup', cond="AND Date_Only BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'")}"""

SECTOR_SUMMARY_BY_MONTH_SQL = f"""WITH {ROLLUP_CTE},
monthly AS (SELECT *, CAST(date_trunc('month', Date_Only) AS DATE) AS month FROM rollup)
{_SUMMARY.format(keys='month, ', source='monthly', cond='')}"""

_LEADERSHIP = """WITH {rollup},
kept AS (SELECT * FROM rollup WHERE Sector IS NOT NULL AND Date_Only IS NOT NULL),
flagged AS (SELECT *, Avg_Close_Price = max(Avg_Close_Price) OVER (PARTITION BY Date_Only) AS top_price,
                   Total_Volume = max(Total_Volume) OVER (PARTITION BY Date_Only) AS top_volume FROM kept)
SELECT {keys}Sector, CAST(count(*) FILTER (WHERE top_price) AS BIGINT) AS days_top_price,
       CAST(count(*) FILTER (WHERE top_volume) AS BIGINT) AS days_top_volume,
       CAST(count(*) AS BIGINT) AS days
FROM flagged GROUP BY ALL"""

SECTOR_LEADERSHIP_SQL = _LEADERSHIP.format(rollup=ROLLUP_CTE, keys="")
SECTOR_LEADERSHIP_BY_YEAR_SQL = _LEADERSHIP.format(rollup=ROLLUP_CTE, keys="CAST(year(Date_Only) AS INTEGER) AS year, ")

ROLLUP_CSV_ROUNDTRIP_SQL = SECTOR_DAILY_ROLLUP_SQL

TICKER_SECTORS_SQL_CTE = """ticker_sector AS (
  SELECT Ticker, arg_min(Sector, (-n, Sector)) AS Sector
  FROM (SELECT Ticker, Sector, count(*) AS n FROM bars WHERE Ticker IS NOT NULL AND Sector IS NOT NULL GROUP BY ALL)
  GROUP BY Ticker)"""

SECTOR_DAILY_WITH_LIVE_SQL = f"""WITH {SERIES_CTE},
{TICKER_SECTORS_SQL_CTE}
SELECT s.Date AS Date_Only, t.Sector, avg(s.Close) AS Avg_Close_Price, CAST(sum(s.Volume) AS BIGINT) AS Total_Volume
FROM series s LEFT JOIN ticker_sector t USING (Ticker) GROUP BY ALL"""
