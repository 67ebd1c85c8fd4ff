"""Gainers jobs: the dashboard board, ranges, calendars of boards and stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.operators import gainers as ops
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import SERIES_CTE, TYPED_BARS_CTE, period_stats_sql, top_k_sql


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten over the trailing week ending at the newest trade date (bar file only)."""
    return ops.gainers_board(inputs.bars(spark, data_dir))


def gainers_board_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board with its display labels."""
    return ops.display_board(top_gainers(spark, data_dir))


def top_gainers_range(spark: SparkSession, data_dir: str,
                      start="2024-01-02", end="2024-02-01") -> DataFrame:
    """Top ten over a chosen range of at most 31 days."""
    return ops.gainers_board(inputs.bars(spark, data_dir), start, end)


def ticker_period_stats(spark: SparkSession, data_dir: str,
                        start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Period statistics for every (Ticker, Company_Name) over a range, no top-k."""
    rows = ops.range_rows(inputs.bars(spark, data_dir), start, end)
    return ops.period_stats(rows).select(*ops.BOARD_COLUMNS)


def monthly_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A board for every calendar month holding rows."""
    rows = inputs.bars(spark, data_dir).where(F.col("Date").isNotNull())
    return ops.boards_per_group(rows.withColumn("month", month_start("Date")), "month")


def daily_gainer_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing-week board as it stood on every trading date."""
    return ops.daily_boards(inputs.bars(spark, data_dir))


def live_top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing-week board over the merged history and live series, per ticker."""
    series = inputs.merged_series(spark, data_dir)
    rows = ops.trailing_range(series)
    board = ops.top_k(ops.period_stats(rows, keys=("Ticker",)), 10, keys=("Ticker",))
    return board.select("rank", "Ticker", "Open_Start", "Close_End", "Total_Volume", "Pct_Change")



# DuckDB restatements of the boards, used to check the jobs.
_BOARD = "rank, Ticker, Company_Name, Open_Start, Close_End, Total_Volume, Pct_Change"

_TRAILING_CTES = f"""{TYPED_BARS_CTE},
dated AS (SELECT * FROM bars WHERE Date IS NOT NULL),
kept AS (SELECT * FROM dated WHERE Date BETWEEN greatest((SELECT max(Date) FROM dated) - INTERVAL 7 DAY,
                                                       (SELECT min(Date) FROM dated))
                                     AND (SELECT max(Date) FROM dated))"""

TOP_GAINERS_SQL = f"""WITH {_TRAILING_CTES}
SELECT {_BOARD} FROM {top_k_sql(period_stats_sql('kept'))}"""

GAINERS_BOARD_DISPLAY_SQL = f"""WITH {_TRAILING_CTES},
board AS (SELECT {_BOARD} FROM {top_k_sql(period_stats_sql('kept'))})
SELECT rank, Ticker, Company_Name, Close_End AS Close_Price_End,
  CASE WHEN Pct_Change IS NULL THEN NULL
       ELSE (CASE WHEN Pct_Change > 0 THEN '+' ELSE '' END) || printf('%.2f', Pct_Change) || '%' END AS Pct_Change,
  CASE WHEN Total_Volume IS NULL THEN NULL
       WHEN Total_Volume >= 1000000000 THEN printf('%.2f', Total_Volume / 1e9) || 'B'
       WHEN Total_Volume >= 1000000 THEN printf('%.2f', Total_Volume / 1e6) || 'M'
       ELSE CAST(Total_Volume AS VARCHAR) END AS Total_Volume
FROM board"""

TOP_GAINERS_RANGE_SQL = f"""WITH {TYPED_BARS_CTE},
kept AS (SELECT * FROM bars WHERE Date BETWEEN DATE '2024-01-02' AND DATE '2024-02-01')
SELECT {_BOARD} FROM {top_k_sql(period_stats_sql('kept'))}"""

TICKER_PERIOD_STATS_SQL = f"""WITH {TYPED_BARS_CTE},
kept AS (SELECT * FROM bars WHERE Date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')
SELECT Ticker, Company_Name, Open_Start, Close_End, Total_Volume, Pct_Change FROM {period_stats_sql('kept')}"""

MONTHLY_TOP_GAINERS_SQL = f"""WITH {TYPED_BARS_CTE},
kept AS (SELECT *, CAST(date_trunc('month', Date) AS DATE) AS month FROM bars WHERE Date IS NOT NULL)
SELECT month, {_BOARD} FROM {top_k_sql(period_stats_sql('kept', 'month'), 'month')}"""

DAILY_GAINER_BOARDS_SQL = f"""WITH {TYPED_BARS_CTE},
dated AS (SELECT * FROM bars WHERE Date IS NOT NULL),
board_dates AS (SELECT DISTINCT Date AS board_date FROM dated),
kept AS (SELECT d.*, b.board_date FROM dated d JOIN board_dates b
         ON d.Date BETWEEN greatest(b.board_date - INTERVAL 7 DAY, (SELECT min(Date) FROM dated)) AND b.board_date)
SELECT board_date, {_BOARD} FROM {top_k_sql(period_stats_sql('kept', 'board_date'), 'board_date')}"""

LIVE_TOP_GAINERS_SQL = f"""WITH {SERIES_CTE},
kept AS (SELECT *, '' AS Company_Name FROM series
         WHERE Date BETWEEN greatest((SELECT max(Date) FROM series) - INTERVAL 7 DAY, (SELECT min(Date) FROM series))
                        AND (SELECT max(Date) FROM series))
SELECT rank, Ticker, Open_Start, Close_End, Total_Volume, Pct_Change
FROM {top_k_sql(period_stats_sql('kept'), keys='Ticker')}"""
