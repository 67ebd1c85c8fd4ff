"""How tickers did over time: falls from a peak, and what became of the top gainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.operators import gainers
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import SERIES_CTE


def drawdowns(series: DataFrame) -> DataFrame:
    """Each ticker's worst fall from a peak, when that was recovered, and its fall now.

    Days without a Close above 0 are skipped.  A ticker has one row per date, so a
    window's partition is bounded by the calendar.
    """
    by_date = Window.partitionBy("Ticker").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("Ticker").orderBy(F.desc("Date")).rowsBetween(Window.unboundedPreceding, -1)
    peaks = series.where("Close > 0").select("Ticker", "Date", "Close", F.max("Close").over(by_date).alias("peak"))
    at_peak = F.when(F.col("Close") == F.col("peak"), F.col("Date"))
    falls = peaks.select("Ticker", "Date", (1 - F.col("Close") / F.col("peak")).alias("fall"), F.max(at_peak).over(by_date).alias("peak_date"),
                         F.min(at_peak).over(later).alias("recovered_date"))
    worst = F.max(F.struct("fall", (-F.unix_date("Date")).alias("earliest"), F.col("Date").alias("trough_date"), "peak_date", "recovered_date"))
    found = falls.groupBy("Ticker").agg(worst.alias("worst"), F.max_by("fall", "Date").alias("current_fall"))
    return found.select("Ticker", F.col("worst.fall").alias("max_fall"), *[
        F.when(F.col("worst.fall") > 0, F.col(f"worst.{c}")).alias(c) for c in ("peak_date", "trough_date", "recovered_date")], "current_fall")


def drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's worst fall from a peak, its recovery, and how far it stands below its peak now."""
    return drawdowns(inputs.merged_series(spark, data_dir))


def follow_through(series: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` best tickers against all tickers in the month after."""
    monthly = gainers.period_stats(series.withColumn("month", month_start("Date")), ("month",), ("Ticker",))
    changes = monthly.where(F.col("Pct_Change").isNotNull()).select("month", "Ticker", "Pct_Change")
    after = changes.select(F.add_months("month", -1).alias("month"), "Ticker", F.col("Pct_Change").alias("next_pct"))
    boards = gainers.top_k(changes, k, ("month",), ("Ticker",)).join(after, ["month", "Ticker"], "left")
    own = boards.groupBy("month").agg(F.avg("Pct_Change").alias("board_pct"), F.avg("next_pct").alias("board_next_pct"),
                                      F.count_if(F.col("next_pct") > 0).alias("still_rising"))
    market = after.groupBy("month").agg(F.avg("next_pct").alias("all_next_pct"))
    return own.join(market, "month").select("month", "board_pct", "board_next_pct", "all_next_pct", "still_rising")


def gainers_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each month's top gainers kept rising in the next month, compared with all tickers."""
    return follow_through(inputs.merged_series(spark, data_dir))


# DuckDB restatements, used to check the jobs.
DRAWDOWN_REPORT_SQL = f"""WITH {SERIES_CTE},
peaks AS (SELECT Ticker, Date, Close, max(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS peak FROM series WHERE Close > 0),
worst AS (SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY 1 - Close / peak DESC, Date) = 1),
latest AS (SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY Ticker ORDER BY Date DESC) = 1)
SELECT w.Ticker, 1 - w.Close / w.peak AS max_fall,
       CASE WHEN w.Close < w.peak THEN (SELECT max(p.Date) FROM peaks p WHERE p.Ticker = w.Ticker AND p.Date < w.Date AND p.Close = w.peak) END AS peak_date,
       CASE WHEN w.Close < w.peak THEN w.Date END AS trough_date,
       CASE WHEN w.Close < w.peak THEN (SELECT min(p.Date) FROM peaks p WHERE p.Ticker = w.Ticker AND p.Date > w.Date AND p.Close >= w.peak) END AS recovered_date,
       1 - l.Close / l.peak AS current_fall
FROM worst w JOIN latest l USING (Ticker)"""

GAINERS_FOLLOW_THROUGH_SQL = f"""WITH {SERIES_CTE},
monthly AS (SELECT Ticker, CAST(date_trunc('month', Date) AS DATE) AS month, arg_min(Open, Date) FILTER (WHERE Open IS NOT NULL) AS o,
                   arg_max(Close, Date) FILTER (WHERE Close IS NOT NULL) AS c FROM series GROUP BY ALL),
changes AS (SELECT Ticker, month, (c - o) / o * 100 AS pct FROM monthly WHERE o <> 0 AND c IS NOT NULL),
boards AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY month ORDER BY pct DESC, Ticker) <= 10)
SELECT b.month, avg(b.pct) AS board_pct, avg(n.pct) AS board_next_pct,
       (SELECT avg(pct) FROM changes a WHERE a.month = b.month + INTERVAL 1 MONTH) AS all_next_pct,
       count(*) FILTER (WHERE n.pct > 0) AS still_rising
FROM boards b LEFT JOIN changes n ON n.Ticker = b.Ticker AND n.month = b.month + INTERVAL 1 MONTH
WHERE b.month + INTERVAL 1 MONTH IN (SELECT month FROM changes) GROUP BY b.month"""
