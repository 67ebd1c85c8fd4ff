"""Price-series jobs: the merged series, chart data, spikes, picklists and live state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import series as ops
from marketlens.operators.quality import ticker_coverage as coverage
from marketlens.operators.sectors import ticker_sectors
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import SERIES_CTE, STORE_TICKS_CTE, TYPED_BARS_CTE


def price_series(spark: SparkSession, data_dir: str, tickers=None, store: str | None = None) -> DataFrame:
    """One bar per (Ticker, Date): history before 2024 plus the committed tick store.

    All tickers at once by default; ``tickers`` narrows both sides before the merge.
    ``store`` names a folder that the ingest writes, to chart its ticks as they arrive.
    """
    return inputs.merged_series(spark, data_dir, tickers, store)


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly candles per ticker, for charts that span years."""
    return ops.period_candles(price_series(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend lines and volatility for every ticker's price chart."""
    return ops.price_trend(price_series(spark, data_dir))


def ohlc_series(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    """Candlestick data (date, open, high, low, close) per ticker, in date order."""
    return ops.ohlc_series(price_series(spark, data_dir, tickers))


def close_series(spark: SparkSession, data_dir: str, tickers=None) -> DataFrame:
    """Line-chart data (date, close) per ticker, in date order."""
    return ops.close_series(price_series(spark, data_dir, tickers))


def spike_flags(series: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Days whose close moved at least ``threshold`` from the previous non-null close.

    The window is per ticker; a ticker has at most one row per date, so a
    partition is bounded by the calendar, not by the data volume.
    """
    flagged = daily_returns(series).withColumnRenamed("ret", "change")
    return (flagged.where(F.abs(F.col("change")) >= F.lit(threshold))
                   .select("Ticker", "Date", "prev_date", "prev_close", "Close", "change"))


def daily_returns(series: DataFrame) -> DataFrame:
    """Each non-null close against the ticker's previous non-null close.

    ``ret`` is ``Close / prev_close - 1``, null when the previous close is 0;
    rows without a previous close are left out.
    """
    closes = series.where(F.col("Close").isNotNull()).select("Ticker", "Date", "Close")
    w = Window.partitionBy("Ticker").orderBy("Date")
    prev = closes.select("Ticker", "Date", "Close",
                         F.lag("Date").over(w).alias("prev_date"),
                         F.lag("Close").over(w).alias("prev_close"))
    return (prev.where(F.col("prev_date").isNotNull())
                .withColumn("ret", F.try_divide(F.col("Close"), F.col("prev_close")) - F.lit(1)))


def breadth(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per day and non-null sector: tickers with a return, advancing and
    declining counts, and the mean return."""
    tagged = returns.join(sectors, "Ticker").where(F.col("Sector").isNotNull() & F.col("ret").isNotNull())
    return tagged.groupBy(F.col("Date").alias("Date_Only"), "Sector").agg(
        F.count(F.lit(1)).cast("long").alias("tickers"),
        F.count_if(F.col("ret") > 0).cast("long").alias("advancing"),
        F.count_if(F.col("ret") < 0).cast("long").alias("declining"),
        F.avg("ret").alias("avg_return"))


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market breadth per sector over the merged history and live series.

    Average close favours high-priced tickers; returns and advance/decline
    counts show which sector leads on a scale-free basis.  Each ticker counts
    under its most frequent sector in the bar file.
    """
    bars = inputs.bars(spark, data_dir)
    series = ops.price_series(bars, inputs.live_ticks(spark, data_dir))
    return breadth(daily_returns(series), ticker_sectors(bars))


def price_spike_flags(spark: SparkSession, data_dir: str, threshold: float = 0.10) -> DataFrame:
    """Days whose close moved at least ``threshold`` from the previous close in the merged series."""
    return spike_flags(price_series(spark, data_dir), threshold)


def known_tickers(bars: DataFrame) -> DataFrame:
    """The distinct non-null tickers of a bar frame."""
    return bars.where(F.col("Ticker").isNotNull()).select("Ticker").distinct()


def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker of the bar file: live rows in the tick store and the chart state."""
    tickers = known_tickers(inputs.raw_bars(spark, data_dir))
    return ops.live_status(tickers, inputs.live_ticks(spark, data_dir))


def ticker_picklist(spark: SparkSession, data_dir: str, preferred: str = ops.DEFAULT_TICKER) -> DataFrame:
    """Tickers in order of first appearance, the dashboard's default flagged."""
    return ops.ticker_picklist(inputs.bars(spark, data_dir), preferred)


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: first and last trade date, all rows and distinct dated days (date-picker bounds)."""
    return coverage(inputs.bars(spark, data_dir))


# DuckDB restatements, used to check the jobs.
PRICE_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT Ticker, Date, Open, High, Low, Close, Volume, is_live, seq FROM series"""

OHLC_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT Ticker, Date, Open, High, Low, Close FROM series"""

CLOSE_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT Ticker, Date, Close FROM series"""

PERIOD_CANDLES_SQL = f"""WITH {SERIES_CTE},
rows AS (SELECT 'week' AS period, CAST(date_trunc('week', Date) AS DATE) AS period_start, * FROM series
         UNION ALL SELECT 'month', CAST(date_trunc('month', Date) AS DATE), * FROM series)
SELECT Ticker, period, period_start, arg_min(Open, Date) FILTER (WHERE Open IS NOT NULL) AS Open, max(High) AS High,
       min(Low) AS Low, arg_max(Close, Date) FILTER (WHERE Close IS NOT NULL) AS Close,
       CAST(coalesce(sum(Volume), 0) AS BIGINT) AS Volume, count(*) AS days
FROM rows GROUP BY Ticker, period, period_start"""

PRICE_TREND_SQL = f"""WITH {SERIES_CTE},
changes AS (SELECT Ticker, Date, Close,
                   Close / nullif(lag(Close) OVER (PARTITION BY Ticker ORDER BY Date), 0) - 1 AS change
            FROM series WHERE Close IS NOT NULL),
windows AS (SELECT *, CASE WHEN count(change) OVER last_20 = 20 THEN stddev_samp(change) OVER last_20 END AS spread,
                   CASE WHEN count(*) OVER last_50 = 50 THEN avg(Close) OVER last_50 END AS ma_50,
                   CASE WHEN count(*) OVER last_200 = 200 THEN avg(Close) OVER last_200 END AS ma_200
            FROM changes
            WINDOW last_20 AS (PARTITION BY Ticker ORDER BY Date ROWS 19 PRECEDING),
                   last_50 AS (PARTITION BY Ticker ORDER BY Date ROWS 49 PRECEDING),
                   last_200 AS (PARTITION BY Ticker ORDER BY Date ROWS 199 PRECEDING))
SELECT Ticker, Date, Close, ma_50, ma_200, CASE WHEN spread < 1e-9 THEN 0 ELSE spread END AS volatility_20 FROM windows"""

PRICE_SPIKE_FLAGS_SQL = f"""WITH {SERIES_CTE},
closes AS (SELECT Ticker, Date, Close,
                  lag(Date) OVER (PARTITION BY Ticker ORDER BY Date) AS prev_date,
                  lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS prev_close
           FROM series WHERE Close IS NOT NULL),
changes AS (SELECT *, CASE WHEN prev_close = 0 THEN NULL ELSE Close / prev_close - 1 END AS change
            FROM closes WHERE prev_date IS NOT NULL)
SELECT Ticker, Date, prev_date, prev_close, Close, change FROM changes WHERE abs(change) >= 0.10"""

LIVE_STATUS_SQL = f"""WITH {STORE_TICKS_CTE},
tickers AS (SELECT DISTINCT Ticker FROM daily_bars WHERE Ticker IS NOT NULL),
counts AS (SELECT Ticker, count(*) AS n FROM store_ticks GROUP BY Ticker)
SELECT t.Ticker, CAST(coalesce(c.n, 0) AS BIGINT) AS live_rows,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'live'
            WHEN (SELECT count(*) FROM store_ticks) > 0 THEN 'none_for_ticker' ELSE 'no_stream' END AS status
FROM tickers t LEFT JOIN counts c USING (Ticker)"""

TICKER_COVERAGE_SQL = f"""WITH {TYPED_BARS_CTE}
SELECT Ticker, min(Date) AS first_date, max(Date) AS last_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT Date) AS BIGINT) AS dates
FROM bars WHERE Ticker IS NOT NULL GROUP BY Ticker"""

TICKER_PICKLIST_SQL = f"""WITH {TYPED_BARS_CTE},
firsts AS (SELECT Ticker, min(Date) AS first_date FROM bars WHERE Ticker IS NOT NULL GROUP BY Ticker),
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY first_date ASC NULLS LAST, Ticker) AS BIGINT) AS position FROM firsts)
SELECT Ticker, first_date, position,
       CASE WHEN (SELECT count(*) FROM firsts WHERE Ticker = 'AAPL') > 0 THEN Ticker = 'AAPL' ELSE position = 1 END AS is_default
FROM numbered"""

SECTOR_BREADTH_SQL = f"""WITH {SERIES_CTE},
ticker_sector AS (
  SELECT Ticker, arg_min(Sector, (-n, Sector)) AS Sector
  FROM (SELECT Ticker, Sector, count(*) AS n FROM bars WHERE Ticker IS NOT NULL AND Sector IS NOT NULL GROUP BY ALL)
  GROUP BY Ticker),
rets AS (SELECT Ticker, Date, CASE WHEN prev_close = 0 THEN NULL ELSE Close / prev_close - 1 END AS ret
         FROM (SELECT Ticker, Date, Close, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS prev_close,
                      lag(Date) OVER (PARTITION BY Ticker ORDER BY Date) AS prev_date
               FROM series WHERE Close IS NOT NULL)
         WHERE prev_date IS NOT NULL)
SELECT r.Date AS Date_Only, t.Sector, CAST(count(*) AS BIGINT) AS tickers,
       CAST(count(*) FILTER (WHERE r.ret > 0) AS BIGINT) AS advancing,
       CAST(count(*) FILTER (WHERE r.ret < 0) AS BIGINT) AS declining, avg(r.ret) AS avg_return
FROM rets r JOIN ticker_sector t USING (Ticker)
WHERE r.ret IS NOT NULL
GROUP BY ALL"""
