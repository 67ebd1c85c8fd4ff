"""The merged price series: stored history before a cutover joined with live ticks.

One row per (Ticker, Date), Ticker compared exactly.  A live row beats
history; among live rows the highest ``seq`` wins as a whole row; remaining
ties go to the greatest ``(Close, Volume, Open, High, Low)`` with nulls
lowest.  The winner is a ``max`` over a struct in a grouped aggregate, so
duplicates collapse map-side before the shuffle and a hot key never piles up
in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import global_position

CUTOVER = _dt.date(2024, 1, 1)
SERIES_COLUMNS = ["Ticker", "Date", "Open", "High", "Low", "Close", "Volume", "is_live", "seq"]
DEFAULT_TICKER = "AAPL"


def _narrow(df: DataFrame, tickers) -> DataFrame:
    if tickers is None:
        return df
    return df.where(F.col("Ticker").isin(list(tickers)))


def history_slice(bars: DataFrame, cutover=CUTOVER, tickers=None) -> DataFrame:
    """History rows: non-null Ticker and a trade date before the cutover."""
    hist = bars.where(F.col("Ticker").isNotNull() & (F.col("Date") < F.lit(cutover).cast("date")))
    return _narrow(hist, tickers).select(
        "Ticker", "Date", "Open", "High", "Low", "Close", "Volume",
        F.lit(False).alias("is_live"), F.lit(None).cast("long").alias("seq"))


def live_slice(ticks: DataFrame, tickers=None) -> DataFrame:
    """Live rows: dated ticks with a Ticker, any date."""
    live = ticks.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull())
    return _narrow(live, tickers).select(
        "Ticker", "Date", "Open", "High", "Low", "Close", "Volume",
        F.lit(True).alias("is_live"), F.col("seq").cast("long"))


def keep_winner(rows: DataFrame, keys=("Ticker", "Date"),
                rank_fields=("is_live", "seq", "Close", "Volume", "Open", "High", "Low"),
                carry=()) -> DataFrame:
    """One row per key: the greatest by ``rank_fields`` (nulls lowest), whole row."""
    fields = list(rank_fields) + [c for c in carry if c not in rank_fields]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col("w")[c].alias(c) for c in fields])


def price_series(bars: DataFrame, ticks: DataFrame, tickers=None, cutover=CUTOVER) -> DataFrame:
    """History before the cutover plus live ticks, one winning bar per (Ticker, Date)."""
    both = history_slice(bars, cutover, tickers).unionByName(live_slice(ticks, tickers))
    merged = keep_winner(both)
    return merged.select(*SERIES_COLUMNS)


def chronological(series: DataFrame) -> DataFrame:
    """Rows ordered by Ticker, then Date (nulls last): a parallel range sort."""
    return series.orderBy(F.asc("Ticker"), F.asc_nulls_last("Date"))


def ohlc_series(series: DataFrame) -> DataFrame:
    """Candlestick data."""
    return chronological(series.select("Ticker", "Date", "Open", "High", "Low", "Close"))


def close_series(series: DataFrame) -> DataFrame:
    """Line-chart data."""
    return chronological(series.select("Ticker", "Date", "Close"))


def period_candles(series: DataFrame) -> DataFrame:
    """One candle per ticker and week, and one per ticker and month.

    Open and Close are the first and last that are not null; ``days`` counts the bars.
    """
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("Date", p).alias("period_start")) for p in ("week", "month")]
    rows = series.withColumn("_p", F.explode(F.array(*starts)))
    return rows.groupBy("Ticker", "_p.period", "_p.period_start").agg(
        F.min_by("Open", F.when(F.col("Open").isNotNull(), F.col("Date"))).alias("Open"),
        F.max("High").alias("High"), F.min("Low").alias("Low"),
        F.max_by("Close", F.when(F.col("Close").isNotNull(), F.col("Date"))).alias("Close"),
        F.coalesce(F.sum("Volume"), F.lit(0)).cast("long").alias("Volume"),
        F.count(F.lit(1)).alias("days"))


def price_trend(series: DataFrame) -> DataFrame:
    """Moving averages of the close over 50 and 200 bars, and the spread of the last 20 daily changes.

    Each is null until its window is full.  A ticker has one bar per date, so a
    window's partition is bounded by the calendar.
    """
    by_date = Window.partitionBy("Ticker").orderBy("Date")

    def over_last(n: int, column: str, measure) -> Column:
        last = by_date.rowsBetween(1 - n, 0)
        return F.when(F.count(column).over(last) == n, measure(column).over(last))

    closes = series.where(F.col("Close").isNotNull()).select("Ticker", "Date", "Close")
    changes = closes.withColumn("_change", F.try_divide(F.col("Close"), F.lag("Close").over(by_date)) - 1)
    spread = over_last(20, "_change", F.stddev_samp)
    return changes.select("Ticker", "Date", "Close", over_last(50, "Close", F.avg).alias("ma_50"),
                          over_last(200, "Close", F.avg).alias("ma_200"),
                          F.when(spread < 1e-9, 0.0).otherwise(spread).alias("volatility_20"))


def live_rows(ticks: DataFrame) -> DataFrame:
    """Per ticker, its dated live rows counted before any dedup."""
    return ticks.groupBy("Ticker").agg(F.count(F.lit(1)).alias("live_rows"))


def live_status(tickers: DataFrame, ticks: DataFrame) -> DataFrame:
    """Live rows per ticker and the chart state: ``live``, ``none_for_ticker`` or ``no_stream``.

    ``tickers`` has a ``Ticker`` column (one row per ticker asked about).
    """
    counts = live_rows(ticks)
    total = ticks.select(F.count(F.lit(1))).scalar()
    joined = tickers.join(counts, "Ticker", "left")
    n = F.coalesce(F.col("live_rows"), F.lit(0)).cast("long")
    status = (F.when(n > 0, F.lit("live"))
               .when(total > 0, F.lit("none_for_ticker"))
               .otherwise(F.lit("no_stream")))
    return joined.select(*[c for c in tickers.columns], n.alias("live_rows"), status.alias("status"))


def ticker_picklist(bars: DataFrame, preferred: str = DEFAULT_TICKER) -> DataFrame:
    """Distinct tickers numbered by first trade date (nulls last), then Ticker.

    ``is_default`` marks the preferred ticker if present, else position 1.
    """
    firsts = (bars.where(F.col("Ticker").isNotNull())
                  .groupBy("Ticker").agg(F.min("Date").alias("first_date")))
    numbered = global_position(firsts, [F.asc_nulls_last("first_date"), F.asc("Ticker")], "position")
    has_preferred = numbered.select(
        F.max(F.when(F.col("Ticker") == F.lit(preferred), F.lit(1)).otherwise(F.lit(0)))).scalar()
    default = (F.when(has_preferred == 1, F.col("Ticker") == F.lit(preferred))
                .otherwise(F.col("position") == 1))
    return numbered.select("Ticker", "first_date", "position", default.alias("is_default"))
