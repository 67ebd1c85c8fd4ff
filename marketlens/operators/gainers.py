"""Gainers boards: per-ticker period statistics and the top-k ranking.

Per group of rows (exact Ticker and Company_Name, both non-null):

* ``Open_Start`` is the Open of the earliest date with a non-null Open (on a
  tied date, the lowest Open);
* ``Close_End`` is the Close of the latest date with a non-null Close (on a
  tied date, the highest Close);
* ``Total_Volume`` sums non-null volumes, 0 if none;
* ``Pct_Change`` is ``(Close_End - Open_Start) / Open_Start * 100``, null on a
  null or zero start.

The "first" and "last" values are ``min``/``max`` over ``(date, value)``
structs, so the order lives inside the aggregate and survives any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import trailing_window_start
from marketlens.functions.labels import pct_label, volume_label
from marketlens.functions.numbers import pct_change

BOARD_COLUMNS = ["Ticker", "Company_Name", "Open_Start", "Close_End", "Total_Volume", "Pct_Change"]


class RangeTooLong(ValueError):
    """A gainers range longer than the allowed span."""


def check_span(start, end, max_span_days: int | None = 31) -> None:
    """Refuse a range whose end lies more than ``max_span_days`` after its start."""
    if max_span_days is None or start is None or end is None:
        return
    s = _dt.date.fromisoformat(str(start))
    e = _dt.date.fromisoformat(str(end))
    if (e - s).days > max_span_days:
        raise RangeTooLong(f"range {s}..{e} spans {(e - s).days} days; at most {max_span_days} allowed")


def period_stats(rows: DataFrame, group_cols=(), keys=("Ticker", "Company_Name"),
                 date_col: str = "Date") -> DataFrame:
    """Open_Start, Close_End, Total_Volume and Pct_Change per group and key."""
    kept = rows
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    first_open = F.min(F.when(F.col("Open").isNotNull(), F.struct(F.col(date_col).alias("d"), F.col("Open").alias("v"))))
    last_close = F.max(F.when(F.col("Close").isNotNull(), F.struct(F.col(date_col).alias("d"), F.col("Close").alias("v"))))
    stats = (kept.groupBy(*group_cols, *keys)
                 .agg(first_open["v"].alias("Open_Start"),
                      last_close["v"].alias("Close_End"),
                      F.coalesce(F.sum("Volume"), F.lit(0)).cast("long").alias("Total_Volume")))
    return stats.withColumn("Pct_Change", pct_change(F.col("Open_Start"), F.col("Close_End")))


def board_order(keys=("Ticker", "Company_Name")):
    """Highest change first (nulls last), then the keys ascending."""
    return [F.desc_nulls_last("Pct_Change")] + [F.asc(k) for k in keys]


def top_k(stats: DataFrame, k: int = 10, group_cols=(), keys=("Ticker", "Company_Name")) -> DataFrame:
    """The k highest changes (nulls last, ties by key) with ``rank`` 1..k.

    Without groups this plans as ``TakeOrderedAndProject``; the rank is then
    numbered over at most k rows.  With groups, ``row_number() <= k`` lets
    Spark cut each group to k rows before the shuffle.
    """
    order = board_order(keys)
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return (stats.withColumn("rank", F.row_number().over(w))
                     .where(F.col("rank") <= k))
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def date_bounds(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """One row: the oldest and newest non-null date (``min_date``, ``max_date``)."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def trailing_range(rows: DataFrame, days: int = 7, date_col: str = "Date") -> DataFrame:
    """Rows dated from ``max(newest - days, oldest)`` to the newest date.

    The bounds are an uncorrelated scalar subquery over the same rows, so the
    filter needs no join and no driver round trip.
    """
    dated = rows.where(F.col(date_col).isNotNull())
    bounds = date_bounds(dated, date_col)
    newest = bounds.select("max_date").scalar()
    oldest = bounds.select("min_date").scalar()
    start = trailing_window_start(newest, oldest, days)
    return dated.where((F.col(date_col) >= start) & (F.col(date_col) <= newest))


def range_rows(rows: DataFrame, start, end, date_col: str = "Date") -> DataFrame:
    """Rows dated in ``[start, end]``, both included."""
    return rows.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def gainers_board(bars: DataFrame, start=None, end=None, k: int = 10,
                  max_span_days: int | None = 31) -> DataFrame:
    """The top-k board over ``[start, end]``, by default the trailing 7-day window.

    A range longer than ``max_span_days`` is refused before any work is
    planned; an empty range gives no rows.
    """
    if start is None and end is None:
        rows = trailing_range(bars)
    else:
        if start is None or end is None:
            raise ValueError("give both start and end, or neither")
        check_span(start, end, max_span_days)
        rows = range_rows(bars, start, end)
    board = top_k(period_stats(rows), k)
    return board.select("rank", *BOARD_COLUMNS)


def display_board(board: DataFrame) -> DataFrame:
    """The board as shown: labels are formatted after the top k are chosen."""
    return board.select(
        F.col("rank"), F.col("Ticker"), F.col("Company_Name"),
        F.col("Close_End").alias("Close_Price_End"),
        pct_label(F.col("Pct_Change")).alias("Pct_Change"),
        volume_label(F.col("Total_Volume")).alias("Total_Volume"))


def boards_per_group(rows: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """One top-k board per value of ``group_col`` (a month, a board date, a range)."""
    ranked = top_k(period_stats(rows, group_cols=(group_col,)), k, group_cols=(group_col,))
    return ranked.select(group_col, "rank", *BOARD_COLUMNS)


def ticker_days(rows: DataFrame) -> DataFrame:
    """One row per Ticker, Company_Name and dated day: lowest Open, highest Close and total volume.

    These are the values that the boards take from a day, so longer periods need
    nothing else of its bars.
    """
    dated = rows.where(F.col("Date").isNotNull() & F.col("Ticker").isNotNull() & F.col("Company_Name").isNotNull())
    return dated.groupBy("Ticker", "Company_Name", "Date").agg(
        F.min("Open").alias("Open"), F.max("Close").alias("Close"), F.coalesce(F.sum("Volume"), F.lit(0)).alias("Volume"))


def _valued(column: str) -> Column:
    """A day's date and value, or null where it has no value."""
    return F.when(F.col(column).isNotNull(), F.struct(F.col("Date").alias("d"), F.col(column).alias("v")))


def daily_boards(bars: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The trailing-window board as it stood on every trading date.

    Each ticker has one row per day.  A window over the last ``days`` days gives its
    board values on that day; a day's row also stands in for the trading dates up to the
    ticker's next one, as long as the window still sees it.  The window clamp at the
    oldest date never drops a row, as no row is older.
    """
    by_ticker = Window.partitionBy("Ticker", "Company_Name")
    daily = ticker_days(bars).withColumn("next", F.lead("Date").over(by_ticker.orderBy("Date")))
    until = F.least(F.date_add("Date", days), F.date_sub("next", 1))
    boards = daily.select("*", F.explode(F.sequence("Date", until)).alias("board_date")).join(
        bars.where(F.col("Date").isNotNull()).select(F.col("Date").alias("board_date")).distinct(), "board_date", "left_semi")
    own = F.col("Date") == F.col("board_date")  # stand-ins add nothing of their own
    window = by_ticker.orderBy(F.unix_date("board_date")).rangeBetween(-days, 0)
    stats = boards.select(
        "board_date", "Ticker", "Company_Name", F.min(F.when(own, _valued("Open"))).over(window)["v"].alias("Open_Start"),
        F.max(F.when(own, _valued("Close"))).over(window)["v"].alias("Close_End"),
        F.sum(F.when(own, F.col("Volume")).otherwise(0)).over(window).cast("long").alias("Total_Volume"))
    ranked = top_k(stats.withColumn("Pct_Change", pct_change(F.col("Open_Start"), F.col("Close_End"))), k, group_cols=("board_date",))
    return ranked.select("board_date", "rank", *BOARD_COLUMNS)


def range_boards(bars: DataFrame, ranges: DataFrame, max_span_days: int = 31, k: int = 10) -> DataFrame:
    """A board for each distinct (range_start, range_end) of ``ranges``, none longer than ``max_span_days``.

    Every bar is aggregated once, into an index of each ticker's days: seen from a range's
    start, the next day with an Open and the volume before it; seen from its end, the last
    day with a Close and the volume up to it.  A range then needs two rows of a ticker,
    however many days it covers.
    """
    keys = ["Ticker", "Company_Name"]
    by_ticker = Window.partitionBy(*keys)
    onward, backward = (by_ticker.orderBy(order("Date")).rowsBetween(Window.unboundedPreceding, 0) for order in (F.asc, F.desc))
    index = ticker_days(bars).select(
        *keys, "Date", "Volume", F.max(_valued("Close")).over(onward).alias("close"), F.sum("Volume").over(onward).alias("through"),
        F.lag("Date").over(by_ticker.orderBy("Date")).alias("previous"), F.lead("Date").over(by_ticker.orderBy("Date")).alias("next"),
        F.min(_valued("Open")).over(backward).alias("open"))

    def bounds(starts: bool, days: Column) -> Column:
        return F.transform(days, lambda day: F.struct(F.lit(starts).alias("starts"), day.alias("day")))

    first = F.greatest(F.date_sub("Date", max_span_days), F.date_add("previous", 1))
    last = F.least(F.date_add("Date", max_span_days), F.date_sub("next", 1))
    seen = index.withColumn("bound", F.explode(F.concat(bounds(True, F.sequence(first, "Date")), bounds(False, F.sequence("Date", last)))))
    asked = ranges.select("range_start", "range_end").distinct().withColumn("bound", F.explode(F.array(
        F.struct(F.lit(True).alias("starts"), F.col("range_start").alias("day")),
        F.struct(F.lit(False).alias("starts"), F.col("range_end").alias("day")))))
    starts = F.col("bound.starts")
    inside = F.col("Date").between(F.col("range_start"), F.col("range_end"))
    stats = seen.join(asked, "bound").where(inside).groupBy("range_start", "range_end", *keys).agg(
        F.max(F.when(starts & (F.col("open.d") <= F.col("range_end")), F.col("open.v"))).alias("Open_Start"),
        F.max(F.when(~starts & (F.col("close.d") >= F.col("range_start")), F.col("close.v"))).alias("Close_End"),
        F.sum(F.when(starts, F.col("Volume") - F.col("through")).otherwise(F.col("through"))).cast("long").alias("Total_Volume"))
    group = ("range_start", "range_end")
    ranked = top_k(stats.withColumn("Pct_Change", pct_change(F.col("Open_Start"), F.col("Close_End"))), k, group_cols=group)
    return ranked.select(*group, "rank", *BOARD_COLUMNS)
