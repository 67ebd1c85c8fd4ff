"""How far each ticker's close is likely to move per day over its next days.

The forecast is a weighted sum of what is known on the day: how much the ticker has
moved lately, over some weeks and ever, and how much all tickers move now.  The
weights are fitted on the earlier part of the calendar, for the smallest mean
absolute error.  Only sums of products reach the driver, whatever the data's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import inputs
from marketlens.session import checkpoint_root

AHEAD = 5
SPANS = (5, 20, 60)
PASSES = 12
SMALLEST_MISS = 1e-5
SETTLED = 0.005
KNOWN = ("one", *[f"last_{n}" for n in SPANS], "ever", "market")


def daily_moves(series: DataFrame) -> DataFrame:
    """Each close above 0 with its move, the mean of the next ``AHEAD`` moves (actual) and the day of the last of those (due)."""
    by_date = Window.partitionBy("Ticker").orderBy("Date")
    moves = series.where("Close > 0").select("Ticker", "Date", F.abs(F.col("Close") / F.lag("Close").over(by_date) - 1).alias("move"))
    ahead = by_date.rowsBetween(1, AHEAD)
    return moves.select("*", F.when(F.count("move").over(ahead) == AHEAD, F.avg("move").over(ahead)).alias("actual"),
                        F.lead("Date", AHEAD).over(by_date).alias("due"))


def split_date(moves: DataFrame):
    """The first date of the last fifth of the calendar; null without dates."""
    dates = [r[0] for r in moves.select("Date").distinct().orderBy("Date").collect()]  # bounded by the calendar
    return dates[4 * len(dates) // 5] if dates else None


def known_on_the_day(moves: DataFrame, usual: float) -> DataFrame:
    """``moves`` with what a forecast may use: nothing later than the row's own date; ``usual`` stands in where a ticker is new."""
    by_date = Window.partitionBy("Ticker").orderBy("Date")
    market = moves.groupBy("Date").agg(F.avg("move").alias("day"), F.count("move").alias("n"))
    lately = Window.orderBy(F.unix_date("Date")).rangeBetween(-6, 0)  # one row per date
    market = market.select("Date", (F.sum(F.col("day") * F.col("n")).over(lately) / F.sum("n").over(lately)).alias("market"))
    mean = lambda first: F.coalesce(F.avg("move").over(by_date.rowsBetween(first, 0)), F.lit(usual))
    own = moves.select("*", F.lit(1.0).alias("one"), *[mean(1 - n).alias(f"last_{n}") for n in SPANS],
                       mean(Window.unboundedPreceding).alias("ever"))
    return own.join(market, "Date").withColumn("market", F.coalesce("market", F.lit(usual)))


def _weighted(weights) -> Column:
    return sum(F.col(c) * F.lit(float(w)) for c, w in zip(KNOWN, weights, strict=True))


def fit_weights(rows: DataFrame, passes: int = PASSES) -> np.ndarray | None:
    """Weights of the smallest mean absolute error of ``actual``: least squares, rows weighed anew by 1 / error until the weights settle."""
    weights = None
    for _ in range(passes):
        importance = F.lit(1.0) if weights is None else 1 / F.greatest(F.abs(F.col("actual") - _weighted(weights)), F.lit(SMALLEST_MISS))
        terms = [*KNOWN, "actual"]
        sums = rows.agg(*[F.sum(F.col(a) * F.col(b) * importance) for i, a in enumerate(terms) for b in terms[i:]]).first()
        if sums[0] is None:
            return None
        products = np.zeros((len(terms), len(terms)))
        products[np.triu_indices(len(terms))] = sums
        products = np.triu(products) + np.triu(products, 1).T
        before, weights = weights, np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
        if before is not None and np.abs(weights - before).max() < SETTLED:
            break
    return weights


def forecast_moves(series: DataFrame) -> DataFrame:
    """Ticker, Date, actual and forecast for each close above 0 in the last fifth of the calendar.

    Weights come from rows whose actual was known before that.  Without any such row, a
    ticker's own mean so far is its forecast.
    """
    checkpoint_root(series.sparkSession)
    moves = daily_moves(series).checkpoint(eager=True)
    split = F.lit(split_date(moves)).cast("date")
    usual = moves.where(F.col("Date") < split).agg(F.avg("move")).first()[0] or 0.0
    known = known_on_the_day(moves, usual).checkpoint(eager=True)
    weights = fit_weights(known.where(F.col("actual").isNotNull() & (F.col("due") < split)))
    forecast = F.col("ever") if weights is None else F.greatest(_weighted(weights), F.lit(0.0))
    return known.where(F.col("Date") >= split).select("Ticker", "Date", "actual", forecast.alias("forecast"))


def expected_move_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normal daily range of every ticker over its next five trading days, to show beside its chart."""
    return forecast_moves(inputs.merged_series(spark, data_dir))
