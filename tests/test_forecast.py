"""The move forecast beats plain guesses and never looks ahead; peers do not depend on how tickers are dealt."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.plans import inputs
from marketlens.plans.co_movement import _best_in_tile, closest_peers
from marketlens.plans.forecast import daily_moves, forecast_moves

from compare import same_rows


def test_forecast_beats_plain_guesses(spark, sf001):
    series = inputs.merged_series(spark, sf001)
    found = forecast_moves(series).persist()
    assert found.where("forecast IS NULL OR forecast < 0").count() == 0
    moves = daily_moves(series)
    usual = moves.where(F.col("Date") < F.lit(found.agg(F.min("Date")).first()[0])).agg(F.avg("move")).first()[0]
    last = moves.select("Ticker", "Date", F.avg("move").over(Window.partitionBy("Ticker").orderBy("Date").rowsBetween(-4, 0)).alias("last"))
    miss = lambda guess: F.avg(F.abs(F.col("actual") - guess))
    own, flat, recent = found.join(last, ["Ticker", "Date"]).agg(miss(F.col("forecast")), miss(F.lit(usual)), miss(F.col("last"))).first()
    assert own <= 0.9 * flat and own <= 0.9 * recent


def test_forecast_uses_nothing_later_than_its_day(spark, sf001):
    series = inputs.merged_series(spark, sf001)
    found = forecast_moves(series)
    day = found.agg(F.percentile_approx(F.unix_date("Date"), 0.5)).first()[0]
    later = F.unix_date("Date") > day
    changed = series.withColumn("Close", F.when(later, F.col("Close") * (1 + F.dayofmonth("Date"))).otherwise(F.col("Close")))
    until = lambda df: [tuple(r) for r in df.where(~later).select("Ticker", "Date", "forecast").collect()]
    assert same_rows(until(found), until(forecast_moves(changed))) is None


def test_forecast_without_history(spark):
    closes = spark.createDataFrame([("AAA", "2024-01-02", 5.0), ("AAA", "2024-01-03", 6.0), ("BBB", "2024-01-03", None)],  # invented
                                   "Ticker string, Date string, Close double").withColumn("Date", F.to_date("Date"))
    row, = forecast_moves(closes).collect()
    assert (row.Ticker, row.actual) == ("AAA", None) and abs(row.forecast - 0.2) < 1e-12


def test_peers_are_the_same_in_one_block_or_many(spark, sf001):
    series = inputs.merged_series(spark, sf001)
    whole, dealt = (closest_peers(series, block=n).collect() for n in (512, 3))
    assert len(whole) > 0
    assert same_rows([tuple(r) for r in whole], [tuple(r) for r in dealt]) is None


def test_a_tile_of_tickers_holds_its_changes_in_flat_arrays():
    tickers, days = 20, 20_000
    starts = pa.array(np.arange(tickers + 1) * days, pa.int32())
    steps = np.tile(np.arange(days), tickers)
    table = pa.table({"Ticker": [f"T{i:02d}" for i in range(tickers)], "block": pa.array([i % 2 for i in range(tickers)], pa.int32()),
                      "steps": pa.ListArray.from_arrays(starts, steps),
                      "changes": pa.ListArray.from_arrays(starts, np.random.default_rng(3).normal(size=len(steps)))})  # invented
    tracemalloc.start()
    found = _best_in_tile(5, 250)((pa.scalar(0), pa.scalar(1)), table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 5 * tickers and set(found.column("days").to_pylist()) == {days}
    assert peak < 48 * len(steps), f"{peak / len(steps):.0f} bytes a change"
