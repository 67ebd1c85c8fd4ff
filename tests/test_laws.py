"""Laws the jobs must keep, checked on the sf0.01 tables and the odd tables."""

import pytest
from pyspark.sql import functions as F
from marketlens.plans import inputs
from marketlens.sources.bars import bars_in_range

from compare import same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_adjacent_ranges_union_to_the_whole_range(spark, folder):
    bars = inputs.bars(spark, folder)
    whole = bars_in_range(bars, "2024-01-02", "2024-01-31")
    parts = bars_in_range(bars, "2024-01-02", "2024-01-15").unionByName(bars_in_range(bars, "2024-01-16", "2024-01-31"))
    assert same_rows([tuple(r) for r in whole.collect()], [tuple(r) for r in parts.collect()]) is None


def test_chart_series_come_in_ticker_then_date_order(spark, folder):
    from marketlens.plans import series
    rows = [(r.Ticker, r.Date) for r in series.ohlc_series(spark, folder).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1] is None, r[1]))
    rows = [(r.Ticker, r.Date) for r in series.close_series(spark, folder).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1] is None, r[1]))


def test_replaying_store_lines_leaves_the_series_unchanged(spark, folder):
    from marketlens.operators.series import price_series
    from marketlens.sources.tick_store import scan_tick_lines
    bars = inputs.bars(spark, folder)
    lines = inputs.tick_lines(spark, folder)
    once = [tuple(r) for r in price_series(bars, scan_tick_lines(lines)).collect()]
    replayed = [tuple(r) for r in price_series(bars, scan_tick_lines(lines.unionByName(lines))).collect()]
    assert same_rows(once, replayed) is None


def test_exported_messages_decode_back_to_their_bars(spark, folder):
    from marketlens.plans.export import bar_messages
    from marketlens.schemas import TICK_SCHEMA
    bars = inputs.bars(spark, folder)
    msgs = bar_messages(bars)
    decoded = msgs.select("key", "Date", F.from_json("value", TICK_SCHEMA).alias("d")).select(
        "key", "Date", "d.Ticker", "d.Open", "d.High", "d.Low", "d.Close", "d.Volume",
        F.col("d.Date").alias("date_text"))
    got = [tuple(r) for r in decoded.select("key", "Date", "Ticker", "Open", "High", "Low", "Close", "Volume").collect()]
    want = [tuple(r) for r in bars.where(
        (F.col("Date") >= F.lit("2024-01-01").cast("date")) & (F.col("Date") < F.lit("2027-01-01").cast("date")))
        .select(F.col("Ticker").alias("key"), "Date", "Ticker", "Open", "High", "Low", "Close", "Volume").collect()]
    assert same_rows(got, want) is None
    assert decoded.where(F.col("date_text") != F.date_format("Date", "yyyy-MM-dd")).count() == 0
