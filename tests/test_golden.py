"""Golden answers on the small hand-built tables."""

import datetime as dt

import pytest

from marketlens.operators import gainers
from marketlens.operators.series import price_series
from marketlens.sources.bars import typed_bars
from marketlens.sources.feed import decode_ticks, dated_ticks

from fixtures import bars_df, messages_df

D = dt.date


def test_default_gainers_board(spark):
    board = gainers.gainers_board(typed_bars(bars_df(spark))).collect()
    assert [(r["rank"], r.Ticker, r.Open_Start, r.Close_End) for r in board] == [
        (1, "AAA", 10.0, 15.0), (2, "CCC", 20.0, 20.0), (3, "BBB", 40.0, 30.0), (4, "DDD", 0.0, 5.0)]
    assert board[3].Pct_Change is None
    shown = gainers.display_board(gainers.gainers_board(typed_bars(bars_df(spark)))).collect()
    assert [(r.Pct_Change, r.Total_Volume) for r in shown] == [
        ("+50.00%", "1.12M"), ("0.00%", "999999"), ("-25.00%", "1.50B"), (None, "1000.00M")]


def test_gainers_span_limit(spark):
    bars = typed_bars(bars_df(spark))
    gainers.gainers_board(bars, "2024-01-01", "2024-02-01")
    with pytest.raises(ValueError):
        gainers.gainers_board(bars, "2024-01-01", "2024-02-02")
    assert gainers.gainers_board(bars, "2030-01-01", "2030-01-05").count() == 0


def test_top_k_ties_go_by_ticker(spark):
    # Invented: twelve tickers with the same change.
    rows = [("2024-01-02", f"T{i:02d}", "Same", "S", "I", 10.0, 10.0, 10.0, 11.0, 11.0, 1) for i in range(12, 0, -1)]
    board = gainers.gainers_board(typed_bars(bars_df(spark, rows))).collect()
    assert [r.Ticker for r in board] == [f"T{i:02d}" for i in range(1, 11)]


def test_tied_date_takes_lowest_open_and_highest_close(spark):
    # Invented: two rows on one date, then a NaN close.
    rows = [("2024-01-02", "AAA", "A", "S", "I", 10.0, 1.0, 1.0, 20.0, 1.0, 5),
            ("2024-01-02", "AAA", "A", "S", "I", 8.0, 1.0, 1.0, 25.0, 1.0, None),
            ("2024-01-03", "AAA", "A", "S", "I", None, 1.0, 1.0, float("nan"), 1.0, None)]
    r = gainers.gainers_board(typed_bars(bars_df(spark, rows))).first()
    assert (r.Open_Start, r.Close_End, r.Total_Volume) == (8.0, 25.0, 5)


def test_decode_follows_field_rules(spark):
    got = [tuple(r) for r in decode_ticks(messages_df(spark), keep=("seq",)).collect()]
    assert got == [
        ("2024-01-02", "AAA", 12.0, None, None, 15.0, 125000, 1),
        ("2024-01-03", "AAA", None, None, None, 16.0, 10, 2),
        ("2024-01-02", "AAA", 12.0, None, None, 14.0, None, 3),
        ("2023-12-29", "AAA", None, None, None, 12.5, None, 4),
        (None, "AAA", None, None, None, None, None, 5),
        (None, None, None, None, None, None, None, 6),
    ]


def test_price_series_live_beats_history_as_whole_row(spark):
    bars = typed_bars(bars_df(spark))
    ticks = dated_ticks(messages_df(spark))
    got = {(r.Date, r.Close, r.Volume, r.is_live) for r in
           price_series(bars, ticks, tickers=["AAA"]).collect()}
    assert got == {(D(2023, 12, 28), 11.0, 600000, False), (D(2023, 12, 29), 12.5, None, True),
                   (D(2024, 1, 2), 14.0, None, True), (D(2024, 1, 3), 16.0, 10, True)}
