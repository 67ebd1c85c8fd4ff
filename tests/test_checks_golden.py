"""Hand-checked answers for feed checks and data-quality reports on invented rows."""

import datetime as dt

from marketlens.operators import quality
from marketlens.operators.series import live_status
from marketlens.schemas import MESSAGE_SCHEMA, TICK_LINE_SCHEMA
from marketlens.sources.tick_store import bad_lines, scan_tick_lines

from fixtures import bars_df

T0 = dt.datetime(2026, 7, 6, 13, 30, 0)


def feed_rows(spark, rows):
    """rows: (seq, shard, offset, seconds after T0, payload text or None)."""
    return spark.createDataFrame(
        [(s, "bar_feed", sh, o, None, p.encode() if p is not None else None, T0 + dt.timedelta(seconds=t))
         for s, sh, o, t, p in rows], MESSAGE_SCHEMA)


def test_duplicates_variants_and_date_rejects(spark):
    nan = float("nan")
    # Invented bars: a verbatim repeat, a correction, NaN closes, junk and null dates.
    rows = [
        ("2024-01-02", "AAA", "Alpha", "S", "I", 1.0, 1.0, 1.0, 10.0, 1.0, 5),
        ("2024-01-02", "AAA", "Alpha", "S", "I", 1.0, 1.0, 1.0, 10.0, 1.0, 5),
        ("2024-01-02T00:00:00Z", "AAA", "ALPHA", "S", "I", 1.0, 1.0, 1.0, 11.0, 1.0, 5),
        ("2024-01-03", "BBB", "Beta", None, None, 1.0, 1.0, 1.0, nan, 1.0, None),
        ("2024-01-03", "BBB", "Beta", None, None, 1.0, 1.0, 1.0, nan, 1.0, None),
        ("n/a", "AAA", "Alpha", "S", "I", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        ("n/a", "BBB", "Beta", "S", "I", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        (None, "AAA", "Alpha ", "S", "I", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    raw = bars_df(spark, rows)
    dups = {(r.Ticker, r.Date): (r.rows, r.variants, r.close_min, r.close_max)
            for r in quality.duplicate_bars(raw).collect()}
    assert dups == {("AAA", dt.date(2024, 1, 2)): (3, 2, 10.0, 11.0),
                    ("BBB", dt.date(2024, 1, 3)): (2, 1, None, None)}
    rejects = {r.Date: (r.rows, r.tickers) for r in quality.date_rejects(raw).collect()}
    assert rejects == {"n/a": (2, 2), None: (1, 1)}
    names = {r.Ticker: (r.names, r.rows, r.top_name) for r in quality.company_name_variants(raw).collect()}
    assert names == {"AAA": (3, 5, "Alpha")}


def test_store_lines_and_live_states(spark):
    def line(i, text, committed=True):
        return (i, f"part-{i % 2}.json", 0 if committed else 1, i, committed, T0, text)
    # Invented store lines: good, empty object, ticker only, truncated, uncommitted.
    lines = spark.createDataFrame([
        line(0, '{"Date":"2024-07-22","Ticker":"NA","Close":1.5,"seq":1,"ingest_ts":"2026-07-03T13:30:00.000001Z"}'),
        line(1, '{}'),
        line(2, '{"Ticker":"NA","seq":3}'),
        line(3, '{"Date":"2024-07-23","Ticker":"NA","Clo'),
        line(4, '{"Date":"2024-07-24","Ticker":"ZZ","seq":9}', committed=False),
    ], TICK_LINE_SCHEMA)
    bad = sorted((r.line_no, r.reason) for r in bad_lines(lines).collect())
    assert bad == [(1, "no_date"), (2, "no_date"), (3, "not_json")]
    ticks = scan_tick_lines(lines)
    rows = ticks.collect()
    assert len(rows) == 1 and rows[0].ingest_ts == dt.datetime(2026, 7, 3, 13, 30, 0, 1)
    tickers = spark.createDataFrame([("NA",), ("AAA",)], "Ticker string")
    states = {r.Ticker: (r.live_rows, r.status) for r in live_status(tickers, ticks).collect()}
    assert states == {"NA": (1, "live"), "AAA": (0, "none_for_ticker")}
    empty = {r.Ticker: r.status for r in live_status(tickers, ticks.limit(0)).collect()}
    assert empty == {"NA": "no_stream", "AAA": "no_stream"}
