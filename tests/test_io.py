"""Sources and sinks: round trips, missing paths and commit logs."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.functions.payload import decode_fields
from marketlens.plans.export import bar_messages, write_message_folder
from marketlens.plans.sectors import run_rollup_job
from marketlens.schemas import RAW_BAR_SCHEMA, ROLLUP_SCHEMA, TICK_SCHEMA
from marketlens.sources.bars import load_bars, read_raw_bars
from marketlens.sources.rollup_csv import read_rollup_csv, write_rollup_csv
from marketlens.sources.tick_store import scan_tick_store
from marketlens.streaming.ingest import read_store, start_ingest
from marketlens.sources.feed import feed_stream

from fixtures import bars_df, messages_df


def scratch():
    return tempfile.mkdtemp(prefix="marketlens-io-")


def test_rollup_csv_keeps_text_exactly(spark):
    rows = [(dt.date(2024, 1, 2), " Tech", 1.1, 5), (dt.date(2024, 1, 2), "tech ", None, None),
            (dt.date(2024, 1, 3), "NA", 2.675, 1), (None, None, 0.1 + 0.2, 7),
            (dt.date(2024, 1, 4), "Énergie, \"quoted\"", 1e-7, 9), (dt.date(2024, 1, 5), "", 3.0, 2),
            (dt.date(2024, 1, 6), "a\\", 1.0, 1), (dt.date(2024, 1, 7), "two\nlines", 1.0, 1),
            (dt.date(2024, 1, 8), "cr\rx", 1.0, 1), (dt.date(2024, 1, 9), "\\N", 1.0, 1),
            (dt.date(2024, 1, 10), "\"", 1.0, 1), (dt.date(2024, 1, 11), "#c", 1.0, 1)]
    df = spark.createDataFrame(rows, ROLLUP_SCHEMA)
    folder = os.path.join(scratch(), "rollup")
    write_rollup_csv(df, folder)
    back = [tuple(r) for r in read_rollup_csv(spark, folder).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)


def test_missing_paths_give_empty_typed_frames(spark):
    missing = os.path.join(scratch(), "nothing-here")
    assert read_raw_bars(spark, missing).schema == RAW_BAR_SCHEMA
    assert read_raw_bars(spark, missing, fmt="csv").count() == 0
    assert read_rollup_csv(spark, missing).schema == ROLLUP_SCHEMA
    assert scan_tick_store(spark, missing).count() == 0


def test_csv_bar_file_keeps_ticker_na(spark):
    # Invented rows for the test: a ticker literally named NA and an empty row.
    folder = os.path.join(scratch(), "bars.csv")
    with open(folder, "w") as fh:
        fh.write("Date,Ticker,Company_Name,Sector,Industry,Open,High,Low,Close,Adj_Close,Volume\n")
        fh.write("2024-01-02,NA,Some Co,Tech,Soft,1,2,0.5,1.5,1.5,100\n")
        fh.write(",BBB,,,,,,,,,\n")
    rows = load_bars(spark, folder, fmt="csv").collect()
    assert rows[0].Ticker == "NA" and rows[0].Date == dt.date(2024, 1, 2)
    assert rows[1].Date is None and rows[1].Volume is None


def test_rollup_job_falls_back_and_exports_sorted(spark, tmp_path):
    bars = os.path.join(scratch(), "bars")
    bars_df(spark).write.parquet(bars)
    blocker = tmp_path / "primary-is-a-file"
    blocker.write_text("not a folder")
    used = run_rollup_job(spark, bars, str(blocker / "sub"), str(tmp_path / "fallback"), str(tmp_path / "export"))
    assert used == str(tmp_path / "fallback")
    parts = [p for p in os.listdir(tmp_path / "export") if p.endswith(".csv")]
    assert len(parts) == 1
    lines = open(tmp_path / "export" / parts[0]).read().splitlines()
    assert lines[0] == "Date_Only,Sector,Avg_Close_Price,Total_Volume"
    keys = [tuple(line.split(",")[:2]) for line in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] != "", k[1]))
    assert keys[0] == ("2023-12-28", "Tech")


def test_export_then_decode_returns_the_bar(spark):
    # Invented bars: a null company, a NaN close, an offset date-time and a 2023 row.
    rows = [("2024-03-01", "AAA", None, "Tech", "Soft", 1.5, None, 1.0, float("nan"), 1.2, 42),
            ("2023-12-31 23:00:00-05:00", "BBB", "B", None, None, 2.0, 2.0, 2.0, 2.0, 2.0, None),
            ("2023-06-01", "OLD", "O", "S", "I", 1.0, 1.0, 1.0, 1.0, 1.0, 1)]
    from marketlens.sources.bars import typed_bars
    msgs = bar_messages(typed_bars(bars_df(spark, rows)))
    got = {r.key: r for r in msgs.collect()}
    assert set(got) == {"AAA", "BBB"}
    assert json.loads(got["AAA"].value) == {"Date": "2024-03-01", "Ticker": "AAA", "Company_Name": "",
                                           "Sector": "Tech", "Industry": "Soft", "Open": 1.5, "Low": 1.0,
                                           "Adj_Close": 1.2, "Volume": 42}
    assert got["BBB"].Date == dt.date(2024, 1, 1)
    decoded = msgs.select(decode_fields(F.col("value"), TICK_SCHEMA).alias("d")).select("d.*")
    assert sorted(tuple(r) for r in decoded.collect()) == [
        ("2024-01-01", "BBB", 2.0, 2.0, 2.0, 2.0, None), ("2024-03-01", "AAA", 1.5, None, 1.0, None, 42)]


def test_export_folder_keeps_date_order_per_key(spark):
    rows = [(f"2024-01-{d:02d}", t, "C", "S", "I", 1.0, 1.0, 1.0, 1.0, 1.0, 1)
            for d in (5, 3, 9, 1, 7, 2) for t in ("HOT", "HOT", "X", "Y")]
    from marketlens.sources.bars import typed_bars
    folder = write_message_folder(bar_messages(typed_bars(bars_df(spark, rows))), os.path.join(scratch(), "m"))
    files = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
    import pyarrow.parquet as pq
    seen = {}
    for f in files:
        t = pq.read_table(os.path.join(folder, f))
        for k, d in zip(t.column("key").to_pylist(), t.column("Date").to_pylist()):
            seen.setdefault(k, []).append(d)
    for k, dates in seen.items():
        assert dates == sorted(dates), k


def test_store_reads_only_committed_files(spark):
    base = scratch()
    msgs = os.path.join(base, "feed")
    messages_df(spark).write.parquet(msgs)
    store, ckpt = os.path.join(base, "store"), os.path.join(base, "ckpt")
    q = start_ingest(feed_stream(spark, msgs), store, ckpt)
    q.processAllAvailable()
    q.stop()
    # An uncommitted file left by a failed batch (made up for the test).
    with open(os.path.join(store, "part-99999-uncommitted-c000.json"), "w") as fh:
        fh.write('{"Date":"2024-02-02","Ticker":"ZZZ","seq":99}\n')
    assert read_store(spark, store).count() == 6
    assert "ZZZ" not in {r.Ticker for r in scan_tick_store(spark, store).collect()}
    assert scan_tick_store(spark, store).count() == 4
