"""Streaming jobs: restart exactly once, stream equals batch, approximate bounds."""

import pytest
from marketlens.plans.inputs import messages
from marketlens.streaming import live, rates, redelivery
from marketlens.streaming.ingest import restart_check
from marketlens.session import work_dir

from compare import duck, same_rows


def test_restart_loses_and_repeats_nothing(spark, sf001):
    msgs = messages(spark, sf001)
    store = restart_check(spark, msgs, work_dir(spark, "restart-test"))
    assert store.count() == msgs.count()
    assert store.select("seq").distinct().count() == msgs.select("seq").distinct().count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_tickers_estimate_within_bounds(spark, data_root, name):
    folder = f"{data_root}/{name}"
    est = {r.window_start: r.tickers_est for r in rates.approx_distinct_tickers_per_minute(spark, folder).collect()}
    exact = {r[0].replace(tzinfo=None): r[1] for r in duck(folder).sql(rates.EXACT_DISTINCT_TICKERS_PER_MINUTE_SQL).fetchall()}
    assert set(est) == set(exact)
    close = sum(1 for w, v in exact.items() if abs(est[w] - v) <= 0.05 * v or (v == 0 and est[w] == 0))
    assert close >= 0.95 * len(exact)
    assert all(v >= 0 for v in est.values())
    assert all(est[w] == 0 for w, v in exact.items() if v == 0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_heavy_tickers_cover_all_heavy_and_no_light(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {(r.window_start, r.Ticker): r.share_est for r in rates.approx_heavy_tickers(spark, folder).collect()}
    truth = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in duck(folder).sql(rates.EXACT_TICKER_SHARES_PER_HOUR_SQL).fetchall()}
    for key, share in truth.items():
        if share >= 0.05:
            assert key in got
        if share < 0.04:
            assert key not in got
    for key, est in got.items():
        assert abs(est - truth[key]) <= 0.1 * truth[key]


def test_dedup_keeps_one_row_per_seq(spark, sf001):
    out = redelivery.dedup_redelivered_messages(spark, sf001)
    assert out.count() == messages(spark, sf001).select("seq").distinct().count()


def test_tick_rate_conserves_records(spark, sf001):
    total = rates.tick_rate(spark, sf001).groupBy().sum("ticks").first()[0]
    assert total == messages(spark, sf001).count()


def test_running_sector_rollup_retracts_replaced_bars(spark, data_root):
    from marketlens.sources.feed import feed_stream, land_feed_files
    from marketlens.streaming.live import LIVE_SECTOR_DAILY_SQL, read_live_sector_daily, sector_rollup_writer
    from marketlens.streaming.sinks import run_available

    folder = f"{data_root}/sf0.01"
    base = work_dir(spark, "running-rollup-test")
    land_feed_files(messages(spark, folder), f"{base}/landing", 4)
    stream = feed_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    run_available(sector_rollup_writer(stream, f"{base}/out", f"{base}/checkpoint", compact_every=2))
    snapshots = spark.read.parquet(f"{base}/out/rollup").select("batch_id").distinct().count()
    assert snapshots == 4
    got = [tuple(r) for r in read_live_sector_daily(spark, f"{base}/out").collect()]
    want = duck(folder).sql(LIVE_SECTOR_DAILY_SQL).fetchall()
    assert same_rows(got, want) is None
