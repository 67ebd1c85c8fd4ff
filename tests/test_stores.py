"""Stored tables: idempotent merges, layout, and incremental refresh equal to a full rebuild."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from marketlens.plans import inputs, ticks
from marketlens.session import work_dir
from marketlens.sources.feed import feed_stream, land_feed_files
from marketlens.streaming import live
from marketlens.streaming.sinks import run_available

from compare import same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_compacted_store_is_partitioned_by_date(spark, folder):
    target = work_dir(spark, "compact-test")
    ticks.compact_store(ticks.scan_tick_store(spark, folder), target)
    local = target[len("file:"):] if target.startswith("file:") else target
    parts = [p for p in os.listdir(local) if not p.startswith(("_", "."))]
    assert parts and all(p.startswith("Date=") for p in parts)
    table = spark.read.parquet(target)
    assert table.groupBy("Ticker", "Date").count().where(F.col("count") > 1).count() == 0


def test_archiving_in_steps_equals_archiving_at_once(spark, folder):
    lines = inputs.tick_lines(spark, folder)
    once, steps = work_dir(spark, "archive-once"), work_dir(spark, "archive-steps")
    expected = rows_of(ticks.archive_old_files(lines, once))
    for hours in (3, 1, 1):
        left = rows_of(ticks.archive_old_files(lines, steps, dt.timedelta(hours=hours)))
    assert same_rows(expected, left) is None
    assert same_rows(rows_of(ticks.archived_ticks(spark, once)), rows_of(ticks.archived_ticks(spark, steps))) is None


def test_stored_price_series_resumes_where_it_stopped(spark, folder):
    out, bars, feed = work_dir(spark, "series-restart"), inputs.bars(spark, folder), inputs.messages(spark, folder)
    for part in ("seq % 2 = 0", "seq % 2 = 1 or seq is null"):
        land_feed_files(feed.where(part), f"{out}/landing", 1)
        stream = feed_stream(spark, f"{out}/landing")
        run_available(live.price_series_writer(stream, bars, out, f"{out}/checkpoint"), spark)
    whole = live.live_price_series_stream(spark, folder)
    assert same_rows(rows_of(live.read_live_price_series(spark, out)), rows_of(whole)) is None
