"""Tick stores that hold files from before their stream, and runs that fail or start anew."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import inputs
from marketlens.session import work_dir
from marketlens.sources.feed import feed_stream, land_feed_files
from marketlens.sources.tick_store import scan_tick_store
from marketlens.streaming.ingest import read_store, tick_writer
from marketlens.streaming.sinks import run_available

OLD = '{"Date":"2024-01-02","Ticker":"OLD","Close":1.5,"seq":-1}'  # a tick made up for the test


@pytest.fixture
def started(spark, sf001):
    """A store with one earlier file and the first half of a feed of two arrivals."""
    base = work_dir(spark, "existing-store-test")
    spark.createDataFrame([(OLD,)], "line string").write.text(f"{base}/store")
    messages = inputs.messages(spark, sf001)
    half = messages.select(F.percentile_approx("seq", 0.5)).first()[0]
    land_feed_files(messages.where(F.col("seq") <= half), f"{base}/landing", 1)

    def ingest(checkpoint="checkpoint"):
        stream = feed_stream(spark, f"{base}/landing", max_files_per_trigger=1)
        run_available(tick_writer(stream, f"{base}/store", f"{base}/{checkpoint}"), spark)

    ingest()
    land_feed_files(messages.where(F.col("seq") > half), f"{base}/landing", 1)
    return base, ingest, messages


def rows(ticks):
    return sorted(str(r.seq) for r in ticks.select("seq").collect())


def test_earlier_files_stay_readable_after_restarts(spark, started):
    base, ingest, messages = started
    ingest()
    ingest()
    assert rows(read_store(spark, f"{base}/store")) == sorted(["-1", *rows(messages)])
    assert scan_tick_store(spark, f"{base}/store").where("Ticker = 'OLD'").count() == 1


def test_a_crash_before_the_commit_repeats_nothing(spark, started):
    base, ingest, messages = started
    store = f"{base}/store".removeprefix("file:")
    before = {f for f in os.listdir(store) if f.startswith("part-")}
    blocked = os.path.join(store, "_spark_metadata", "1")
    os.mkdir(blocked)  # the second batch writes its files but cannot log them
    with pytest.raises(Exception):
        ingest()
    left = {f for f in os.listdir(store) if f.startswith("part-")} - before
    os.rmdir(blocked)
    ingest()
    assert left, "the failed batch should leave files behind"
    assert rows(read_store(spark, f"{base}/store")) == sorted(["-1", *rows(messages)])


def test_a_second_checkpoint_is_refused(started):
    with pytest.raises(RuntimeError, match="another checkpoint"):
        started[1]("new-checkpoint")
