"""Redelivered copies and price versions over several micro-batches, in and out of order."""

from pyspark.sql import functions as F

from marketlens.plans.inputs import messages
from marketlens.session import work_dir
from marketlens.sources.feed import feed_stream, land_feed_files
from marketlens.streaming.live import LIVE_LATEST_BARS_SQL
from marketlens.streaming.redelivery import BUCKET_POSITIONS, FirstCopies
from marketlens.streaming.revisions import BAR_REVISIONS_SQL, RevisionKeeper, price_versions, prices_as_of, revisions_writer
from marketlens.streaming.sinks import run_available

from compare import duck, same_rows


def numbered(spark, first, last):
    """Invented records whose value is their own number."""
    return spark.range(first, last).select(F.col("id").alias("seq"), F.lit("bar_feed").alias("topic"), F.lit(0).alias("shard"),
                                           F.col("id").alias("msg_offset"), F.col("id").cast("string").alias("value"))


def test_copies_go_however_late_and_a_retry_changes_nothing(spark):
    copies = FirstCopies(work_dir(spark, "copies-test"), compact_every=2)
    end = 2 * BUCKET_POSITIONS
    batches = [numbered(spark, 1, end), numbered(spark, end - 9, end + 10), numbered(spark, 1, 100), numbered(spark, 0, end + 11)]
    for n, batch in enumerate(batches):
        copies(batch.union(batch), n)
        copies(batch, n)  # as after a crash before the commit
    assert [r[0] for r in copies.read(spark).orderBy("seq").select("seq").collect()] == list(range(end + 11))
    counts = copies.messages.versions(spark).groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in counts} == {0: end - 1, 1: 10, 3: 2}


def test_full_stretches_keep_no_bits(spark):
    copies = FirstCopies(work_dir(spark, "copies-test"), "msg_offset", ("topic", "shard"))
    copies(numbered(spark, 1, 2 * BUCKET_POSITIONS + 5), 0)
    kept = copies.seen.latest(spark, copies.keys, "topic string, shard int, bucket long, bits binary").orderBy("bucket").collect()
    assert [r.bits is None for r in kept] == [True, True, False]


def test_shards_number_their_messages_apart(spark):
    copies = FirstCopies(work_dir(spark, "copies-test"), "msg_offset", ("topic", "shard"))
    one = numbered(spark, 0, 10)
    copies(one, 0)
    copies(one.withColumn("shard", F.lit(1)), 1)
    assert copies.read(spark).count() == 20


def test_versions_do_not_depend_on_arrival(spark, data_root):
    folder, base = f"{data_root}/sf0.01", work_dir(spark, "revisions-test")
    shuffled = messages(spark, folder).withColumn("part", F.xxhash64("seq") % 3)
    for part in (-2, -1, 0, 1, 2):
        land_feed_files(shuffled.where(F.col("part") == part).drop("part"), f"{base}/landing", 1)
    keeper = RevisionKeeper(f"{base}/out", compact_every=2)
    run_available(revisions_writer(feed_stream(spark, f"{base}/landing", max_files_per_trigger=1), keeper, f"{base}/checkpoint"), spark)
    found = keeper.read(spark)
    assert same_rows([tuple(r) for r in found.collect()], duck(folder).sql(BAR_REVISIONS_SQL).fetchall()) is None
    now = [tuple(r) for r in prices_as_of(found, 1 << 62).collect()]
    assert same_rows(now, duck(folder).sql(f"SELECT Ticker, Date, Open, High, Low, Close FROM ({LIVE_LATEST_BARS_SQL})").fetchall()) is None


def test_prices_that_come_back_are_a_new_version(spark):
    closes = [5.0, 5.0, None, None, 5.0, 6.0]  # invented
    rows = [("AAA", i, c) for i, c in enumerate(closes)]
    records = spark.createDataFrame(rows, "Ticker string, seq long, Close double").selectExpr(
        "Ticker", "date'2024-01-02' AS Date", "seq", "timestamp'2026-07-06 13:30:00' AS ingest_ts",
        "CAST(null AS double) AS Open", "CAST(null AS double) AS High", "CAST(null AS double) AS Low", "Close")
    for block in (1, 2, 100):
        found = price_versions(records, block).orderBy("version").collect()
        assert [(r.version, r.Close, r.from_seq, r.to_seq) for r in found] == [(1, 5.0, 0, 2), (2, None, 2, 4), (3, 5.0, 4, 5), (4, 6.0, 5, None)]
