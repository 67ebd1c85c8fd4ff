"""The streaming jobs read the feed table whether it is one file or a folder of part files."""

import pytest
from pyspark.sql import functions as F

from marketlens.functions.payload import decode_fields
from marketlens.plans.series import price_series
from marketlens.sources.bars import read_raw_bars
from marketlens.sources.feed import feed_records, feed_table_stream
from marketlens.sources.tables import read_table
from marketlens.streaming.ingest import tick_writer
from marketlens.streaming.live import live_latest_bars
from marketlens.streaming.rates import tick_rate
from marketlens.streaming.sinks import run_available


def test_part_files_give_the_rates_of_one_file(spark, sf001, tmp_path):
    read_table(spark, sf001, "bar_messages").repartition(3).write.parquet(str(tmp_path / "bar_messages.parquet"))
    one, parts = (sorted(map(tuple, tick_rate(spark, d).collect())) for d in (sf001, str(tmp_path)))
    assert one and one == parts


@pytest.mark.parametrize("payload", ["{'Open': 1.5}", '{"Open": NaN}', '{"Open": "NaN"}', '{"Open": "Infinity"}'])
def test_what_json_does_not_allow_is_null(spark, payload):
    frame = spark.createDataFrame([(payload,)], "t string")  # payloads made up for the test
    assert frame.select(decode_fields(F.col("t"), "Open double").Open).first()[0] is None


@pytest.mark.parametrize("payload, ticker, is_object", [
    ('{"Ticker": "A"}', "A", True), ('{"Ticker": 5}', None, True), ("{}", None, True), ('{"Ticker": "A"} x', None, False),
    ('{"Ticker": "A"}{"Ticker": "B"}', None, False), ('{"Ticker": "A"},{"Ticker": "B"}', None, False),
    ('{"Ticker": "A"},{}] x', None, False), ('{"Ticker": "A"},{"end": 1}]', None, False), ('[{"Ticker": "A"}]', None, False), ('{"Ticker": "A"', None, False), ("null", None, False), ("", None, False)])
def test_only_a_single_object_decodes_and_text_fields_need_text(spark, payload, ticker, is_object):
    frame = spark.createDataFrame([(payload,)], "t string")  # payloads made up for the test
    found = frame.select(decode_fields(F.col("t"), "Ticker string").alias("d")).first().d
    assert (found is not None, found and found.Ticker) == (is_object, ticker)


def test_the_newest_record_wins_across_partitions(spark):
    raw = spark.sql("""select 'bars' topic, p partition, o offset, cast(null as binary) key, cast('{}' as binary) value,
                       timestamp_millis(t) timestamp from values (7, 900L, 1000L), (2, 5L, 1001L), (2, 6L, 1001L) as x(p, o, t)""")
    assert [r.msg_offset for r in feed_records(raw).orderBy("seq").collect()] == [900, 5, 6]


def test_ingested_messages_reach_the_price_series(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    run_available(tick_writer(feed_table_stream(spark, sf001), store, str(tmp_path / "checkpoint")), spark)
    live = price_series(spark, sf001, store=store).where("is_live").select("Ticker", "Date", "Close", "seq")
    current = live_latest_bars(spark, sf001).select("Ticker", "Date", "Close", "seq")
    assert live.count() > 0 and sorted(map(repr, live.collect())) == sorted(map(repr, current.collect()))


def test_a_quoted_name_with_quotes_and_a_comma_survives(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text('Date,Ticker,Company_Name,Sector,Industry,Open,High,Low,Close,Adj_Close,Volume\n'
                    '2024-01-02,ABCD,"The ""Best"", Inc",Energy,Oil,1,2,1,2,2,100\n')
    row = read_raw_bars(spark, str(path), "csv").first()
    assert (row.Company_Name, row.Sector, row.Volume) == ('The "Best", Inc', "Energy", 100)
