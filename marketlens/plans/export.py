"""Backfill of the message feed from the bar file (its own entry point).

Every bar dated 2024 to 2026 becomes one JSON message keyed by ticker.
Messages are range-partitioned on (key, Date) and sorted inside each
partition, so date order holds within every key across the written files in
partition order, and a hot ticker spreads over several tasks.

    python -m marketlens.plans.export --bars BARS --out FOLDER
"""

from __future__ import annotations

import argparse
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import iso_date, year_range
from marketlens.functions.payload import decode_fields, encode_bar
from marketlens.operators.series import keep_winner
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import STORE_TICKS_CTE, TYPED_BARS_CTE
from marketlens.schemas import BAR_SCHEMA, TICK_SCHEMA
from marketlens.session import build_session, work_dir
from marketlens.sources.bars import load_bars


def bar_messages(bars: DataFrame, years=(2024, 2026)) -> DataFrame:
    """``key`` (ticker), ``value`` (JSON text) and ``Date`` for bars in the year range.

    The year test is a date range so it stays a plain comparison.
    """
    kept = bars.where(year_range("Date", years[0], years[1]))
    value = encode_bar(F.col("Date"), {c: F.col(c) for c in kept.columns})
    return kept.select(F.col("Ticker").alias("key"), value.alias("value"), F.col("Date"))


def in_key_order(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages range-partitioned on (key, Date) and sorted within each partition."""
    n = partitions or messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return messages.repartitionByRange(int(n), "key", "Date").sortWithinPartitions("key", "Date")


def with_ids(messages: DataFrame) -> DataFrame:
    """Messages with an ``id`` that is the same each time they are published.

    It is made of the message itself and, as the bar file repeats rows, of the copy's
    number.  Equal messages are counted first, so the order of the rows does not matter.
    """
    counted = messages.groupBy("key", "value", "Date").agg(F.count(F.lit(1)).alias("copies"))
    numbered = counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    text = F.to_json(F.struct("key", "value", "copy"))
    return numbered.select("key", "value", "Date", F.sha2(text.cast("binary"), 256).alias("id"))


def publish(messages: DataFrame, folder: str) -> str:
    """Add messages with ids to a message folder; after a run that failed, publish them all again."""
    in_key_order(messages).write.mode("append").parquet(folder)
    return folder


def published_ticks(messages: DataFrame) -> DataFrame:
    """The ticks of published messages, each once however often it was published."""
    once = messages.dropDuplicates(["id"]).select("key", decode_fields(F.col("value"), TICK_SCHEMA).alias("tick"))
    return once.select(F.col("key").alias("Ticker"), iso_date("tick.Date").alias("Date"),
                       *[f"tick.{c}" for c in ("Open", "High", "Low", "Close", "Volume")])


def write_message_folder(messages: DataFrame, folder: str) -> str:
    """Write messages to a folder in key and date order."""
    in_key_order(messages).write.mode("overwrite").parquet(folder)
    return folder


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send the messages to a Kafka topic keyed by ticker (needs the Kafka connector).

    Each ticker is sent by one task, so its dates arrive in order.  A header holds the
    message's id, by which readers drop what was sent again after a failure.
    """
    header = F.struct(F.lit("id").alias("key"), F.col("id").cast("binary").alias("value"))
    (with_ids(messages).repartition("key").sortWithinPartitions("key", "Date")
        .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.array(header).alias("headers"))
        .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def export_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill written to a message folder and read back."""
    folder = write_message_folder(bar_messages(inputs.bars(spark, data_dir)), work_dir(spark, "messages"))
    return spark.read.parquet(folder)


def missing_bars(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """The bars of 2024 to 2026, one per ticker and date, that no tick covers."""
    wanted = keep_winner(bars.where(year_range("Date", 2024, 2026) & F.col("Ticker").isNotNull()),
                         rank_fields=("Close", "Volume", "Open", "High", "Low"),
                         carry=("Company_Name", "Sector", "Industry", "Adj_Close"))
    return wanted.join(ticks.select("Ticker", "Date").distinct(), ["Ticker", "Date"], "left_anti")


def series_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars that the live store lacks, sent again as messages so that charts have no holes."""
    out = work_dir(spark, "gap-backfill")
    missing_bars(inputs.bars(spark, data_dir), inputs.live_ticks(spark, data_dir)).write.parquet(f"{out}/bars")
    missing = spark.read.schema(BAR_SCHEMA).parquet(f"{out}/bars")
    write_message_folder(bar_messages(missing), f"{out}/messages")
    return missing.select("Ticker", "Date", "Open", "High", "Low", "Close", "Volume")


# DuckDB restatement, used to check the job.
SERIES_GAP_BACKFILL_SQL = f"""WITH {TYPED_BARS_CTE},
{STORE_TICKS_CTE}
SELECT Ticker, Date, Open, High, Low, Close, Volume
FROM bars b ANTI JOIN store_ticks s ON b.Ticker = s.Ticker AND b.Date = s.Date
WHERE Ticker IS NOT NULL AND Date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY Close DESC NULLS LAST, Volume DESC NULLS LAST,
                           Open DESC NULLS LAST, High DESC NULLS LAST, Low DESC NULLS LAST) = 1"""


def main(argv=None) -> None:
    """Command-line entry point of the backfill."""
    p = argparse.ArgumentParser(description="Export 2024-2026 bars as feed messages.")
    p.add_argument("--bars", required=True)
    p.add_argument("--out", help="message folder")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="bar_feed")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    a = p.parse_args(argv)
    spark = build_session("export-messages")
    msgs = bar_messages(load_bars(spark, a.bars, a.format))
    if a.kafka_servers:
        publish_to_kafka(msgs, a.kafka_servers, a.topic)
    else:
        write_message_folder(msgs, a.out)


if __name__ == "__main__":
    main()
