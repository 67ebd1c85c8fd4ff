"""The message feed: decoding records and the stream source.

A feed record carries ``seq`` (arrival order, rising with the offset within a
shard), ``shard``, ``msg_offset``, ``key``, ``value`` (UTF-8 JSON bytes) and
``ingest_ts`` (broker time).  In production the feed is a Kafka topic; a
folder of Parquet files with the same columns stands in for it offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import iso_date
from marketlens.functions.numbers import nan_to_null
from marketlens.functions.payload import decode_fields, payload_text
from marketlens.schemas import MESSAGE_SCHEMA, TICK_SCHEMA
from marketlens.session import use_utc

TICK_FIELDS = [f.name for f in TICK_SCHEMA.fields]
TRANSPORT = ("seq", "shard", "msg_offset", "ingest_ts")


def decode_ticks(messages: DataFrame, keep=("seq", "ingest_ts")) -> DataFrame:
    """One row per record: the seven tick fields (``Date`` as text) plus ``keep``.

    Nothing is validated or dropped; works on batch and streaming frames.
    """
    parsed = messages.select(decode_fields(payload_text(F.col("value")), TICK_SCHEMA).alias("_d"), *keep)
    return parsed.select(*[F.col("_d")[name].alias(name) for name in TICK_FIELDS], *keep)


def dated_ticks(messages: DataFrame, keep=("seq", "ingest_ts"), extra_fields=()) -> DataFrame:
    """Decoded ticks with ``Date`` as a date; records without a Ticker or an
    ISO ``Date`` are dropped.  ``extra_fields`` are further text fields to take."""
    schema = T.StructType(list(TICK_SCHEMA.fields) + [T.StructField(n, T.StringType()) for n in extra_fields])
    parsed = messages.select(decode_fields(payload_text(F.col("value")), schema).alias("_d"), *keep)
    d = F.col("_d")
    cols = [iso_date(d["Date"]).alias("Date"), d["Ticker"].alias("Ticker")]
    cols += [nan_to_null(d[p]).alias(p) for p in ("Open", "High", "Low", "Close")]
    cols += [d["Volume"].alias("Volume")]
    cols += [d[name].alias(name) for name in extra_fields]
    return (parsed.select(*cols, *keep)
                  .where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull()))


def record_checks(messages: DataFrame, extra=()) -> DataFrame:
    """Transport columns plus the payload facts the quarantine rules need."""
    text = payload_text(F.col("value"))
    parsed = messages.select(
        *TRANSPORT, *extra,
        F.col("value").isNull().alias("null_value"),
        decode_fields(text, "Date string, Ticker string").alias("_d"))
    d = F.col("_d")
    return parsed.select(
        *TRANSPORT, *extra, "null_value", d.isNotNull().alias("is_object"),
        d["Date"].alias("raw_date"),
        iso_date(d["Date"]).alias("Date"),
        d["Ticker"].alias("Ticker"),
    )


def feed_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed records from a folder of Parquet files."""
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def feed_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream of the ``bar_messages`` table of a data folder.

    The table may be one Parquet file or a folder of part files: a pattern that
    only its own name matches finds either.
    """
    return feed_stream(spark, f"{data_dir.rstrip('/')}/bar_messages.parque[t]")


def kafka_feed_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """A stream of feed records from a Kafka topic (needs the Kafka connector).

    ``startingOffsets`` applies to the first start only: a restart resumes from
    the checkpoint.
    """
    use_utc(spark)
    return feed_records(spark.readStream.format("kafka")
                        .option("kafka.bootstrap.servers", servers)
                        .option("subscribe", topic)
                        .option("startingOffsets", starting_offsets)
                        .load())


def feed_records(raw: DataFrame) -> DataFrame:
    """Topic records with the columns of the feed; the partition is the shard.

    ``seq`` ranks records by broker time in milliseconds, then partition, then
    offset, so the newest record of a ticker wins whichever partition it took.  It
    is unique for up to 1,024 partitions that each take up to 4,096 records a
    millisecond.
    """
    place = F.pmod("partition", F.lit(1 << 10)).cast("long") * (1 << 12) + F.pmod("offset", F.lit(1 << 12))
    return raw.select(
        (F.unix_millis("timestamp") * (1 << 22) + place).alias("seq"),
        F.col("topic"),
        F.col("partition").cast("int").alias("shard"),
        F.col("offset").alias("msg_offset"),
        F.col("key"),
        F.col("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def land_feed_files(messages: DataFrame, folder: str, files: int) -> str:
    """Add feed records to a landing folder as ``files`` Parquet files split by ``seq`` range.

    Replays a feed table as files arriving over time; existing files stay.
    """
    messages.repartitionByRange(files, "seq").write.mode("append").parquet(folder)
    return folder
