"""Declared schemas: every dataset is read with a schema, never inferred."""

from pyspark.sql import types as T

PRICE_FIELDS = ("Open", "High", "Low", "Close")

# The raw bar file as it arrives: Date is text and parsed later.
RAW_BAR_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Company_Name", T.StringType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("Industry", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Adj_Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

# Typed bars: Date is the UTC trade date.
BAR_SCHEMA = T.StructType(
    [T.StructField("Date", T.DateType())] + list(RAW_BAR_SCHEMA.fields[1:]))

# The seven tick fields carried by a feed message, by exact field name.
TICK_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

# A stored tick: the decoded fields plus the transport's order and time.
STORED_TICK_SCHEMA = T.StructType(list(TICK_SCHEMA.fields) + [
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# How a tick-store line is parsed: ingest_ts stays text until checked.
TICK_LINE_FIELDS = T.StructType(list(TICK_SCHEMA.fields) + [
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.StringType()),
])

# A tick as read back from the store, with a real trade date.
TICK_ROW_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# The feed as a table: one row per record received (a topic partition is a shard).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# One line of the tick-store folder, with the file's commit state.
TICK_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ROLLUP_SCHEMA = T.StructType([
    T.StructField("Date_Only", T.DateType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("Avg_Close_Price", T.DoubleType()),
    T.StructField("Total_Volume", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("view", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("chart", T.StringType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
])
