"""The tick store: a folder of JSON-lines files written by the ingest stream.

Only files the stream has committed count.  Reading the folder path (never a
file glob) makes Spark list files through the sink's ``_spark_metadata`` log,
so files of an unfinished batch are skipped.  The same rules apply to a table
of store lines that records each file's commit state.

A store may hold files from before its stream, which that log does not name.
They are noted beside the folder when the stream first starts, and readers take
them along.  What appears later without being in the log is never read.

A line must be one JSON object; other lines are dropped alone, never with
their file.  Fields are taken by exact name and a wrong-typed field is null.
Rows without an ISO ``Date`` are dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import iso_date
from marketlens.functions.numbers import nan_to_null
from marketlens.functions.payload import decode_fields
from marketlens.schemas import TICK_LINE_FIELDS, TICK_ROW_SCHEMA
from marketlens.sources.tables import empty, path_exists, read_parquet

TICK_COLUMNS = [f.name for f in TICK_ROW_SCHEMA.fields]


def committed_lines(tick_lines: DataFrame) -> DataFrame:
    """Lines of files whose batch reached the commit log."""
    return tick_lines.where(F.col("committed"))


def has_commit_log(spark: SparkSession, folder: str) -> bool:
    """Whether a stream has committed files to a store folder."""
    return path_exists(spark, f"{folder.rstrip('/')}/_spark_metadata")


def _notes(folder: str) -> tuple[str, str]:
    """Where the files from before the stream are noted, and where that is marked as done."""
    return f"{folder.rstrip('/')}_earlier_files", f"{folder.rstrip('/')}_earlier_noted"


def _noted(spark: SparkSession, folder: str) -> str | None:
    first = read_parquet(spark, _notes(folder)[1], "attempt string", missing_ok=True).agg(F.min("attempt")).first()
    return first[0]


def note_earlier_files(spark: SparkSession, folder: str) -> None:
    """Note which files a store holds before its stream first starts; later calls change nothing."""
    if _noted(spark, folder):
        return
    attempt, (files, done) = uuid.uuid4().hex, _notes(folder)
    if path_exists(spark, folder) and not has_commit_log(spark, folder):
        found = spark.read.format("binaryFile").load(folder).select(F.lit(attempt).alias("attempt"), "path")
        found.write.mode("append").parquet(files)
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(done)


def read_committed(spark: SparkSession, folder: str, read: Callable[[str | list[str]], DataFrame]) -> DataFrame | None:
    """What ``read`` makes of a store's committed files and of those from before its stream; None without any."""
    attempt, parts = _noted(spark, folder), []
    if attempt:
        noted = read_parquet(spark, _notes(folder)[0], "attempt string, path string", missing_ok=True)
        earlier = [r.path for r in noted.where(F.col("attempt") == attempt).collect()]  # a row per file, like any listing
        parts += [read(earlier)] if earlier else []
    if has_commit_log(spark, folder) if attempt else path_exists(spark, folder):
        parts.append(read(folder))
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed line of a store folder, as a ``line`` column."""
    lines = read_committed(spark, folder, spark.read.text)
    return spark.createDataFrame([], "line string") if lines is None else lines.withColumnRenamed("value", "line")


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """All lines parsed, before any row is dropped; adds ``is_object``.

    The line is parsed once into a struct column and expanded in a second
    projection, so each line is parsed once rather than once per field.
    """
    text = F.col(line_col)
    parsed = lines.select(*[F.col(c) for c in keep], decode_fields(text, TICK_LINE_FIELDS).alias("_d"))
    d = F.col("_d")
    return parsed.select(
        *[F.col(c) for c in keep],
        d.isNotNull().alias("is_object"),
        d["Date"].alias("raw_date"),
        iso_date(d["Date"]).alias("Date"),
        d["Ticker"].alias("Ticker"),
        nan_to_null(d["Open"]).alias("Open"),
        nan_to_null(d["High"]).alias("High"),
        nan_to_null(d["Low"]).alias("Low"),
        nan_to_null(d["Close"]).alias("Close"),
        d["Volume"].alias("Volume"),
        d["seq"].alias("seq"),
        d["ingest_ts"].try_cast("timestamp").alias("ingest_ts"),
    )


def ticks_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Dated ticks from store lines, repeats kept."""
    return parse_lines(lines, line_col).where(F.col("Date").isNotNull()).select(*TICK_COLUMNS)


def scan_tick_store(spark: SparkSession, folder: str) -> DataFrame:
    """The committed, dated ticks of a store folder."""
    return ticks_from_lines(read_store_lines(spark, folder))


def scan_tick_lines(tick_lines: DataFrame) -> DataFrame:
    """The committed, dated ticks of a table of store lines."""
    return ticks_from_lines(committed_lines(tick_lines))


def bad_lines(tick_lines: DataFrame) -> DataFrame:
    """Committed lines the readers drop: ``not_json`` or ``no_date``."""
    parsed = parse_lines(committed_lines(tick_lines), keep=("file_name", "line_no", "batch_id"))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
               .when(F.col("Date").isNull(), F.lit("no_date")))
    return (parsed.select("file_name", "line_no", "batch_id", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def empty_ticks(spark: SparkSession) -> DataFrame:
    """An empty frame of store ticks."""
    return empty(spark, TICK_ROW_SCHEMA)


def file_health(tick_lines: DataFrame) -> DataFrame:
    """Per store file: its batch, commit state, lines, and how many pass or are dropped."""
    parsed = parse_lines(tick_lines, keep=("file_name", "batch_id", "committed"))
    not_json = ~F.col("is_object")
    no_date = F.col("is_object") & F.col("Date").isNull()
    return parsed.groupBy("file_name").agg(
        F.max("batch_id").alias("batch_id"),
        F.bool_and("committed").alias("committed"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("Date").isNotNull()).cast("long").alias("dated"),
        F.count_if(not_json).cast("long").alias("not_json"),
        F.count_if(no_date).cast("long").alias("no_date"))
