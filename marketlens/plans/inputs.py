"""Shared inputs of the jobs, derived from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.sectors import sector_daily
from marketlens.operators.series import price_series
from marketlens.sources.bars import read_bar_table, typed_bars
from marketlens.sources.tables import file_stamp, read_parquet, read_table, table_path
from marketlens.sources.tick_store import scan_tick_lines, scan_tick_store


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar file as stored (Date as text); a missing file gives no rows."""
    return read_table(spark, data_dir, "daily_bars", missing_ok=True)


BAR_TABLE_SETTING = "spark.marketlens.barTable"
STAMP_SCHEMA = "changed long, bytes long"


def stamp_path(table: str) -> str:
    """Where a finished bar table records the bar file that it was built from."""
    return f"{table}_source"


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars, parsed from the bar file.

    If the session setting ``spark.marketlens.barTable`` names a typed bar table
    (built by ``python -m marketlens.plans.bars``), they are read from there.  A
    table that was not finished, or whose bar file has changed since, is refused.
    """
    table = spark.conf.get(BAR_TABLE_SETTING, None)
    if not table:
        return typed_bars(raw_bars(spark, data_dir))
    built_from = read_parquet(spark, stamp_path(table), STAMP_SCHEMA, missing_ok=True).first()
    if built_from is None:
        raise RuntimeError(f"the bar table {table} was never finished: build a new one")
    if tuple(built_from) != file_stamp(spark, table_path(data_dir, "daily_bars")):
        raise RuntimeError(f"the bar file has changed since the bar table {table} was built: build a new one")
    return read_bar_table(spark, table)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table, one row per record received."""
    return read_table(spark, data_dir, "bar_messages")


def tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick store as a table of lines with their file's commit state."""
    return read_table(spark, data_dir, "tick_lines")


def live_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed, dated ticks of the tick store."""
    return scan_tick_lines(tick_lines(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard requests."""
    return read_table(spark, data_dir, "dashboard_requests")


def rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sector rollup over the whole bar file."""
    return sector_daily(bars(spark, data_dir))


def merged_series(spark: SparkSession, data_dir: str, tickers=None, store: str | None = None) -> DataFrame:
    """History before 2024 joined with the committed tick store: the folder ``store``, or the data folder's own table."""
    ticks = scan_tick_store(spark, store) if store else live_ticks(spark, data_dir)
    return price_series(bars(spark, data_dir), ticks, tickers)
