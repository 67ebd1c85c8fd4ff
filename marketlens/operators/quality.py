"""Data-quality reports over the raw and typed bar file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import trade_date
from marketlens.functions.numbers import nan_to_null
from marketlens.schemas import PRICE_FIELDS
from marketlens.sources.bars import BAR_COLUMNS


def duplicate_bars(raw: DataFrame) -> DataFrame:
    """Ticker-days held by more than one row, with how many distinct versions.

    ``variants`` counts distinct rows over the 11 source columns (raw Date text
    included, null equal to null, NaN equal to NaN).  Two aggregations: first
    per distinct source row, then per ticker-day.
    """
    dated = raw.withColumn("_day", trade_date(F.col("Date"))).where(
        F.col("Ticker").isNotNull() & F.col("_day").isNotNull())
    close = F.when(~F.isnan("Close"), F.col("Close"))
    versions = (dated.groupBy("_day", *BAR_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("n"), F.min(close).alias("cmin"), F.max(close).alias("cmax")))
    per_day = (versions.groupBy("Ticker", "_day")
                       .agg(F.sum("n").cast("long").alias("rows"),
                            F.count(F.lit(1)).cast("long").alias("variants"),
                            F.min("cmin").alias("close_min"),
                            F.max("cmax").alias("close_max")))
    return (per_day.where(F.col("rows") > 1)
                   .select("Ticker", F.col("_day").alias("Date"), "rows", "variants", "close_min", "close_max"))


def company_name_variants(raw: DataFrame) -> DataFrame:
    """Tickers whose non-null company name text varies; most frequent name, ties smallest."""
    counts = (raw.groupBy("Ticker", "Company_Name").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("Ticker").isNotNull()))
    named = F.col("Company_Name").isNotNull()
    top = F.min(F.when(named, F.struct((-F.col("n")).alias("neg_n"), F.col("Company_Name"))))
    per_ticker = counts.groupBy("Ticker").agg(
        F.count_if(named).cast("long").alias("names"),
        F.sum("n").cast("long").alias("rows"),
        top["Company_Name"].alias("top_name"))
    return per_ticker.where(F.col("names") > 1)


def date_rejects(raw: DataFrame) -> DataFrame:
    """Raw Date texts that give no trade date: rows and distinct tickers per text."""
    bad = raw.where(trade_date(F.col("Date")).isNull())
    per_ticker = bad.groupBy("Date", "Ticker").agg(F.count(F.lit(1)).alias("n"))
    return per_ticker.groupBy("Date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("Ticker").cast("long").alias("tickers"))


def ticker_coverage(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last trade date, all rows and distinct dated days."""
    per_day = (bars.where(F.col("Ticker").isNotNull())
                   .groupBy("Ticker", "Date").agg(F.count(F.lit(1)).alias("n")))
    return per_day.groupBy("Ticker").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.sum("n").cast("long").alias("rows"),
        F.count("Date").cast("long").alias("dates"))


def bar_faults(raw: DataFrame) -> DataFrame:
    """Raw bars with ``reason``: why a bar cannot be drawn as a candle, or null if it can."""
    prices = [nan_to_null(F.col(c)) for c in PRICE_FIELDS]
    open_, high, low, close = prices
    reason = (F.when(trade_date(F.col("Date")).isNull(), "no_date")
               .when(reduce(Column.__or__, [p.isNull() for p in prices]), "no_price")
               .when(F.least(*prices) <= 0, "not_positive")
               .when((high < F.greatest(open_, low, close)) | (low > F.least(open_, close)), "bad_range"))
    return raw.withColumn("reason", reason)
