"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value in the bar data; make it a SQL null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def pct_change(open_: Column, close: Column) -> Column:
    """``(close - open) / open * 100``; null when either is null or open is 0."""
    return F.try_divide(close - open_, open_) * F.lit(100)


def volume_billions(c: Column) -> Column:
    """Total volume in billions of shares."""
    return c / F.lit(1e9)
