"""The bar file: raw reads with a declared schema and the typed view.

The raw file keeps ``Date`` as text.  ``typed_bars`` turns it into the UTC
trade date (null when unparseable), keeps every row, copies text unchanged
(no trimming, ``NA`` stays text) and turns NaN prices into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.functions.dates import trade_date
from marketlens.functions.numbers import nan_to_null
from marketlens.schemas import BAR_SCHEMA, RAW_BAR_SCHEMA
from marketlens.session import use_utc
from marketlens.sources.tables import empty, read_parquet

BAR_COLUMNS = [f.name for f in RAW_BAR_SCHEMA.fields]
PRICE_COLUMNS = ("Open", "High", "Low", "Close", "Adj_Close")


def read_raw_bars(spark: SparkSession, path: str, fmt: str = "parquet",
                  missing_ok: bool = True) -> DataFrame:
    """Read a bar file (Parquet or headed CSV) with the declared raw schema.

    In CSV only an empty field is null, so a ticker literally named ``NA``
    survives.  A missing path gives no rows with the full schema.
    """
    use_utc(spark)
    if fmt == "parquet":
        return read_parquet(spark, path, RAW_BAR_SCHEMA, missing_ok)
    if fmt != "csv":
        raise ValueError(f"unsupported bar file format: {fmt}")
    try:
        return (spark.read.schema(RAW_BAR_SCHEMA)
                .option("header", "true")
                .option("nullValue", "")
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .csv(path))
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return empty(spark, RAW_BAR_SCHEMA)
        raise


def typed_bars(raw: DataFrame) -> DataFrame:
    """Raw bars with ``Date`` as the UTC trade date and NaN prices as null."""
    cols = [trade_date(F.col("Date")).alias("Date")]
    for name in BAR_COLUMNS[1:]:
        cols.append(nan_to_null(F.col(name)).alias(name) if name in PRICE_COLUMNS else F.col(name))
    return raw.select(*cols)


def load_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed bars from a bar file, one row per source row."""
    return typed_bars(read_raw_bars(spark, path, fmt))


def write_bar_table(bars: DataFrame, target: str) -> str:
    """Store typed bars, sorted by trade date, in the new folder ``target``.

    Parsing the date text is paid once.  Each file spans a short range of dates,
    so a filter on Date skips most of them by their statistics.
    """
    bars.orderBy("Date", "Ticker").write.parquet(target)
    return target


def read_bar_table(spark: SparkSession, target: str) -> DataFrame:
    """Typed bars from a typed bar table."""
    return spark.read.schema(BAR_SCHEMA).parquet(target).select(*BAR_COLUMNS)


def bars_in_range(bars: DataFrame, start, end) -> DataFrame:
    """Typed bars whose trade date lies in ``[start, end]``; null dates excluded."""
    return bars.where(F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
