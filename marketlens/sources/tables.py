"""Reading the named Parquet tables of a data folder with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from marketlens import schemas
from marketlens.session import use_utc

DECLARED = {
    "daily_bars": schemas.RAW_BAR_SCHEMA,
    "bar_messages": schemas.MESSAGE_SCHEMA,
    "tick_lines": schemas.TICK_LINE_SCHEMA,
    "dashboard_requests": schemas.REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame with the given schema."""
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 missing_ok: bool = False) -> DataFrame:
    """Read Parquet with a declared schema; a missing path may give an empty table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if missing_ok and schema is not None and "PATH_NOT_FOUND" in str(exc):
            return empty(spark, schema)
        raise


def read_table(spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """One named table of a data folder, typed by its declared schema."""
    use_utc(spark)
    return read_parquet(spark, table_path(data_dir, name), DECLARED.get(name), missing_ok)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; its content is not read."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """When the files of a table last changed, in microseconds, and how many bytes they hold."""
    files = spark.read.format("binaryFile").load(path)
    return tuple(files.agg(F.max(F.unix_micros("modificationTime")), F.sum("length")).first())
