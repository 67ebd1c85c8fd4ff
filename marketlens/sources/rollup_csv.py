"""The stored daily sector rollup as a headed CSV folder.

Writing keeps text exactly (leading and trailing spaces, case, accents): CSV
whitespace trimming is switched off, a null is an empty field and an empty
string is a quoted ``""``.  Reading uses the declared schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlens.schemas import ROLLUP_SCHEMA
from marketlens.sources.tables import empty

log = logging.getLogger(__name__)

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# On read, a quoted empty field comes back as this marker and is turned into
# "" afterwards, so that it stays apart from an empty (null) field.
EMPTY_MARKER = "\u0000empty\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    # Quoted fields may hold line breaks; the rollup is small, so reading
    # each file whole costs nothing.
    "multiLine": "true",
}


def write_rollup_csv(rollup: DataFrame, path: str) -> str:
    """Overwrite a headed CSV folder with the rollup."""
    rollup.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_rollup_with_fallback(rollup: DataFrame, primary: str, fallback: str | None) -> str:
    """Write to ``primary``; if that fails, log it and write ``fallback``. Returns the path used."""
    try:
        return write_rollup_csv(rollup, primary)
    except Exception as exc:  # any storage failure on the primary store
        if fallback is None:
            raise
        log.warning("rollup write to %s failed (%s); writing %s instead", primary, exc, fallback)
        return write_rollup_csv(rollup, fallback)


def export_sorted_csv(rollup: DataFrame, path: str) -> str:
    """One headed CSV file (a folder holding a single part) sorted by date then sector, nulls first.

    The rollup has a row per day and sector, so one task sorts and writes it.
    """
    (rollup.repartition(1)
           .sortWithinPartitions(F.asc_nulls_first("Date_Only"), F.asc_nulls_first("Sector"))
           .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path))
    return path


def read_rollup_csv(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Read a stored rollup folder with the declared types; missing gives no rows."""
    try:
        raw = spark.read.schema(ROLLUP_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return empty(spark, ROLLUP_SCHEMA)
        raise
    sector = F.col("Sector")
    return raw.withColumn("Sector", F.when(sector == F.lit(EMPTY_MARKER), F.lit("")).otherwise(sector))
