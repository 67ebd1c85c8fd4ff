"""Bar-file jobs: typed loads, ranges, data-quality reports, and the typed bar table.

Build the typed bar table once, and jobs whose session setting
``spark.marketlens.barTable`` names it read it instead of parsing the bar file::

    python -m marketlens.plans.bars --data DATA_FOLDER --target NEW_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbers import nan_to_null
from marketlens.operators import quality
from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import TYPED_BARS_CTE, nan_null_sql, trade_date_sql
from marketlens.schemas import PRICE_FIELDS
from marketlens.session import build_session, work_dir
from marketlens.sources.bars import bars_in_range as in_range
from marketlens.sources.bars import read_bar_table, typed_bars, write_bar_table
from marketlens.sources.tables import file_stamp, table_path


FAULTY_BAR_SCHEMA = "Date string, Ticker string, Open double, High double, Low double, Close double, reason string"


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars, one row per source row (a missing file gives no rows)."""
    return inputs.bars(spark, data_dir)


def build_bar_table(spark: SparkSession, data_dir: str, target: str) -> str:
    """Parse the bar file once into the new folder ``target``, sorted by trade date."""
    stamp = file_stamp(spark, table_path(data_dir, "daily_bars"))
    write_bar_table(typed_bars(inputs.raw_bars(spark, data_dir)), target)
    spark.createDataFrame([stamp], inputs.STAMP_SCHEMA).write.parquet(inputs.stamp_path(target))
    return target


def typed_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar file parsed once into a table sorted by trade date, read back.

    Every source row survives, so the table answers the same as parsing the bar
    file while letting date ranges skip files.
    """
    return read_bar_table(spark, build_bar_table(spark, data_dir, work_dir(spark, "bar-table")))


def bars_in_range(spark: SparkSession, data_dir: str, start="2024-01-02", end="2024-01-31") -> DataFrame:
    """Typed bars whose trade date lies in ``[start, end]`` (both included), repeats kept."""
    return in_range(inputs.bars(spark, data_dir), start, end)


def store_checked_bars(raw: DataFrame, checked: str, faulty: str) -> None:
    """Write the bars that can be drawn, typed, to ``checked`` and the others with their reason to ``faulty``."""
    judged = quality.bar_faults(raw)
    typed_bars(judged.where("reason is null")).write.parquet(checked)
    prices = [nan_to_null(F.col(c)).alias(c) for c in PRICE_FIELDS]
    judged.where("reason is not null").select("Date", "Ticker", *prices, "reason").write.parquet(faulty)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars set aside before the jobs use the file, each with the first fault found; the rest are stored typed."""
    out = work_dir(spark, "checked-bars")
    store_checked_bars(inputs.raw_bars(spark, data_dir), f"{out}/bars", f"{out}/faulty")
    return spark.read.schema(FAULTY_BAR_SCHEMA).parquet(f"{out}/faulty")


def duplicate_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days the bar file holds more than once: row count, distinct versions and close range."""
    return quality.duplicate_bars(inputs.raw_bars(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose company-name text varies (which splits them on the gainers board), with the most frequent name."""
    return quality.company_name_variants(inputs.raw_bars(spark, data_dir))


def bar_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Date texts that give no trade date, with how many rows and distinct tickers carry each."""
    return quality.date_rejects(inputs.raw_bars(spark, data_dir))


def main(argv=None) -> None:
    """Command-line entry point: build the typed bar table."""
    p = argparse.ArgumentParser(description="Build the typed bar table.")
    p.add_argument("--data", required=True, help="data folder holding daily_bars.parquet")
    p.add_argument("--target", required=True, help="new folder for the table")
    a = p.parse_args(argv)
    print(build_bar_table(build_session("bar-table"), a.data, a.target))


if __name__ == "__main__":
    main()


# DuckDB restatements, used to check the jobs.
LOAD_BARS_SQL = f"""WITH {TYPED_BARS_CTE} SELECT * FROM bars"""

TYPED_BAR_TABLE_SQL = LOAD_BARS_SQL

BARS_IN_RANGE_SQL = f"""WITH {TYPED_BARS_CTE}
SELECT * FROM bars WHERE Date BETWEEN DATE '2024-01-02' AND DATE '2024-01-31'"""

QUARANTINE_BAD_BARS_SQL = f"""WITH cleaned AS (
  SELECT Date, Ticker, {", ".join(f"{nan_null_sql(c)} AS {c}" for c in PRICE_FIELDS)}, {trade_date_sql('Date')} AS day
  FROM daily_bars),
judged AS (SELECT * EXCLUDE (day), CASE
    WHEN day IS NULL THEN 'no_date'
    WHEN Open IS NULL OR High IS NULL OR Low IS NULL OR Close IS NULL THEN 'no_price'
    WHEN Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0 THEN 'not_positive'
    WHEN High < Open OR High < Low OR High < Close OR Low > Open OR Low > Close THEN 'bad_range' END AS reason FROM cleaned)
SELECT * FROM judged WHERE reason IS NOT NULL"""

DUPLICATE_BAR_REPORT_SQL = f"""WITH dated AS (SELECT *, {trade_date_sql('Date')} AS day FROM daily_bars),
kept AS (SELECT * FROM dated WHERE Ticker IS NOT NULL AND day IS NOT NULL)
SELECT Ticker, day AS Date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (Date, Ticker, Company_Name, Sector, Industry, Open, High, Low, Close, Adj_Close, Volume)) AS BIGINT) AS variants,
       min(Close) FILTER (WHERE NOT isnan(Close)) AS close_min,
       max(Close) FILTER (WHERE NOT isnan(Close)) AS close_max
FROM kept GROUP BY Ticker, day HAVING count(*) > 1"""

COMPANY_NAME_VARIANTS_SQL = """WITH counts AS (
  SELECT Ticker, Company_Name, count(*) AS n FROM daily_bars WHERE Ticker IS NOT NULL GROUP BY ALL)
SELECT Ticker, CAST(count(Company_Name) AS BIGINT) AS names, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(Company_Name, (-n, Company_Name)) FILTER (WHERE Company_Name IS NOT NULL) AS top_name
FROM counts GROUP BY Ticker HAVING count(Company_Name) > 1"""

BAR_DATE_REJECTS_SQL = f"""SELECT Date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Ticker) AS BIGINT) AS tickers
FROM daily_bars WHERE {trade_date_sql('Date')} IS NULL GROUP BY Date"""
