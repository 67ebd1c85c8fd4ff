"""SQL building blocks for DuckDB restatements of the jobs.

Each job whose result can be stated in plain SQL carries a constant named
for what it computes, built from these blocks.  They read the tables as
DuckDB views named after them and are used to check the Spark jobs.
"""

ISO_DATE_RE = r"\d{4}-\d{2}-\d{2}"
ISO_DATETIME_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?"
ZONE_RE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def trade_date_sql(x: str) -> str:
    """UTC trade date of a text column, null when unparseable."""
    instant = (f"try_cast(CASE WHEN regexp_matches({x}, '{ZONE_RE}') THEN {x} ELSE {x} || 'Z' END"
               f" AS TIMESTAMPTZ)")
    return (f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE_RE}') THEN try_cast({x} AS DATE)"
            f" WHEN regexp_full_match({x}, '{ISO_DATETIME_RE}') THEN"
            f" CAST(DATE '1970-01-01' + CAST(floor(epoch_us({instant}) / 86400000000.0) AS INTEGER) AS DATE)"
            f" END)")


def iso_date_sql(x: str) -> str:
    """A ``YYYY-MM-DD`` text as a date, else null."""
    return f"(CASE WHEN regexp_full_match({x}, '{ISO_DATE_RE}') THEN try_cast({x} AS DATE) END)"


def nan_null_sql(x: str) -> str:
    """NaN as null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


TYPED_BARS_CTE = f"""bars AS (
  SELECT {trade_date_sql('Date')} AS Date, Ticker, Company_Name, Sector, Industry,
         {nan_null_sql('Open')} AS Open, {nan_null_sql('High')} AS High, {nan_null_sql('Low')} AS Low,
         {nan_null_sql('Close')} AS Close, {nan_null_sql('Adj_Close')} AS Adj_Close, Volume
  FROM daily_bars)"""


def json_double_sql(j: str, field: str) -> str:
    """A JSON number field as a double; any other JSON type is null."""
    return (f"(CASE WHEN json_type({j}, '$.\"{field}\"') IN ('DOUBLE','UBIGINT','BIGINT')"
            f" THEN CAST(json_extract({j}, '$.\"{field}\"') AS DOUBLE) END)")


def json_long_sql(j: str, field: str) -> str:
    """A JSON integer field as a bigint; any other JSON type is null."""
    return (f"(CASE WHEN json_type({j}, '$.\"{field}\"') IN ('UBIGINT','BIGINT')"
            f" THEN CAST(json_extract({j}, '$.\"{field}\"') AS BIGINT) END)")


def json_text_sql(j: str, field: str) -> str:
    """A JSON string field as text; any other JSON type is null."""
    return (f"(CASE WHEN json_type({j}, '$.\"{field}\"') = 'VARCHAR'"
            f" THEN json_extract_string({j}, '$.\"{field}\"') END)")


def json_object_sql(text: str) -> str:
    """The text as JSON when it is one JSON object, else null."""
    return (f"(CASE WHEN {text} IS NOT NULL AND json_valid({text}) AND json_type(CAST({text} AS JSON)) = 'OBJECT'"
            f" THEN CAST({text} AS JSON) END)")


DECODED_MESSAGES_CTE = f"""msg_text AS (
  SELECT *, {json_object_sql('decode(value)')} AS j FROM bar_messages),
decoded AS (
  SELECT seq, shard, msg_offset, ingest_ts, value,
         {json_text_sql('j', 'Date')} AS Date_text,
         {json_text_sql('j', 'Ticker')} AS Ticker,
         {json_text_sql('j', 'Sector')} AS Sector,
         {json_double_sql('j', 'Open')} AS Open, {json_double_sql('j', 'High')} AS High,
         {json_double_sql('j', 'Low')} AS Low, {json_double_sql('j', 'Close')} AS Close,
         {json_long_sql('j', 'Volume')} AS Volume
  FROM msg_text),
live_ticks AS (
  SELECT {iso_date_sql('Date_text')} AS Date, * EXCLUDE (Date_text) FROM decoded
  WHERE Ticker IS NOT NULL AND {iso_date_sql('Date_text')} IS NOT NULL),
current_live AS (
  SELECT * FROM live_ticks
  QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY seq DESC) = 1)"""


STORE_TICKS_CTE = f"""store_text AS (
  SELECT *, {json_object_sql('line')} AS j FROM tick_lines WHERE committed),
store_parsed AS (
  SELECT file_name, line_no, batch_id, j,
         {json_text_sql('j', 'Date')} AS Date_text,
         {iso_date_sql(json_text_sql('j', 'Date'))} AS Date,
         {json_text_sql('j', 'Ticker')} AS Ticker,
         {json_double_sql('j', 'Open')} AS Open, {json_double_sql('j', 'High')} AS High,
         {json_double_sql('j', 'Low')} AS Low, {json_double_sql('j', 'Close')} AS Close,
         {json_long_sql('j', 'Volume')} AS Volume, {json_long_sql('j', 'seq')} AS seq,
         try_cast({json_text_sql('j', 'ingest_ts')} AS TIMESTAMPTZ) AS ingest_ts
  FROM store_text),
store_ticks AS (
  SELECT Date, Ticker, Open, High, Low, Close, Volume, seq, ingest_ts FROM store_parsed WHERE Date IS NOT NULL)"""


ROLLUP_CTE = f"""{TYPED_BARS_CTE},
rollup AS (
  SELECT Date AS Date_Only, Sector, avg(Close) AS Avg_Close_Price, CAST(sum(Volume) AS BIGINT) AS Total_Volume
  FROM bars GROUP BY ALL)"""


def merged_series_sql(live: str) -> str:
    """History before 2024 with the rows of ``live`` over it, one bar per ticker and date, as ``series``."""
    return f"""both_sides AS (
  SELECT Ticker, Date, Open, High, Low, Close, Volume, false AS is_live, CAST(NULL AS BIGINT) AS seq
  FROM bars WHERE Ticker IS NOT NULL AND Date < DATE '2024-01-01'
  UNION ALL
  SELECT Ticker, Date, Open, High, Low, Close, Volume, true AS is_live, seq
  FROM {live} WHERE Ticker IS NOT NULL),
series AS (
  SELECT * FROM both_sides
  QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY is_live DESC, seq DESC NULLS LAST,
      Close DESC NULLS LAST, Volume DESC NULLS LAST, Open DESC NULLS LAST, High DESC NULLS LAST,
      Low DESC NULLS LAST) = 1)"""


SERIES_CTE = f"""{TYPED_BARS_CTE},
{STORE_TICKS_CTE},
{merged_series_sql('store_ticks')}"""


def period_stats_sql(rows: str, group: str = "") -> str:
    """First open, last close, volume and change per (group, Ticker, Company_Name)."""
    g = f"{group}, " if group else ""
    return f"""(SELECT {g}Ticker, Company_Name, Open_Start, Close_End, Total_Volume,
         CASE WHEN Open_Start = 0 THEN NULL ELSE (Close_End - Open_Start) / Open_Start * 100 END AS Pct_Change
  FROM (SELECT {g}Ticker, Company_Name,
           first(Open ORDER BY Date ASC, Open ASC) FILTER (WHERE Open IS NOT NULL) AS Open_Start,
           first(Close ORDER BY Date DESC, Close DESC) FILTER (WHERE Close IS NOT NULL) AS Close_End,
           CAST(coalesce(sum(Volume), 0) AS BIGINT) AS Total_Volume
        FROM {rows} WHERE Ticker IS NOT NULL AND Company_Name IS NOT NULL
        GROUP BY ALL))"""


def top_k_sql(stats: str, group: str = "", k: int = 10, keys: str = "Ticker, Company_Name") -> str:
    """The k highest changes per group (nulls last, ties by keys) with a 1-based rank."""
    part = f"PARTITION BY {group} " if group else ""
    return f"""(SELECT *, CAST(row_number() OVER ({part}ORDER BY Pct_Change DESC NULLS LAST, {keys}) AS INTEGER) AS rank
  FROM {stats} QUALIFY rank <= {k})"""
