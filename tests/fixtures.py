"""Small bar and message tables built by the tests (all values invented)."""

from marketlens.schemas import MESSAGE_SCHEMA, RAW_BAR_SCHEMA

# Invented bars: gaps, a null open and close, a zero open, a null sector and
# company, and a volume that sits one share below the billion tier.
BARS = [
    ("2023-12-28", "AAA", "Alpha", "Tech", "Software", 10.0, 12.0, 9.0, 11.0, 11.0, 600000),
    ("2023-12-29", "AAA", "Alpha", "Tech", "Software", 11.0, 13.0, 10.0, 12.0, 12.0, 400000),
    ("2024-01-02", "AAA", "Alpha", "Tech", "Software", 12.0, 16.0, 12.0, 15.0, 15.0, 125000),
    ("2023-12-28", "BBB", "Beta", "Tech", "Hardware", None, 42.0, 39.0, 41.0, 41.0, 1000000000),
    ("2023-12-29", "BBB", "Beta", "Tech", "Hardware", 40.0, 41.0, 29.0, 30.0, 30.0, 500000000),
    ("2024-01-02", "BBB", "Beta", "Tech", "Hardware", 30.0, 31.0, 28.0, None, None, None),
    ("2023-12-29", "CCC", "Gamma", "Energy", "Oil", 20.0, 21.0, 19.0, 20.0, 20.0, 999999),
    ("2024-01-02", "DDD", "Delta", "Energy", "Gas", 0.0, 5.0, 0.0, 5.0, 5.0, 999999999),
    ("2024-01-02", "EEE", None, None, None, 8.0, 9.0, 7.0, 9.0, 9.0, 100),
]


def bars_df(spark, rows=BARS):
    return spark.createDataFrame(rows, RAW_BAR_SCHEMA)


def write_bars(spark, folder, rows=BARS):
    bars_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/daily_bars.parquet")


# Invented feed records: an empty-string price, a float volume, a late older
# date, a lower-case field name, and a payload that is not JSON.
MESSAGES = [
    '{"Date":"2024-01-02","Ticker":"AAA","Sector":"Tech","Open":12.0,"Close":15.0,"Volume":125000}',
    '{"Date":"2024-01-03","Ticker":"AAA","Open":"","Close":16.0,"Volume":10}',
    '{"Date":"2024-01-02","Ticker":"AAA","Open":12.0,"Close":14.0,"Volume":10.0}',
    '{"Date":"2023-12-29","Ticker":"AAA","Close":12.5}',
    '{"date":"2024-01-04","Ticker":"AAA"}',
    'not json',
]


def messages_df(spark, payloads=MESSAGES, start_ts="2026-07-06 13:30:00"):
    import datetime as dt
    t0 = dt.datetime.fromisoformat(start_ts)
    rows = [(i + 1, "bar_feed", 0, i, None, p.encode() if p is not None else None, t0 + dt.timedelta(seconds=i))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
