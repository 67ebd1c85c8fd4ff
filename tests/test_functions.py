"""Column functions on small hand-built inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import iso_date, trade_date
from marketlens.functions.labels import pct_label, volume_label
from marketlens.functions.numbers import nan_to_null, pct_change


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02 00:00:00+00:00", dt.date(2024, 1, 2)),
    ("2024-01-02", dt.date(2024, 1, 2)),
    ("2024-01-02T00:00:00Z", dt.date(2024, 1, 2)),
    ("2023-12-31 19:00:00-05:00", dt.date(2024, 1, 1)),
    ("2023-12-31 23:00:00-05:00", dt.date(2024, 1, 1)),
    ("2024-05-02 03:30:00+05:30", dt.date(2024, 5, 1)),
    ("2024-01-02T10:00:00", dt.date(2024, 1, 2)),
    ("n/a", None), ("2021-13-45", None), ("#VALUE!", None), ("", None), ("  ", None),
    (None, None), ("junk", None), ("2024-02-30", None), ("2024", None),
    ("2024-01-01 22:00:00-03:30", dt.date(2024, 1, 2)), ("2024-01-02T23:59:59.999999+00:00", dt.date(2024, 1, 2)),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-01-02T00:30:00+01:00", dt.date(2024, 1, 1)),
])
def test_trade_date(spark, text, expected):
    got = one_col(spark, [text], "string").select(trade_date(F.col("x"))).first()[0]
    assert got == expected


def test_trade_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2024-01-02T02:00:00Z", "2024-01-02"], "string").select(
            trade_date(F.col("x"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [dt.date(2024, 1, 2), dt.date(2024, 1, 2)]


def test_iso_date_is_strict(spark):
    rows = one_col(spark, ["2024-01-02", "2024-01-02 00:00:00", "2024-1-2", None], "string").select(
        iso_date(F.col("x"))).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 1, 2), None, None, None]


@pytest.mark.parametrize("value,label", [
    (2.675, "+2.67%"), (-0.001, "-0.00%"), (1234.5, "+1234.50%"), (1.125, "+1.12%"),
    (0.0, "0.00%"), (50.0, "+50.00%"), (-25.0, "-25.00%"), (None, None),
])
def test_pct_label_rounds_half_even_on_binary_value(spark, value, label):
    assert one_col(spark, [value], "double").select(pct_label(F.col("x"))).first()[0] == label


@pytest.mark.parametrize("volume,label", [
    (1_000_000, "1.00M"), (1_000_000_000, "1.00B"), (999_999, "999999"), (999_999_999, "1000.00M"),
    (1_125_000, "1.12M"), (1_500_000_000, "1.50B"), (0, "0"), (None, None), (123_456_789_012, "123.46B"),
])
def test_volume_label(spark, volume, label):
    assert one_col(spark, [volume], "bigint").select(volume_label(F.col("x"))).first()[0] == label


def test_pct_change_null_on_zero_or_null_open(spark):
    df = spark.createDataFrame([(10.0, 15.0), (0.0, 5.0), (None, 5.0), (40.0, None)], "o double, c double")
    got = [r[0] for r in df.select(pct_change(F.col("o"), F.col("c"))).collect()]
    assert got == [50.0, None, None, None]


def test_nan_to_null(spark):
    got = [r[0] for r in one_col(spark, [float("nan"), 1.5, None], "double").select(nan_to_null(F.col("x"))).collect()]
    assert got == [None, 1.5, None]


def test_labels_round_like_python_on_many_tie_heavy_values(spark):
    import random
    rng = random.Random(5)
    values = [k / 8 for k in range(-4000, 4000, 3)]
    values += [rng.uniform(-1e4, 1e4) for _ in range(2000)]
    values += [round(rng.uniform(-100, 100), 3) for _ in range(2000)]
    volumes = [rng.choice([rng.randrange(0, 10**6), rng.randrange(10**6, 10**9), rng.randrange(10**9, 10**13)])
               for _ in range(3000)] + [999_999, 1_000_000, 999_999_999, 1_000_000_000, 1_125_000, 1_135_000]

    def py_pct(x):
        return ("+" if x > 0 else "") + f"{x:.2f}" + "%"

    def py_vol(v):
        if v >= 1e9:
            return f"{v / 1e9:.2f}B"
        if v >= 1e6:
            return f"{v / 1e6:.2f}M"
        return str(v)

    got = [r[0] for r in one_col(spark, values, "double").select(pct_label(F.col("x"))).collect()]
    assert got == [py_pct(x) for x in values]
    got = [r[0] for r in one_col(spark, volumes, "bigint").select(volume_label(F.col("x"))).collect()]
    assert got == [py_vol(v) for v in volumes]
