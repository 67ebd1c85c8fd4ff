"""Block-wise scans, global numbering and date parsing against brute-force Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.functions.dates import trade_date
from marketlens.operators.ordering import global_position, next_value, running_max_before


def random_offsets(seed, shards=3, n=400):
    rng = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        shard, off = rng.randrange(shards), rng.randrange(0, 2000)
        if (shard, off) in used:
            continue
        used.add((shard, off))
        rows.append((shard, off, rng.randrange(0, 10_000)))
    return rows


def test_block_scans_equal_a_plain_scan(spark):
    for seed, block in ((1, 7), (2, 64), (3, 1000), (4, 1)):
        rows = random_offsets(seed)
        df = spark.createDataFrame(rows, "shard int, off long, v long")
        got_max = {(r.shard, r.off): r.prev for r in
                   running_max_before(df, "shard", "off", "v", "prev", block).collect()}
        got_next = {(r.shard, r.off): r.nxt for r in next_value(df, "shard", "off", "nxt", block).collect()}
        for shard in {r[0] for r in rows}:
            ordered = sorted((o, v) for s, o, v in rows if s == shard)
            best = None
            for i, (o, v) in enumerate(ordered):
                assert got_max[(shard, o)] == best
                best = v if best is None else max(best, v)
                assert got_next[(shard, o)] == (ordered[i + 1][0] if i + 1 < len(ordered) else None)


def test_global_position_numbers_in_total_order(spark):
    rng = random.Random(7)
    rows = [(f"T{i:04d}", rng.choice([None, dt.date(2024, 1, rng.randrange(1, 28))])) for i in range(500)]
    df = spark.createDataFrame(rows, "Ticker string, d date").repartition(5)
    got = [(r.Ticker, r.position) for r in
           global_position(df, [F.asc_nulls_last("d"), F.asc("Ticker")], "position").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0]))
    assert sorted(got, key=lambda r: r[1]) == [(t, i + 1) for i, (t, _) in enumerate(want)]


def test_trade_date_matches_python_for_offset_datetimes(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(300):
        moment = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 7 * 365 * 86400))
        minutes = rng.choice([0, -300, 330, 60, -480, 345, 720, -720])
        tz = dt.timezone(dt.timedelta(minutes=minutes))
        local = moment.replace(tzinfo=dt.timezone.utc).astimezone(tz)
        style = rng.randrange(3)
        if style == 0:
            text = local.isoformat(sep=" ")
        elif style == 1:
            text = moment.strftime("%Y-%m-%dT%H:%M:%SZ")
        else:
            text = moment.strftime("%Y-%m-%d %H:%M:%S")
        cases.append((text, moment.date()))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(trade_date(F.col("t"))).collect()]
    assert got == [d for _, d in cases]
