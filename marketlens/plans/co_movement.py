"""Tickers whose daily price changes move together.

Comparing all tickers day by day would join every day's changes with each other.
Instead each ticker becomes one row, its changes by day, and blocks of such rows
meet in tiles.  A tile works out all of its correlations by matrix products and
passes on only the best peers of each ticker.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import inputs
from marketlens.plans.duckdb_sql import SERIES_CTE
from marketlens.plans.series import daily_returns
from marketlens.session import checkpoint_root

BLOCK_TICKERS = 512
BLOCK_CHANGES = 1 << 20
STEPS_AT_ONCE = 1024
PEERS = 5
LEAST_DAYS = 250
LEAST_SPREAD = 1e-9


def change_rows(series: DataFrame) -> DataFrame:
    """(Ticker, steps, changes): a row per ticker, bounded by the calendar.

    A step tells a date and the date before it apart from all others, so that only changes
    over the same days are compared.
    """
    step = F.unix_date("Date").cast("long") * (1 << 20) + F.datediff("Date", "prev_date")
    days = F.sort_array(F.collect_list(F.struct(step.alias("step"), F.col("ret"))))
    return (daily_returns(series).where("ret is not null and Ticker is not null").groupBy("Ticker").agg(days.alias("days"))
                .select("Ticker", F.col("days.step").alias("steps"), F.col("days.ret").alias("changes")))


@dataclass(frozen=True)
class Changes:
    """The changes of several tickers one after the other, ``sizes`` of them each; ``owner`` has each change's ticker."""

    names: list[str]
    sizes: np.ndarray
    owner: np.ndarray
    steps: np.ndarray
    changes: np.ndarray


def block_changes(table: pa.Table, block: int) -> Changes:
    """The tickers of one block by name.  Changes stay in flat arrays, as an object for each would take several times the room."""
    rows = table.filter(pc.equal(table.column("block"), block)).drop_columns("block").sort_by("Ticker").combine_chunks()
    sizes = pc.list_value_length(rows.column("steps")).to_numpy().astype(np.int64)
    steps, changes = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("steps", "changes"))
    return Changes(rows.column("Ticker").to_pylist(), sizes, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), steps, changes)


def correlations(left: Changes, right: Changes) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and shared days of each ticker of ``left`` with each of ``right``.

    NaN where the changes of either hardly vary.  Changes count from their ticker's median,
    which keeps the sums exact enough for tickers with a few wild days.
    """
    sides = []
    for side in (left, right):
        middle = [np.median(c) for c in np.split(side.changes, np.cumsum(side.sizes)[:-1])]
        sides.append((len(side.sizes), side.owner, side.steps, side.changes - np.repeat(middle, side.sizes)))
    shared = np.intersect1d(left.steps, right.steps)
    sums = np.zeros((6, len(left.sizes), len(right.sizes)))
    for at in range(0, len(shared), STEPS_AT_ONCE):
        steps, dense = shared[at : at + STEPS_AT_ONCE], []
        for n, owner, step, change in sides:
            near = np.flatnonzero((step >= steps[0]) & (step <= steps[-1]))
            place = np.searchsorted(steps, step[near])
            here = steps[place] == step[near]
            near, place = near[here], place[here]
            there, x = np.zeros((2, n, len(steps)))
            there[owner[near], place], x[owner[near], place] = 1, change[near]
            dense.append((there, x))
        (m, x), (k, y) = dense
        for total, (a, b) in zip(sums, ((m, k), (x, k), (m, y), (x * x, k), (m, y * y), (x, y)), strict=True):
            total += a @ b.T
    days, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = [np.sqrt(np.maximum(square / days - (total / days) ** 2, 0)) for square, total in ((xx, x), (yy, y))]
        found = np.clip((xy / days - x / days * y / days) / (spread[0] * spread[1]), -1, 1)
    return np.where(np.minimum(*spread) >= LEAST_SPREAD, found, np.nan), days


def _best_in_tile(peers: int, least_days: int):
    def run(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key)
        sides = [block_changes(table, block) for block in (first, second)]
        out: list[tuple] = []
        if all(side.names for side in sides):
            found, days = correlations(*sides)
            if first == second:  # each pair once, so that both sides read the same figure
                found = np.triu(found, 1) + np.triu(found, 1).T
                np.fill_diagonal(found, np.nan)
            found = np.where(days >= least_days, np.round(found, 6), np.nan)
            names = [side.names for side in sides]
            ways = [(found, days, *names)] + ([(found.T, days.T, *names[::-1])] if first != second else [])
            for r, n, own, other in ways:
                order = np.argsort(-r, axis=1, kind="stable")[:, :peers]  # NaN last, ties by name
                out += [(own[i], other[j], float(r[i, j]), int(n[i, j])) for i, js in enumerate(order) for j in js if r[i, j] == r[i, j]]
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64(), pa.int64()), strict=True)],
                        names=["Ticker", "peer", "correlation", "days"])

    return run


def closest_peers(series: DataFrame, peers: int = PEERS, least_days: int = LEAST_DAYS, block: int = BLOCK_TICKERS) -> DataFrame:
    """For every ticker, the ``peers`` others whose daily changes correlate most with its own."""
    checkpoint_root(series.sparkSession)
    rows = change_rows(series).checkpoint(eager=True)
    tickers, changes = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("steps")), F.lit(0))).first()
    blocks = max(-(-tickers // block), -(-changes // BLOCK_CHANGES), 1)  # a long calendar makes blocks of fewer tickers
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("Ticker"), F.lit(blocks)).cast("int"))
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = other.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    best = tiles.applyInArrow(_best_in_tile(peers, least_days), "Ticker string, peer string, correlation double, days long")
    rank = F.row_number().over(Window.partitionBy("Ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).select("Ticker", "rank", "peer", "correlation", "days")


def co_moving_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tickers that move most like each ticker, to compare related stocks and spot doubled risk."""
    return closest_peers(inputs.merged_series(spark, data_dir))


# DuckDB restatement, used to check the job.
CO_MOVING_TICKERS_SQL = f"""WITH {SERIES_CTE},
closes AS (SELECT Ticker, Date, Close, lag(Date) OVER bar AS prev_date, lag(Close) OVER bar AS prev_close
           FROM series WHERE Close IS NOT NULL WINDOW bar AS (PARTITION BY Ticker ORDER BY Date)),
changes AS (SELECT Ticker, Date, prev_date, Close / prev_close - 1 AS change FROM closes WHERE prev_close <> 0),
pairs AS (SELECT a.Ticker, b.Ticker AS peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS days
          FROM changes a JOIN changes b USING (Date, prev_date) WHERE a.Ticker <> b.Ticker GROUP BY ALL
          HAVING count(*) >= 250 AND stddev_pop(a.change) >= 1e-9 AND stddev_pop(b.change) >= 1e-9)
SELECT Ticker, CAST(row_number() OVER best AS INTEGER) AS rank, peer, correlation, days FROM pairs
WINDOW best AS (PARTITION BY Ticker ORDER BY correlation DESC, peer) QUALIFY rank <= 5"""
