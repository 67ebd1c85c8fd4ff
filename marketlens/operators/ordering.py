"""Order-dependent scans that stay parallel.

Spark windows need all rows of a partition key in one task.  Scanning a whole
feed shard in offset order would put an unbounded group in one task, so the
scans here cut each ordered key range into fixed-size blocks: rows are
ordered inside a block, and a small per-block summary carries the running
state from earlier blocks.  Each task holds at most one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

DEFAULT_BLOCK = 1 << 16


def _block(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def running_max_before(df: DataFrame, part: str, order_col: str, value_col: str,
                       out_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``out_col`` = the greatest ``value_col`` among rows of the same ``part``
    with a lower ``order_col`` (null when there is none)."""
    b = df.withColumn("_blk", _block(order_col, block_size))
    inner_w = (Window.partitionBy(part, "_blk").orderBy(order_col)
                     .rowsBetween(Window.unboundedPreceding, -1))
    inner = b.withColumn("_in_blk", F.max(value_col).over(inner_w))
    per_block = b.groupBy(part, "_blk").agg(F.max(value_col).alias("_blk_max"))
    carry_w = (Window.partitionBy(part).orderBy("_blk")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.select(part, "_blk", F.max("_blk_max").over(carry_w).alias("_carry"))
    out = inner.join(carry, [part, "_blk"], "left")
    return out.withColumn(out_col, F.greatest("_in_blk", "_carry")).drop("_blk", "_in_blk", "_carry")


def next_value(df: DataFrame, part: str, order_col: str, out_col: str,
               block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``out_col`` = the next higher ``order_col`` of the same ``part`` (null at the end).

    ``df`` must hold each (part, order_col) once.
    """
    b = df.withColumn("_blk", _block(order_col, block_size))
    inner = b.withColumn("_next_in", F.lead(order_col).over(
        Window.partitionBy(part, "_blk").orderBy(order_col)))
    per_block = b.groupBy(part, "_blk").agg(F.min(order_col).alias("_blk_min"))
    after_w = Window.partitionBy(part).orderBy("_blk")
    follow = per_block.select(part, "_blk", F.lead("_blk_min").over(after_w).alias("_next_blk"))
    out = inner.join(follow, [part, "_blk"], "left")
    return (out.withColumn(out_col, F.coalesce("_next_in", "_next_blk"))
               .drop("_blk", "_next_in", "_next_blk"))


def global_position(df: DataFrame, order: list, out_col: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving them to one task.

    The rows are range-partitioned and sorted, then cut from the lineage with
    ``checkpoint()`` so partition ids are stable; each partition numbers its
    own rows and adds the count of all earlier partitions (a table with one
    row per partition).
    """
    checkpoint_root(df.sparkSession)
    sort_keys = [c for c in order]
    ranged = df.orderBy(*sort_keys).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    local = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*sort_keys)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("long")).drop("_pid", "_rn", "_off")
