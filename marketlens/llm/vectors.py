"""Pairing a set of query vectors with all vectors, tile by tile.

Queries and candidates are dealt into blocks of bounded size, and a task gets
one block of each.  Every query keeps its best candidates of a tile, so what
leaves a tile depends on the queries and not on the candidates in it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
TILE_QUERIES = 256
TILE_CANDIDATES = 4096


def usable(vector: str = "embedding") -> Column:
    """True for vectors with components that are all present and finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors, as rows, of a table whose vectors have one length."""
    table = table.combine_chunks()
    ids = table.column("vec_id").to_numpy()
    vectors = table.column("vector").combine_chunks()
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort([ids, -scores, query])
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def search(vectors: DataFrame, queries: Column, tile: Callable, score: str, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of each query.

    ``vectors`` has vec_id and vector.  ``tile`` takes query ids, query vectors,
    candidate ids and candidate vectors, and returns query ids, candidate ids and
    scores.  Vectors meet only those of their own length.
    """
    asked = vectors.where(queries)
    blocks = [max(1, -(-df.count() // size)) for df, size in ((asked, QUERY_BLOCK), (vectors, CANDIDATE_BLOCK))]
    block = [F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    length = F.size("vector").alias("length")
    left = asked.select("vec_id", "vector", length, block[0].alias("row")).withColumn("column", every[1])
    right = vectors.select("vec_id", "vector", length, block[1].alias("column")).withColumn("row", every[0])

    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        found = tile(*matrix(q), *matrix(c)) if q.num_rows and c.num_rows else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64())
        return pa.table([pa.array(x, t) for x, t in zip(found, kinds, strict=True)], ["query_id", "vec_id", "score"])

    key = ["length", "row", "column"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        run, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
