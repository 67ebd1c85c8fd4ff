"""Approximate nearest neighbours by a blocked int8 matrix product with error bounds.

Vectors are rounded to int8 with a scale each.  A tile product then gives every
inner product up to an error that the rounding residues bound.  A pair survives
if its upper bound reaches the k-th best lower bound; survivors are recomputed
in double precision and kept in a heap per query.  The bounds hold for every
pair, so the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table
from marketlens.llm.vectors import TILE_CANDIDATES, TILE_QUERIES, best, search, usable

NEIGHBOURS = 20
EVERY = 20


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 rows, their scales, the norms of the rounded rows and the norms of the residues."""
    scale = np.abs(x).max(axis=1) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(x - rounded, axis=1)


def nearest_in_tile(k: int):
    """Finds each query's ``k`` largest inner products among a block of candidates."""
    def run(query_ids, queries, ids, vectors):
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        wide = np.float32 if queries.shape[1] <= 1000 else np.float64  # holds sums of int8 products exactly
        for c in range(0, len(ids), TILE_CANDIDATES):
            cand, cand_ids = vectors[c : c + TILE_CANDIDATES], ids[c : c + TILE_CANDIDATES]
            c8, c_scale, c_norm, c_rest = quantised(cand)
            for q in range(0, len(query_ids), TILE_QUERIES):
                own, own_ids = queries[q : q + TILE_QUERIES], query_ids[q : q + TILE_QUERIES]
                q8, q_scale, q_norm, q_rest = quantised(own)
                about = (q8.astype(wide) @ c8.astype(wide).T) * q_scale[:, None] * c_scale
                error = np.outer(q_rest, c_norm + c_rest) + np.outer(q_norm, c_rest)
                error += 1e-6 * np.outer(q_norm + q_rest, c_norm + c_rest)  # rounding of this arithmetic
                lower = np.where(own_ids[:, None] == cand_ids, -np.inf, about - error)
                floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[q : q + len(own)]])
                if len(cand) > k:
                    floor = np.maximum(floor, np.partition(lower, -k, axis=1)[:, -k])
                row, col = np.nonzero((about + error >= floor[:, None]) & (own_ids[:, None] != cand_ids))
                exact = np.concatenate([np.einsum("ij,ij->i", own[row[i : i + 65536]], cand[col[i : i + 65536]])
                                        for i in range(0, len(row), 65536)] or [np.empty(0)])
                keep = best(row, cand_ids[col], exact, k)
                for i, score, vec_id in zip((row[keep] + q).tolist(), exact[keep].tolist(),
                                            cand_ids[col[keep]].tolist(), strict=True):
                    (heapq.heappush if len(heaps[i]) < k else heapq.heappushpop)(heaps[i], (score, -vec_id))
        rows = [(int(query_ids[i]), -vec_id, score) for i, heap in enumerate(heaps) for score, vec_id in heap]
        return tuple(zip(*rows, strict=True)) if rows else ([], [], [])

    return run


def nearest_neighbours(vectors: DataFrame, queries, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` largest inner products of each query row with every other row.

    ``vectors`` has vec_id and embedding.  Null and zero vectors, and those with null or
    non-finite components, take no part.
    """
    some = usable() & F.exists("embedding", lambda x: x != 0)
    return search(vectors.where(some).select("vec_id", F.col("embedding").alias("vector")), queries,
                  nearest_in_tile(k), "double", k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest_neighbours(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % EVERY == 0)
