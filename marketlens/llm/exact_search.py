"""Exact top-k search over weighted postings, one term at a time.

Each component of a vector is a term, and its whole-number weight a posting.  A
tile inverts its candidates into one posting list per term.  Each term of the
queries scatters its products into dense score arrays; when all terms are done,
the best scores are selected by partitioning.

Scores are exact.  Weights too large for 64-bit sums are multiplied as Python
integers, and a best score that does not fit in a long is an error.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read_corpus_table
from marketlens.llm.vectors import TILE_CANDIDATES, TILE_QUERIES, best, search, usable

TOP = 10
EVERY = 100
SCALE = 1024
WHOLE_SUMS = 2.0 ** 62


def top_large(query_ids, queries, ids, vectors, k: int):
    """The same result as a tile's, for weights of any size."""
    rows = [[int(x) for x in v] for v in vectors]
    found = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        own = [int(x) for x in query]
        scores = ((sum(a * b for a, b in zip(own, v, strict=True)), -i) for v, i in zip(rows, ids.tolist(), strict=True)
                  if i != query_id)
        found += [(query_id, -i, score) for score, i in heapq.nlargest(k, scores)]
    if any(abs(score) >= 1 << 63 for _, _, score in found):
        raise OverflowError("an inner product does not fit in a 64-bit integer")
    return tuple(zip(*found, strict=True)) if found else ([], [], [])


def top_in_tile(k: int):
    """Finds each query's ``k`` highest whole-number inner products among a block of candidates."""
    def run(query_ids, queries, ids, vectors):
        queries, vectors = np.floor(queries), np.floor(vectors)
        if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] > WHOLE_SUMS:
            return top_large(query_ids, queries, ids, vectors, k)
        found: list[list[np.ndarray]] = [[], [], []]
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        for c in range(0, len(ids), TILE_CANDIDATES):
            weights, cand_ids = vectors[c : c + TILE_CANDIDATES], ids[c : c + TILE_CANDIDATES]
            postings = [(rows, weights[rows, term]) for term in range(weights.shape[1])
                        for rows in [np.flatnonzero(weights[:, term])]]
            for q in range(0, len(query_ids), TILE_QUERIES):
                own, own_ids = queries[q : q + TILE_QUERIES], query_ids[q : q + TILE_QUERIES]
                scores = np.zeros((len(own), len(cand_ids)), np.int64)
                for term, (rows, posted) in enumerate(postings):
                    for i in np.flatnonzero(own[:, term]):
                        scores[i, rows] += own[i, term] * posted
                other = own_ids[:, None] != cand_ids
                scores = np.where(other, scores, np.iinfo(np.int64).min)
                floor = np.partition(scores, -k, axis=1)[:, [-k]] if len(cand_ids) > k else scores.min()
                row, col = np.nonzero((scores >= floor) & other)
                keep = best(row, cand_ids[col], scores[row, col], k)
                for part, x in zip(found, (own_ids[row[keep]], cand_ids[col[keep]], scores[row[keep], col[keep]]),
                                   strict=True):
                    part.append(x)
        return tuple(np.concatenate(x) for x in found)

    return run


def top_products(vectors: DataFrame, queries, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query row with every other row, on floor(1024 * x).

    ``vectors`` has vec_id and embedding.  Null vectors and those with null or non-finite
    components take no part.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    return search(vectors.where(usable()).select("vec_id", scaled.alias("vector")), queries, top_in_tile(k), "long", k)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest whole-number products of every 100th embedding."""
    return top_products(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % EVERY == 0)
