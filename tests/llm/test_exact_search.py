"""Exact searches over weights of any size."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_search


def top(spark, vectors, k=3):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    return [(r.vec_id, r.score) for r in exact_search.top_products(table, F.col("vec_id") == 0, k).orderBy("rank").collect()]


def test_large_components_are_scored_exactly(spark):
    assert top(spark, [[1.0], [70_000.0], [80_000.0], [90_000.0]]) == [(i, 1024 * 1024 * 10_000 * (i + 6)) for i in (3, 2, 1)]
    big = [2.0**30 + 1 / 1024, 1.0]
    assert top(spark, [[1.0, -3.0], big, [2.0**30, 1.0]]) == [(1, 1024 * (2**40 + 1) - 3072 * 1024), (2, 1024 * 2**40 - 3072 * 1024)]
    assert top(spark, [[2.0**20, 0.0], [2.0**22, 2.0**30], [5.0, 0.0]]) == [(1, 2**62), (2, 5 * 2**40)]


def test_a_score_beyond_a_long_is_an_error(spark):
    with pytest.raises(Exception, match="64-bit"):
        top(spark, [[2.0**30], [2.0**30]])
