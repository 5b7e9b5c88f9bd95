"""Top-k search against all inner products, on small vectors made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from logweave.llm.vector_search import top_inner_products


def brute_force(rows, queries, k):
    out = []
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    for q, own in usable:
        if q in queries:
            scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, v in usable if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread, copies", [(3, 0), (1000, 300), (2**29, 2)])
def test_results_equal_brute_force(spark, spread, copies):
    rng = random.Random(spread)
    centres = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + rng.randint(-spread // 3, spread // 3) for c in rng.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(copies)]
    # Odd rows: no vector, no id, a missing component, no components, a short vector.
    rows += [(5000, None), (None, [1] * 6), (5001, [1, None, 3, 4, 5, 6]), (5002, []), (5003, [spread])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("pivot", F.lit("extra"))
    queries = {0, 7, 14, 699, 5000, 5002, 5003}
    asked = vectors.filter(F.col("vec_id").isin(*queries))
    found = top_inner_products(vectors, asked, k=10, pivots=8, sample_rows=50)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, queries, 10)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_inner_products(vectors, vectors).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_inner_products(vectors.limit(0), vectors).count() == 0
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
