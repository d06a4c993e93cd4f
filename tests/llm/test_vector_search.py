"""Nearest neighbours against all distances."""

import math

import numpy as np
from pyspark.sql import functions as F

from storeshelf.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<double>, rank string, row int"


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        others = [(float(np.sqrt(np.square(v - vectors[q]).sum())), i) for i, v in vectors.items()
                  if i != q and len(v) == len(vectors[q])]
        found[q] = [(i, d) for d, i in sorted(others)[:k]]
    return found


def search(spark, rows, k=10, **how):
    got = {}
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "own", 1)
                                   for i, v in rows], SCHEMA)
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k, **how).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return got


def test_finds_the_nearest_in_many_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.standard_normal(48) * rng.uniform(0.5, 2) for i in range(1500)}
    for i in range(300, 600):  # a large group of copies: ties go to the smaller ids
        vectors[i] = vectors[300]
    want = brute_force(vectors, range(0, 1500, 20), 10)
    for how in ({}, {"block_rows": 200}):
        got = search(spark, vectors.items(), **how)
        assert got.keys() == want.keys()
        assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.99 * 10 * len(want)
        assert got[320] == [(i, 0.0) for i in range(300, 310)]


def test_odd_vectors(spark):
    rows = [(0, [1, 0]), (1, [0, 0]), (2, None), (3, [None, 1]), (4, [math.nan, 1]), (5, [math.inf, 1]), (6, []),
            (7, [1, 1]), (8, [1, 0, 0]), (20, [5, 0]), (20, [5, 0]), (None, [1, 0]), (40, [1.0] * 3)]
    got = search(spark, rows, k=3)
    assert got[0] == [(7, 1.0), (20, 4.0), (20, 4.0)] and got[40] == [(8, math.sqrt(2))]
    assert got[20] == [(20, 0.0), (20, 0.0), (0, 4.0), (0, 4.0), (7, math.sqrt(17)), (7, math.sqrt(17))]
    assert search(spark, []) == {}
