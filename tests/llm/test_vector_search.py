"""Exact vector search against its reference SQL, a direct computation and odd rows."""

import math
import random

import pytest
from compare import same_rows

from nightjar.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows, queries, k):
    """The k best vectors of each query by comparing all pairs."""
    kept = {}
    for i, x, _ in rows:
        if i is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            code = [math.floor(256 * c) for c in x]
            kept[i] = max(kept.get(i, []), code)
    found = set()
    for q in queries & kept.keys():
        scores = sorted((-sum(a * b for a, b in zip(kept[q], x)), i)
                        for i, x in kept.items() if i != q)
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def searched(spark, rows, ids, k):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    queries = vectors.where(vectors.vec_id.isin(list(ids))).withColumnRenamed("vec_id", "query_id")
    found = [tuple(r) for r in vector_search.search(vectors, queries, k).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block", [vector_search.BLOCK_QUERIES, 2])
def test_equals_all_pairs_with_copies_and_ties(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(5)], "x") for i in range(60)]
    rows += [(100 + i, rows[7][1], "copy") for i in range(40)]
    rows += [(200 + i, [float(draw.randrange(2)) for _ in range(5)], "tie") for i in range(40)]
    ids = {3, 7, 100, 105, 139, 200, 201, 202}
    assert searched(spark, rows, ids, 4) == expected(rows, ids, 4)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0], None), (1, [1.0, 2.0, 3.0], None), (2, [1.0], None), (3, None, None),
            (4, [1.0, None, 1.0], None), (5, [math.nan, 1.0, 1.0], None), (None, [9.0, 9.0, 9.0], None),
            (6, [math.inf, 1.0, 1.0], None), (7, [], None), (8, [-1.0, 0.5, 2e6], None),
            (8, [-2.0, 0.5, 1.0], None), (9, [0.0, 0.0, 3e5], None), (10, [0.001, 0.0, 3e5], None)]
    ids = {1, 2, 3, 4, 7, 8, 9}
    assert searched(spark, rows, ids, 20) == expected(rows, ids, 20)
    assert searched(spark, rows[:1], {1}, 5) == set()
    assert searched(spark, [], {1}, 5) == set()


def test_neighbours_of_embeddings_equal_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert same_rows(vector_search.search_embeddings(spark, base),
                         vector_search.SEARCH_EMBEDDINGS_SQL, base)
