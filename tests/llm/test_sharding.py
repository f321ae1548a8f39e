"""Shards: even sizes, gapless slots, and linked documents together where quotas allow."""

import random
from collections import defaultdict

from nightjar.llm.sharding import assign


def shards(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    return found


def test_even_gapless_and_together(spark):
    rng = random.Random(1)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(3000)]
    texts += [f"copied {i} " * rng.randint(1, 20) for i in range(60) for _ in range(4)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int")
    rows = assign(docs, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    found = shards(rows)
    loads = [sum(r.size for r in own) for own in found.values()]
    assert len(found) == 8 and max(loads) - min(loads) < 100
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in found.values())
    assert all(r.size == len(texts[r.doc_id].encode()) + 16 for r in rows)
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id]].add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= 3


def test_a_group_larger_than_a_shard_is_split_evenly(spark):
    docs = spark.createDataFrame([(i, "the same text" if i < 700 else f"own text {i}")
                                  for i in range(1000)], "doc_id long, text string")
    rows = assign(docs, 5).collect()
    loads = [sum(r.size for r in own) for own in shards(rows).values()]
    assert len(loads) == 5 and max(loads) - min(loads) < 70
    assert len({r.shard for r in rows if r.doc_id < 700}) <= 5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a" * 200_000)],
                                 "doc_id long, text string")
    rows = assign(docs, 3).collect()
    assert sorted(r.size for r in rows) == [16, 16, 16, 200_016]
    assert assign(docs.limit(0), 3).count() == 0
