"""Fingerprints: anchors against a plain definition, and likeness of edited texts."""

import random

import numpy as np

from nightjar.llm.syncmers import (INNER, RUN, add_fingerprints, anchors, fingerprints, likeness,
                                   mix, near)


def prose(seed, n=800):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
                    for _ in range(n))


def test_anchors_have_their_least_inner_run_at_an_edge():
    data = np.frombuffer((prose(1, 60) + "a" * 50).encode(), np.uint8)
    raw = data.tobytes()
    value = [int(mix(np.array([int.from_bytes(raw[i:i + INNER], "little")], np.uint64))[0])
             for i in range(len(raw) - INNER + 1)]
    span = RUN - INNER
    want = [i for i in range(len(raw) - RUN + 1)
            if min(value[i:i + span + 1]) in (value[i], value[i + span])]
    assert anchors(data)[0].tolist() == want


def test_likeness_follows_the_shared_part():
    text, other = prose(2), prose(3)
    third = len(text) // 3
    whole, cut, moved, strange = fingerprints(
        [text, text[:-third] + other[:third], "new start " * 9 + text, other])
    assert likeness(whole, whole) == 1
    assert 0.45 < likeness(whole, cut) < 0.85
    assert likeness(whole, moved) > 0.8
    assert likeness(whole, strange) < 0.05


def test_neighbours_in_a_batch_change_nothing():
    texts = ["", "a", "short text", prose(4), "x" * 100_000, "same " * 500, None, "語" * 30]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]
    assert fingerprints(texts[::-1]) == fingerprints(texts)[::-1]
    assert fingerprints(["same " * 500])[0].count("@") == 64


def test_columns_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ab"), (3, "ab"), (4, prose(5))],
                                 "doc_id long, text string")
    rows = (add_fingerprints(docs, mark="text").withColumn("self", near("mark", "mark"))
            .orderBy("doc_id").collect())
    assert [r.mark == "" for r in rows] == [True, True, False, False, False]
    assert rows[2].mark == rows[3].mark and all(r.self == 1 for r in rows)
    assert add_fingerprints(docs.limit(0), mark="text").count() == 0
