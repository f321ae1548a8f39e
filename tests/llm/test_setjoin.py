"""The Jaccard join against comparing all pairs."""

import random
import re
import string

import numpy as np
import pytest

from nightjar.llm import setjoin
from nightjar.llm.setjoin import choose_boundary, keys, shingle_sets, similar_groups


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain_groups(rows, size, percent):
    sets = {i: plain_set(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


def near_copies(seed):
    """Texts of all sizes with copies that differ in a few words, many just around the limit."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(string.ascii_letters, k=3)) for _ in range(400)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \n", "One", "one", "One Two", "é É", "É é"]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([4, 6, 8, 9, 10, 12, 15, 20, 40, 90, 200]))
        if rng.random() < 0.3:
            base += passage
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 3, 8])):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.choice([0, -1, rng.randrange(len(edited))])] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", " \t"]).join(edited))
            base = rng.choice([base, edited])
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "size", "percent"), [(1, 4, 85), (2, 5, 80), (3, 1, 60)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, size, percent):
    monkeypatch.setattr(setjoin, "FREQUENT_FROM", 3)
    rows = near_copies(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in similar_groups(docs, size, percent).collect()}
    assert found == plain_groups(rows, size, percent)


def test_nodes_of_a_large_list_meet_only_a_few_others(spark):
    join = setjoin.SetJoin(spark.createDataFrame([], "doc_id long, text string"), 4, 85)
    nodes = spark.range(3000).selectExpr("id as node", "100L as n", *[f"0L as {s}" for s in setjoin.SKETCH])
    lists = nodes.selectExpr("7L as key", "node", "node as own")
    pairs = join.drawn(lists, nodes, 0)
    assert 3000 < pairs.count() < 3000 * setjoin.MEETING
    assert pairs.where("a >= b").count() == 0


def test_sets_without_a_partner_of_fitting_size_leave_their_list(spark):
    join = setjoin.SetJoin(spark.createDataFrame([], "doc_id long, text string"), 4, 85)
    rows = [(1, 1, 84), (1, 2, 100), (2, 3, 85), (2, 4, 100), (2, 5, 200), (3, 6, 50)]
    lists = spark.createDataFrame([(*r, 3) for r in rows], "key long, node long, n long, c long")
    assert sorted(r.node for r in join.with_partner(lists).collect()) == [3, 4]


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for boundary in (0, 6, 9, 14):
        for n in range(1, 30):
            for _ in range(20):
                x = np.unique(rng.integers(0, 10**9, n).astype(np.uint64))
                y = np.unique(np.r_[rng.permutation(x)[rng.integers(0, 3):],
                                    rng.integers(0, 10**9, rng.integers(0, 4)).astype(np.uint64)])
                both = len(np.intersect1d(x, y))
                if both and 100 * both >= 85 * (len(x) + len(y) - both):
                    frequent = np.sort(rng.choice(x, len(x) // 2, replace=False))
                    (of_x, left_x), (of_y, left_y) = (keys(s, 85, boundary, frequent) for s in (x, y))
                    shared = np.intersect1d(of_x, of_y)
                    assert any(min(left_x[of_x == k].max(), left_y[of_y == k].max()) >= both
                               for k in shared)


def test_costly_lists_raise_the_boundary():
    assert choose_boundary(1, 85) < choose_boundary(20, 85) <= setjoin.SMALL_MOST


def test_sets_of_long_and_mixed_texts():
    texts = ["a b c d e", None, "A b C d E", "x " * 100_000, "y" * 100_000, "a b", "a  b "]
    sets = shingle_sets(texts, 4)
    assert [len(s) for s in sets] == [2, 0, 2, 1, 1, 1, 1]
    assert (sets[0] == sets[2]).all() and (sets[5] == sets[6]).all()


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (3, "a b c"),
                                  (9, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id) for r in similar_groups(docs).collect())
    assert rows == [(0, None), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(2)
    for n in (1, 30, 900):
        x = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        y = np.unique(np.r_[x[n // 9:], rng.integers(0, 2**63, n // 7).astype(np.uint64)])
        bits = sum(int(w).bit_count() for w in
                   (setjoin.sketch(x) ^ setjoin.sketch(y)).view(np.uint64))
        assert bits <= len(np.setxor1d(x, y))


def test_wide_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (1, 2, 63, 64, 65, 1000, 5000):
        pool = np.unique(rng.integers(0, 1 << 63, 2 * size, np.uint64))
        x, y = np.sort(pool[:size]), np.sort(pool[size // 3:])
        apart = setjoin.bits_apart(setjoin.wide_sketch(x), setjoin.wide_sketch(y))
        assert apart <= len(np.setxor1d(x, y))
        assert setjoin.bits_apart(setjoin.wide_sketch(x), setjoin.wide_sketch(x)) == 0
