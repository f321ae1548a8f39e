"""Ranked search against its reference SQL, a direct computation and odd rows."""

import math
import re
from collections import Counter

import pytest
from compare import same_rows

from nightjar.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = [None, "", "...", "Red fox, red FOX!", "red fox red fox", "a fox\tand a hen", "Éclair ÉCLAIR éclair",
         "hen-house 12 12", "foxes are no fox", "red " * 5000, "red fox red fox", "x y x"]
DOCS = [(i, t, "noise") for i, t in enumerate(TEXTS)] + [(None, "red hen", "noise")]
ITEMS = [(1, "Red fox", 0), (1, "Red fox", 0), (2, "Éclair hen hen", 0), (3, None, 0), (4, "none such", 0),
         (None, "12 x y", 0)]


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def expected(k):
    counts = [(doc, Counter(terms(text))) for doc, text, _ in DOCS]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    found = set()
    for item, text, _ in set(ITEMS):
        scores = []
        for doc, own in counts:
            m = 25 + 75 * own.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            if score and doc is not None:
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("block", [term_search.BLOCK_TERMS, 2])
def test_ranks_odd_rows_in_any_number_of_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", block)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string, doc_id int")
    rows = [tuple(r) for r in term_search.search(docs, items, k=3).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(3)


def test_without_documents_or_terms_nothing_is_found(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string, doc_id int")
    assert term_search.search(docs.limit(0), items).count() == 0
    assert term_search.search(docs, items.where("item_id = 3")).count() == 0


def test_benchmark_search_equals_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert same_rows(term_search.search_benchmark(spark, base),
                         term_search.SEARCH_BENCHMARK_SQL, base)
