"""Quality counts and scores against plain Python. Odd and junk texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from nightjar.llm.quality import judge

CLEAN = "the quick brown fox jumps over one lazy dog while seven wise owls watch from old trees "
JUNK = "$$$ buy### now&&& cheap*** pills%%% "
TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "x x x x x", "line\nline\n\nline\n other \n",
    " ".join(f"w{i}" for i in range(60)), "é🎉 \x1c # * < \x0b é🎉", "same same\nsame same",
    CLEAN * 4, " ".join(f"{CLEAN}{i}" for i in range(8)), JUNK * 30, "long words " * 40_000,
    "\n".join(f"{w} {i}" for i, w in enumerate(CLEAN.split() * 5)),
]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def judged(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, score string")
    good = spark.createDataFrame([(8,), (12,), (15,), (15,), (None,)], "doc_id long")
    return {r.doc_id: r for r in judge(docs, good).collect()}


def test_counts_match_plain_python(judged):
    assert len(judged) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, want = judged[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept) and math.isfinite(r.score)


def test_trusted_kind_of_text_scores_higher(judged):
    assert judged[15].score > 0 > judged[13].score
    assert judged[15].kept


def test_no_trusted_text_rejects_nothing_by_score(spark):
    docs = spark.createDataFrame([(1, TEXTS[8])], "doc_id long, text string")
    row = judge(docs, spark.createDataFrame([], "doc_id long")).first()
    assert row.kept and row.score == 0


@pytest.mark.parametrize("edited", [False, True])
def test_many_unlabelled_copies_of_clean_text_are_kept(spark, edited):
    rng = random.Random(1)

    def text():
        return " ".join(f"w{rng.randrange(20)}" for _ in range(400))

    rows = [(i, text()) for i in range(600)]
    clean = text()
    rows += [(1000 + i, f"{clean} copy {i}" if edited else clean) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = judge(docs, docs.where("doc_id < 300").select("doc_id"))
    assert judged.where("doc_id >= 1000 and kept").count() == 2000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert judge(empty, empty.select("doc_id")).count() == 0


def test_labelled_documents_held_apart(spark, sf001):
    from nightjar.llm.quality import judge_documents
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 0")
    rows = judge_documents(spark, sf001).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.99
    assert sum(bad) / len(bad) < 0.1
