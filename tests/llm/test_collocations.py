"""Phrase mining against its reference SQL and a direct count of all phrases."""

import random
import re
from collections import Counter

import pytest
from compare import same_rows

from nightjar.llm import collocations


def expected(rows, most, least, longest):
    counts, total = {}, Counter()
    for _, text, lang in rows:
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            own = counts.setdefault(lang or "und", Counter())
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                       for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {q[i:j] for q in candidates for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                  if j - i < len(q) and f[q] >= f[q[i:j]]}
        listed = []
        for p in set(candidates) - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k)
                           for k in range(1, len(p)))
            listed.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(listed)[:most])}
    return found


def made_up_rows():
    draw = random.Random(5)
    words = ["a", "b", "New", "York", "É", "\x00", "\x1c", "x-y", "\U0001f600"]
    text = [" ".join(draw.choices(words, k=40)) + draw.choice([". ", "\n", "\t", "!"]) for _ in range(60)]
    rows = [(i, t + "in new york city today", draw.choice(["en", "en", "en", None, "und"]))
            for i, t in enumerate(text)]
    return rows + [(None, None, "en"), (1, "", "fr"), (2, " \t.", "fr"), (3, "go " * 30_000, "en")] * 2


@pytest.mark.parametrize("portion, hot", [(collocations.PORTION, collocations.HOT), (50, 10**6)])
def test_equals_direct_count(spark, monkeypatch, portion, hot):
    monkeypatch.setattr(collocations, "PORTION", portion)
    monkeypatch.setattr(collocations, "HOT", hot)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "n long, text string, lang string").repartition(3)
    found = [tuple(r) for r in collocations.collocations(docs, most=50, least=12).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 50, 12, 5)


def test_rare_phrases_may_share_a_place_in_the_bitmap(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 64)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "n long, text string, lang string")
    assert {tuple(r) for r in collocations.collocations(docs, 50, 12).collect()} == expected(rows, 50, 12, 5)


def test_rare_phrases_of_frequent_words_are_not_sent(spark, monkeypatch):
    sent, merged = [], collocations.merged
    monkeypatch.setattr(collocations, "merged", lambda stripes, least: sent.append(stripes) or merged(stripes, least))
    # Each word comes 100 times, next to another one each time; "set phrase" comes 40 times.
    text = " ".join(f"w{i * step % 101}" for step in range(1, 101) for i in range(101))
    rows = [(0, text, "en"), (1, "set phrase. " * 40, "en"), (2, None, None)]
    docs = spark.createDataFrame(rows, "n long, text string, lang string")
    found = {tuple(r) for r in collocations.collocations(docs, 50, 12).collect()}
    assert found == expected(rows, 50, 12, 5) and len(found) == 1
    pairs = sent[1].where("prefix is not null").selectExpr("string(prefix)", "explode(next) word")
    assert [(r.prefix, bytes(r.word)) for r in pairs.collect()] == [("set", b"phrase")]


def test_nothing_to_count(spark):
    docs = spark.createDataFrame([(None, "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_of_documents_equal_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert same_rows(collocations.mine_documents(spark, base), collocations.MINE_DOCUMENTS_SQL, base)
