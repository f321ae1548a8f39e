"""Raking against a plain computation, and the shares that a sample reaches."""

import numpy as np
import pytest

from nightjar.llm.mixing import MARGINS, mix, rake, sample, topic


def test_cells_meet_all_margins(spark):
    rng = np.random.default_rng(1)
    rows = [(s, g, int(rng.integers(1, 1000))) for s in ("a", "b", "c", None)
            for g in ("en", "de", None) for _ in range(3)]
    counted = spark.createDataFrame(rows, "source string, lang string, tokens long")
    wanted = {"source": {"a": 0.4, "b": 0.3, "c": 0.2, None: 0.1}, "lang": 1.0}
    cells = rake(counted, wanted).collect()
    assert len(cells) == 12 and max(c.probability for c in cells) == pytest.approx(1)
    tokens = {}
    for s, g, n in rows:
        tokens[s, g] = tokens.get((s, g), 0) + n
    kept = {(c.source, c.lang): c.probability * tokens[c.source, c.lang] for c in cells}
    total = sum(kept.values())
    for value, share in wanted["source"].items():
        assert sum(w for (s, _), w in kept.items() if s == value) / total == pytest.approx(share)
    for lang in ("en", "de", None):
        own = sum(n for (_, g), n in tokens.items() if g == lang) / sum(tokens.values())
        assert sum(w for (_, g), w in kept.items() if g == lang) / total == pytest.approx(own)


def test_rare_value_does_not_set_the_size(spark):
    rows = [("a", "en", 600_000), ("a", "de", 100_000), ("b", "en", 200_000), ("b", "de", 99_990),
            (None, "en", 10)]
    counted = spark.createDataFrame(rows, "source string, lang string, tokens long")
    chance = {(c.source, c.lang): c.probability
              for c in rake(counted, {"source": 0.5, "lang": 0.8}, share=0.4).collect()}
    assert chance[None, "en"] == pytest.approx(1)
    kept = {(s, g): n * chance[s, g] for s, g, n in rows}
    assert sum(kept.values()) >= 399_999
    a, b = (sum(n for (s, _), n in kept.items() if s == x) for x in "ab")
    assert a / b == pytest.approx((700_000 / 299_990) ** 0.5, rel=1e-4)
    en, de = (sum(n for (_, g), n in kept.items() if g == x) for x in ("en", "de"))
    assert en / de == pytest.approx((800_010 / 199_990) ** 0.8, rel=1e-4)


def test_sample_follows_probabilities(spark):
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 4 = 0, 'rare', 'common') as source", "10L as tokens",
        "'x' as probability")
    margins = {"source": {"rare": 0.5, "common": 0.5}}
    rows = sample(docs, rake(docs, margins), margins).where("sampled").groupBy("source").count()
    kept = {r["source"]: r["count"] for r in rows.collect()}
    assert kept["rare"] == 10_000 and abs(kept["common"] - 10_000) < 400


def test_odd_rows_and_extra_columns(spark):
    rows = [(1, "a b", "s", "en"), (1, "a b", "s", "en"), (None, None, None, None),
            (2, "", "s", None), (3, "x " * 50_000, "t", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs = docs.selectExpr("*", "1 as topic", "2 as tokens")
    found = mix(docs)
    assert found.columns == docs.columns
    kept = [r.doc_id for r in found.collect()]
    assert kept.count(1) in (0, 2)
    assert mix(docs.limit(0)).count() == 0


def test_text_without_tokens_only(spark):
    docs = spark.createDataFrame([(1, None, "s", "en")],
                                 "doc_id long, text string, source string, lang string")
    assert mix(docs).count() == 1


def test_topics(spark):
    texts = ["MIT License", "me@example.org", "a | b", "</p>", "text", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in docs.select(topic(docs.text)).collect()] == [
        "legal", "contact", "tabular", "markup", "prose", "prose"]
    assert set(MARGINS) == {"source", "lang", "topic"}
