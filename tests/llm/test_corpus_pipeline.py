"""The corpus pipeline on the test documents, stage by stage."""

from collections import Counter

import corpus_pipeline
import numpy as np

from nightjar.llm.bpe import BytePairs, read_vocabulary
from nightjar.llm.secret_spans import Scanner


def test_stages(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts, tables = docs.columns, [docs.count()], []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        tables.append(docs)
        counts.append(docs.count())
        assert i == 4 or docs.columns == columns
        assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] == counts[5] > 0
    good = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1")
    assert tables[0].join(good, "doc_id").count() > 0.9 * good.count()
    scanner = Scanner()
    assert not any(scanner.scan(r.text) for r in tables[2].select("text").collect())
    texts = {r.doc_id: r.text for r in tables[3].collect()}
    coder = BytePairs(read_vocabulary())
    for row in tables[4].collect():
        assert coder.decode(row.ids) == texts[row.doc_id]
        assert row.n_tokens == len(np.frombuffer(row.ids, "<u4"))


def test_stages_take_odd_rows(spark, data_root):
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0),
            (2, "word " * 60, None, None, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() <= len(rows)
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_near_copies_are_told_apart_by_row(spark, sf001):
    text = {c: " ".join(f"{c}{i % 37}{i}" for i in range(80)) for c in "abcd"}
    rows = [(7, text["a"]), (3, text["a"] + " end"), (7, text["b"]), (9, text["c"]), (9, text["c"]),
            (None, text["a"]), (None, text["d"]), (None, text["d"]), (10, None), (11, ""), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001).collect()
    assert Counter(map(tuple, kept)) == Counter([
        (3, text["a"] + " end"), (7, text["b"]), (9, text["c"]), (None, text["d"]), (10, None), (11, ""), (11, "")])
