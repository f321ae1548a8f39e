"""The language network: gradients, held-out accuracy and odd texts."""

import numpy as np

from nightjar.llm.langid import Network, identify, identify_documents, train


def test_gradients_match_differences():
    network = Network(["a", "b", "c"])
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rng = np.random.default_rng(3)
    data, truth = rng.integers(97, 101, (5, 4)).astype(np.uint8), rng.integers(0, 3, 5)
    steps = network.gradients(data, truth)[1]
    for name, weight in network.weights.items():
        place = np.unravel_index(np.argmax(np.abs(steps[name])), weight.shape)
        losses = []
        for change in (0.01, -0.02):
            weight[place] += change
            losses.append(network.gradients(data, truth)[0])
        weight[place] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - steps[name][place]) < 1e-3


def test_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = identify_documents(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_odd_texts_and_no_labels(spark):
    texts = [None, "", "123 ²³ !?", "hello there", "x" * 100_000, "語" * 5000, "hello there"]
    docs = spark.createDataFrame([(i, t, 3, None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score int, lang string")
    assert train(docs) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    rows = {r.doc_id: r for r in identify(docs, Network(["a", "b"])).collect()}
    assert [rows[i].lang_pred == "und" for i in range(7)] == [True] * 3 + [False] * 4
    assert rows[3].score == rows[6].score
    assert identify(docs.limit(0), Network(["a", "b"])).count() == 0
