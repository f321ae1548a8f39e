"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a run of letters from both ends and gives every byte a
probability for each language; a document's probabilities are the mean over all its bytes.
It is trained in numpy by backpropagation through time, on a bounded sample of labelled
documents. Runs of letters repeat a lot, so each task labels a run once and remembers it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.text import documents, portions, short_batches

#: Labelled documents to learn from per language, about, and characters used of each.
TRAIN_DOCUMENTS = 200
TRAIN_CHARS = 20_000
#: Size of the network's state in each direction, training steps and runs in a step.
STATE = 16
STEPS = 1_500
BATCH = 256
#: Longer runs of letters, as in scripts without spaces, are read in pieces of so many bytes.
LONGEST = 24
#: Runs whose probabilities a task remembers before it starts afresh.
REMEMBERED = 500_000
UNKNOWN = "und"
RUN = re.compile(r"[^\W\d_]+")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one per direction, and a softmax at every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {"bias": np.zeros(len(languages), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}/bytes": normal(256, 3 * STATE),
                             f"{way}/state": normal(STATE, 3 * STATE),
                             f"{way}/out": normal(STATE, len(languages))}

    def _read(self, data: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte of ``data`` (runs x bytes), and what backpropagation needs."""
        inputs, inner = self.weights[f"{way}/bytes"], self.weights[f"{way}/state"]
        state = np.zeros((len(data), STATE), np.float32)
        states, trace = np.empty((data.shape[1], len(data), STATE), np.float32), []
        for t in range(data.shape[1]):
            x, u = inputs[data[:, t]], state @ inner
            gates = sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            fresh = np.tanh(x[:, 2 * STATE:] + reset * u[:, 2 * STATE:])
            trace.append((state, keep, reset, fresh, u[:, 2 * STATE:]))
            state = fresh + keep * (state - fresh)
            states[t] = state
        return states, trace

    def _unread(self, data: np.ndarray, way: str, trace: list, errors: np.ndarray) -> dict:
        """Gradients of one direction from the errors at its states."""
        inner = self.weights[f"{way}/state"]
        d_inputs, d_inner = np.zeros((256, 3 * STATE), np.float32), np.zeros_like(inner)
        carried = np.zeros_like(errors[0])
        for t in reversed(range(data.shape[1])):
            before, keep, reset, fresh, u = trace[t]
            d = errors[t] + carried
            d_fresh = d * (1 - keep) * (1 - fresh * fresh)
            d_keep = d * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * u * reset * (1 - reset)
            np.add.at(d_inputs, data[:, t], np.hstack([d_keep, d_reset, d_fresh]))
            d_u = np.hstack([d_keep, d_reset, d_fresh * reset])
            d_inner += before.T @ d_u
            carried = d * keep + d_u @ inner.T
        return {f"{way}/bytes": d_inputs, f"{way}/state": d_inner}

    def label(self, data: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Language probabilities at every byte (bytes x runs x languages)."""
        ahead, trace = self._read(data, "ahead")
        back, back_trace = self._read(data[:, ::-1], "back")
        scores = (ahead @ self.weights["ahead/out"] + back[::-1] @ self.weights["back/out"]
                  + self.weights["bias"])
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), (ahead, trace, back, back_trace)

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over all bytes, and its gradient for every weight."""
        found, (ahead, trace, back, back_trace) = self.label(data)
        runs, errors = np.arange(len(data)), found.copy()
        loss = -np.log(found[:, runs, truth] + 1e-9).mean()
        errors[:, runs, truth] -= 1
        errors /= data.size
        steps = {"bias": errors.sum(axis=(0, 1)),
                 "ahead/out": np.einsum("tns,tnl->sl", ahead, errors),
                 "back/out": np.einsum("tns,tnl->sl", back[::-1], errors)}
        steps |= self._unread(data, "ahead", trace, errors @ self.weights["ahead/out"].T)
        steps |= self._unread(data[:, ::-1], "back", back_trace,
                              (errors @ self.weights["back/out"].T)[::-1])
        return float(loss), steps

    def fit(self, runs: list[bytes], truth: np.ndarray, weight: np.ndarray, seed: int = 0) -> None:
        """Adam on random runs of one length at a time, drawn by weight."""
        rng = np.random.default_rng(seed)
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        pools = {}
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            data = np.frombuffer(b"".join([runs[i] for i in at]), np.uint8).reshape(-1, n)
            pools[n] = (data, truth[at], np.cumsum(weight[at] / weight[at].sum()))
        sizes = np.array([weight[lengths == n].sum() * n for n in pools])
        order = rng.choice(list(pools), STEPS, p=sizes / sizes.sum())
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, n in enumerate(order, 1):
            data, languages, upto = pools[n]
            drawn = np.minimum(np.searchsorted(upto, rng.random(BATCH)), len(data) - 1)
            rate = 0.01 * (1 - (step - 1) / STEPS)
            for k, slope in self.gradients(data[drawn], languages[drawn])[1].items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope * slope - second[k])
                self.weights[k] -= (rate * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))


def pieces(run: str) -> list[bytes]:
    data = run.encode()
    return [data[i:i + LONGEST] for i in range(0, len(data), LONGEST)]


class Labeller:
    """Pools a network's labels over whole texts."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.network.languages) + 1))

    def learn(self, runs: list[str]) -> None:
        """Add the summed probabilities and the bytes of runs that were not met before."""
        parts = [(i, p) for i, run in enumerate(runs) if any(map(str.isalpha, run))
                 for p in pieces(run)]
        sums = np.zeros((len(runs), self.sums.shape[1]))
        lengths = np.array([len(p) for _, p in parts], np.int64)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            for own in np.array_split(at, len(at) // 4096 + 1):
                data = np.frombuffer(b"".join([parts[i][1] for i in own]), np.uint8)
                found = self.network.label(data.reshape(-1, n))[0].sum(axis=0)
                np.add.at(sums, [parts[i][0] for i in own],
                          np.hstack([found, np.full((len(own), 1), n)]))
        self.place.update(zip(runs, range(len(self.sums), len(self.sums) + len(runs)), strict=True))
        self.sums = np.vstack([self.sums, sums])

    def name(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its pooled probability for each text."""
        found = [RUN.findall((t or "").lower()) for t in texts]
        if len(self.place) > REMEMBERED:
            self.forget()
        if unseen := {r for runs in found for r in runs}.difference(self.place):
            self.learn(sorted(unseen))
        named = []
        for runs in found:
            at = np.fromiter(map(self.place.__getitem__, runs), np.int64, len(runs))
            *total, size = self.sums[at].sum(axis=0)
            best = int(np.argmax(total)) if size else -1
            named.append((self.network.languages[best], min(1.0, total[best] / size))
                         if size else (UNKNOWN, 0.0))
        return named


def train(labelled: DataFrame) -> Network | None:
    """Fit a network on about TRAIN_DOCUMENTS documents of each language of ``labelled``.

    Documents are picked by a hash of their doc_id. Rows without text or language teach
    nothing; without any other row there is no network.
    """
    usable = labelled.where("lang is not null and text is not null")
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    picked = (usable.join(F.broadcast(counts.orderBy(F.desc("n"), "lang").limit(1000)), "lang")
              .where(draw * F.col("n") < TRAIN_DOCUMENTS)
              .select("doc_id", "lang", F.substring("text", 1, TRAIN_CHARS).alias("text"))
              .toPandas().sort_values(["doc_id", "lang", "text"]))
    languages = sorted(picked["lang"].unique())
    tally: Counter = Counter()
    for lang, own in picked.groupby("lang"):
        runs = Counter(p for t in own["text"] for r in RUN.findall(t.lower()) for p in pieces(r))
        total = sum(runs.values())
        tally.update({(p, languages.index(lang)): n / total for p, n in runs.items()})
    if not tally:
        return None
    network = Network(languages)
    keys = list(tally)
    network.fit([p for p, _ in keys], np.array([k for _, k in keys]),
                np.fromiter(tally.values(), float, len(keys)))
    return network


def identify(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and 0, as do all texts without a network.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value)
        for batch in batches:
            yield pd.DataFrame([n for own in portions(batch) for n in labeller.name(own)],
                               columns=["lang_pred", "score"])

    return (docs.withColumn("__named", named(F.col(text)))
            .withColumns({"lang_pred": F.col("__named.lang_pred"),
                          "score": F.col("__named.score")}).drop("__named"))


def held_out() -> Column:
    """A fifth of the documents, by checksum of the doc_id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, base)
    network = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), network).select(
        "doc_id", "held_out", "lang_pred", "score")
