"""Random forest for two classes, grown level by level over all rows.

Values are turned into a few bins first, so a row takes some bytes. All trees grow at the same time.
For each level, every task counts the classes of its rows by tree, node, feature and bin; the counts
are added up and give the best splits. What is sent depends on the size of the forest and not on
the number of rows. Each tree weights the rows by draws of its own, as if drawn with replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # nodes whose counts are added up together
SPLITS = "tree int, node int, feature int, cut int, left double, right double"
# How often a row is drawn (a Poisson distribution with mean 1), as 65,536 equally likely cases.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(65_536) + 0.5) / 65_536).astype(np.int32)


@dataclass
class Forest:
    """Trees as arrays by tree and node; the children of node i are 2i + 1 and 2i + 2.

    Rows go left if their bin is not above ``cut``. Leaves pass all rows on to the left, with the
    same ``share`` of class 1, so every row ends in the last level.
    """

    numbers: list[str]
    texts: list[str]
    edges: list[np.ndarray]
    known: list[dict[str, int]]
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        """The bin of each value, by row and feature. Texts not seen before have bin 0."""
        return np.column_stack(
            [np.searchsorted(edges, rows[c].to_numpy(float)) for c, edges in zip(self.numbers, self.edges)]
            + [rows[c].map(known).fillna(0) for c, known in zip(self.texts, self.known)]).astype(np.uint16)

    def walk(self, tree: int, bins: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        """The nodes that ``rows`` of ``bins`` reach after ``depth`` steps."""
        feature, cut, flat = self.feature[tree], self.cut[tree], bins.ravel()
        start, node = rows * bins.shape[1], np.zeros(len(rows), np.int64)
        for _ in range(depth):
            right = flat.take(start + feature.take(node)) > cut.take(node)
            node = 2 * node + 1 + right
        return node

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        """The mean share of class 1 in the leaves that a row reaches."""
        bins, every = self.bins(rows), np.arange(len(rows))
        total = np.zeros(len(rows))
        for tree, share in enumerate(self.share):
            total += share.take(self.walk(tree, bins, every, self.depth))
        return total / len(self.share)


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For counts by node, feature, bin and class: the feature and bin to cut after, which lower the
    Gini impurity most, how much they do, and the share of class 1 on the left and right."""
    left = counts.cumsum(axis=2, dtype=np.float64)
    whole = left[:, :, -1:, :]
    right = whole - left

    def purity(side: np.ndarray) -> np.ndarray:
        return (side ** 2).sum(axis=3) / np.maximum(side.sum(axis=3), 1)

    gain = purity(left) + purity(right) - purity(whole)
    gain[(left.sum(axis=3) == 0) | (right.sum(axis=3) == 0)] = 0
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    at = (np.arange(len(gain)), best // gain.shape[2], best % gain.shape[2])
    return (at[1], at[2], gain[at], *[side[at][:, 1] / np.maximum(side[at].sum(axis=1), 1)
                                      for side in (left, right)])


def grow_level(packed: DataFrame, forest: Forest, level: int, open_nodes: np.ndarray, width: int,
               seed: int) -> pd.DataFrame:
    """SPLITS of the open nodes of a level; ``open_nodes`` tells them by tree and place in it."""
    count = len(forest.numbers) + len(forest.texts)
    tried = math.ceil(math.sqrt(count))
    shared = packed.sparkSession.sparkContext.broadcast((forest, open_nodes))

    def features(tree: int) -> np.ndarray:
        """The features tried at each node of the level, drawn anew for each."""
        draw = np.random.default_rng([seed, tree, level])
        return draw.random((2 ** level, count)).argsort(axis=1)[:, :tried]

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, open_nodes = shared.value
        chunks = [(row.chunk, np.frombuffer(row.bins, np.uint16).reshape(-1, count),
                   np.frombuffer(row.labels, np.uint8)) for batch in batches for row in batch.itertuples()]
        for tree in range(len(open_nodes)):
            slots, drawn = np.cumsum(open_nodes[tree]) - 1, features(tree)
            if not chunks or slots[-1] < 0:
                continue
            counts = np.zeros((slots[-1] + 1) * tried * width * 2, np.int32)
            for chunk, bins, labels in chunks:
                draw = np.random.default_rng([seed, tree, chunk])
                times = DRAWS.take(draw.integers(0, len(DRAWS), len(labels), np.uint16))
                rows = np.flatnonzero(times)
                place = forest.walk(tree, bins, rows, level) - (2 ** level - 1)
                is_open = open_nodes[tree].take(place)
                rows, place = rows[is_open], place[is_open]
                slot, label, times = slots.take(place) * tried, labels.take(rows), times.take(rows)
                for i in range(tried):
                    value = bins.ravel().take(rows * count + drawn[:, i].take(place))
                    np.add.at(counts, ((slot + i) * width + value) * 2 + label, times)
            size = BLOCK * tried * width * 2
            blocks = [counts[i:i + size].tobytes() for i in range(0, len(counts), size)]
            yield pd.DataFrame({"tree": tree, "block": range(len(blocks)), "counts": blocks})

    def split(parts: pd.DataFrame) -> pd.DataFrame:
        tree, block = int(parts["tree"].iloc[0]), int(parts["block"].iloc[0])
        counts = sum(np.frombuffer(part, np.int32).astype(np.int64) for part in parts["counts"])
        feature, cut, gain, left, right = best_splits(counts.reshape(-1, tried, width, 2))
        place = np.flatnonzero(shared.value[1][tree])[block * BLOCK:(block + 1) * BLOCK]
        found = pd.DataFrame({"tree": tree, "node": place + 2 ** level - 1,
                              "feature": features(tree)[place, feature], "cut": cut,
                              "left": left, "right": right})
        return found[gain > 1e-9]

    return (packed.mapInPandas(tally, "tree int, block int, counts binary")
            .groupBy("tree", "block").applyInPandas(split, SPLITS).toPandas())


def fit(train: DataFrame, numbers: Sequence[str], texts: Sequence[str], label: str, trees: int,
        depth: int, bins: int, seed: int) -> Forest:
    """A forest for ``label`` (0 or 1) from columns of numbers and of texts, none of them null.

    Numbers are cut at their quantiles into up to ``bins`` bins. Each text has a bin of its own,
    in the order of their share of class 1. ``train`` is read several times.
    """
    edges = train.approxQuantile(list(numbers), [i / bins for i in range(1, bins)], 0.1 / bins)
    ordered = [[row[0] for row in train.groupBy(c).agg(F.avg(label).alias("share")).orderBy("share", c).collect()]
               for c in texts]
    nodes = (trees, 2 ** (depth + 1) - 1)
    forest = Forest(list(numbers), list(texts), [np.unique(e) for e in edges],
                    [{text: i for i, text in enumerate(values)} for values in ordered], depth,
                    np.zeros(nodes, np.int64), np.full(nodes, 65_535, np.uint16), np.zeros(nodes))
    forest.share[:, 0] = train.agg(F.avg(label)).first()[0] or 0.0
    width = max([len(e) + 1 for e in forest.edges] + [len(values) for values in ordered])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "bins": [forest.bins(rows).tobytes()],
                                    "labels": [rows[label].to_numpy(np.uint8).tobytes()]})

    # Every task sends the counts of all trees, so there are only as many as can run at once.
    packed = (train.select(*numbers, *texts, label, F.monotonically_increasing_id().alias("chunk"))
              .mapInPandas(pack, "chunk long, bins binary, labels binary")
              .repartition(train.sparkSession.sparkContext.defaultParallelism).checkpoint())
    open_nodes = np.ones((trees, 1), bool)
    for level in range(depth):
        here = np.arange(2 ** level - 1, 2 ** (level + 1) - 1)
        forest.share[:, 2 * here + 1] = forest.share[:, 2 * here + 2] = forest.share[:, here]
        if not open_nodes.any():
            continue
        found = grow_level(packed, forest, level, open_nodes, width, seed)
        tree, node = found["tree"].to_numpy(), found["node"].to_numpy()
        forest.feature[tree, node], forest.cut[tree, node] = found["feature"], found["cut"]
        open_nodes = np.zeros((trees, 2 ** (level + 1)), bool)
        for side, child in (("left", 2 * node + 1), ("right", 2 * node + 2)):
            share = found[side].to_numpy()
            forest.share[tree, child] = share
            open_nodes[tree, child - (2 ** (level + 1) - 1)] = (share > 0) & (share < 1)
    return forest
