"""Jaccard join of word n-gram sets: subsets of small sets, inverted lists of large ones.

Two sets link when their intersection is at least a given percentage of their union. Every
set gets keys such that linked sets share one:

* A small set enumerates all its subsets of the size that a linked partner must share.
  Few subsets exist, and sets that share one are nearly sure to link.
* A large set appears in the inverted lists of its rarest members: if all but that many
  members were shared, one of these is. Members that are frequent in the corpus come last,
  so lists of widespread passages are not scanned.

The size where the second way becomes cheaper is computed from the lists' mean length.

Links are found without pairing everybody within a group of copies. Equal sets are one node.
First every node draws a few of its lists and meets some of the others that drew them. As near
copies draw the same lists, this soon joins most of a group. Then all nodes of a list that are still
in different components are paired. Parity sketches rule out most pairs that differ too much,
without ever ruling out a link, and the sets of the others are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.components import components
from nightjar.llm.scratch import Scratch, sent_if_small
from nightjar.llm.text import documents, portions, short_batches

#: A member in more lists than this counts as frequent; at most FREQUENT_MOST are known by name.
FREQUENT_FROM = 16
FREQUENT_MOST = 100_000
#: No set above this size enumerates subsets, whatever the lists cost.
SMALL_MOST = 20

#: Most rounds in which nodes meet in the lists that they draw. They end once no more than one in
#: FEW_LINKS of the pairs tried links.
ROUNDS = 4
FEW_LINKS = 10
#: Lists that a node draws in a round, and about how many nodes meet in each.
DRAWN = 2
MEETING = 32
#: Rows of a list that are put in order together.
ORDERED_ROWS = 1000
#: Keys ahead of a common one that are looked through for another.
RECENT_KEYS = 4
#: Bits of a set's parity sketch, in 64-bit words.
SKETCH_WORDS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]

BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FOLD = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A-Z are folded to lower case. A text with fewer words has its whole word sequence as its
    only member; one without words has none.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    inside = np.r_[False, ~BLANK[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP))
    values = BYTE_VALUE[FOLD[data[inside[1:-1]]]] * powers[place]
    words = mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))
    runs = words[:max(0, len(words) - size + 1)]
    for k in range(1, size):
        runs = mix(runs * STEP + words[k:k + len(runs)])
    ends = np.cumsum([len(r) + 1 for r in raw])
    bounds = np.r_[0, np.searchsorted(starts, ends)]
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = words[a:a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * STEP + words[k:k + 1])
            found.append(mix(whole + np.uint64(b - a)))
        else:
            found.append(words[:0])
    return found


def identity(members: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(),
                          "little", signed=True)


def sketch(members: np.ndarray, bits: int = 64 * SKETCH_WORDS) -> np.ndarray:
    """For each bit, whether an odd number of members fall on it.

    Two sketches differ in no more bits than their sets differ in members.
    """
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def wide_sketch(members: np.ndarray) -> bytes:
    """A sketch with at least one bit per member, as short ones say little about large sets."""
    return sketch(members, max(64, 1 << (len(members) - 1).bit_length())).tobytes()


def bits_apart(x: bytes, y: bytes) -> int:
    """Bits in which two wide sketches differ, the wider one folded to the other's width."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.unpackbits(x ^ y).sum())


def least_shared(size: int, percent: int) -> int:
    """Members that a set of this size shares at least with any linked set."""
    return -(-size * percent // 100)


def subset_sizes(size: int, percent: int) -> set[int]:
    """Sizes of the subsets through which a set meets linked sets as large as itself or larger."""
    return {least_shared(larger, percent) for larger in range(size, size * 100 // percent + 1)}


def choose_boundary(mean_list: float, percent: int) -> int:
    """The largest size at which subsets cost no more than scanning the rarest members' lists."""
    best = 0
    for size in range(1, SMALL_MOST + 1):
        subsets = sum(comb(size, c) for c in subset_sizes(size, percent) if c <= size)
        if subsets > (size - least_shared(size, percent) + 1) * mean_list:
            break
        best = size
    return best


def keys(members: np.ndarray, percent: int, boundary: int,
         frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, and for each the number of members that are not ahead of it.

    Two linked sets have a key in common. They share no members ahead of the first such key, so
    neither has fewer members left there than they share.
    """
    size, found, left = len(members), [], []
    if size <= boundary:
        subsets = [s for c in sorted(subset_sizes(size, percent)) if c <= size
                   for s in combinations(members.tolist(), c)]
        found.append(np.array([identity(np.array(s, np.uint64)) for s in subsets], np.int64))
        left.append(np.full(len(subsets), size))
    if size * 100 >= (boundary + 1) * percent:
        # Partners beyond the boundary are met in the lists.
        known = np.zeros(size, bool)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, members), len(frequent) - 1)
            known = frequent[at] == members
        rarest = np.r_[members[~known], members[known]][:size - least_shared(size, percent) + 1]
        found.append(rarest.view(np.int64))
        left.append(size - np.arange(len(rarest)))
    return np.concatenate(found), np.concatenate(left)


def side(rows: DataFrame, name: str) -> DataFrame:
    """The rows as one side of a join with themselves."""
    return rows.select(*[F.col(c).alias(f"{name}_{c}") for c in rows.columns])


class SetJoin:
    """One join of the shingle sets of a table with columns ``doc_id`` and ``text``."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.docs, self.size, self.percent = docs.select("doc_id", "text"), size, percent
        self.spark = docs.sparkSession
        self.scratch = Scratch(self.spark, "set-join")
        short_batches(self.spark)

    def members(self) -> DataFrame:
        """``doc_id, n_shingles, node`` and sketch per document; equal sets are the same node."""
        size = self.size

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sets = [s for own in portions(batch["text"]) for s in shingle_sets(own, size)]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                    "node": pd.array([identity(s) if len(s) else None for s in sets], "Int64"),
                    "wide": [wide_sketch(s) if len(s) else None for s in sets],
                } | dict(zip(SKETCH, np.array([sketch(s) for s in sets]).T, strict=True)))

        words = ", ".join(f"{s} long" for s in SKETCH)
        return self.docs.mapInPandas(
            rows, f"doc_id long, n_shingles long, node long, wide binary, {words}")

    def index(self, boundary: int, frequent: np.ndarray) -> DataFrame:
        """``key, node, n, rest``: the keys of every set, with the members from there on."""
        size, percent = self.size, self.percent
        shared = self.spark.sparkContext.broadcast(frequent)

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for texts in portions(batch["text"]):
                    sets = [s for s in shingle_sets(texts, size) if len(s)]
                    found = [keys(s, percent, boundary, shared.value) for s in sets]
                    if found:
                        counts = [len(k) for k, _ in found]
                        yield pd.DataFrame({
                            "key": np.concatenate([k for k, _ in found]),
                            "rest": np.concatenate([left for _, left in found]),
                            "node": np.repeat([identity(s) for s in sets], counts),
                            "n": np.repeat([len(s) for s in sets], counts)})

        return self.docs.select("text").mapInPandas(rows, "key long, rest long, node long, n long")

    def with_partner(self, lists: DataFrame) -> DataFrame:
        """The rows of the lists that have another set of a fitting size in their list."""
        by_size = Window.partitionBy("key").orderBy("n", "node")
        smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
        fits = ((100 * smaller >= self.percent * F.col("n"))
                | (100 * F.col("n") >= self.percent * larger))
        # Long lists are left whole, as nearly all their rows have a partner.
        short = lists.where(F.col("c") <= ORDERED_ROWS).withColumn("fits", fits).where("fits")
        return short.drop("fits").union(lists.where(F.col("c") > ORDERED_ROWS)).drop("c")

    def may_link(self) -> Column:
        """False only for rows ``x`` and ``y`` whose sizes or sketches differ too much for a link."""
        size = F.col("x_n") + F.col("y_n")
        bits = sum(F.bit_count(F.col(f"x_{s}").bitwiseXOR(F.col(f"y_{s}"))) for s in SKETCH)
        return (F.expr("x_node < y_node and x_own != y_own")
                & (100 * F.least("x_n", "y_n") >= self.percent * F.greatest("x_n", "y_n"))
                & (bits * (100 + self.percent) <= size * (100 - self.percent)))

    def drawn(self, lists: DataFrame, named: DataFrame, turn: int) -> DataFrame:
        """Pairs ``a, b`` that may link, of nodes that draw the same list and meet there."""
        least = [F.min(F.struct(F.xxhash64(F.lit(turn * DRAWN + i), "key"), "key"))["key"]
                 for i in range(DRAWN)]
        drawn = self.scratch.keep(lists.groupBy("node", "own").agg(F.array(*least).alias("keys"))
                                  .select("node", "own", F.explode(F.array_distinct("keys")).alias("key")))
        sizes = drawn.groupBy("key").agg(F.count("*").alias("c")).where("c > 1")
        table = F.pmod(F.xxhash64(F.lit(turn), "node"), F.ceil(F.col("c") / MEETING))
        rows = (drawn.join(sizes, "key").withColumn("table", table).drop("c")
                .join(named.select("node", "n", *SKETCH), "node").repartition("key", "table"))
        return (side(rows, "x").join(side(rows, "y"), F.expr("x_key = y_key and x_table = y_table")
                                     & self.may_link())
                .select(F.col("x_node").alias("a"), F.col("y_node").alias("b")).distinct())

    def apart(self, lists: DataFrame, named: DataFrame) -> DataFrame:
        """All pairs ``a, b`` of nodes of a list that may link and are in different components."""
        # Near copies share most keys. They meet at the first, and not again while each key that
        # they share comes soon after another.
        recent = Window.partitionBy("node").orderBy(F.desc("rest"), "key").rowsBetween(
            -RECENT_KEYS, -1)
        # Both sides of the join read the same shuffled rows.
        rows = (lists.join(named.select("node", *SKETCH), "node")
                .withColumn("recent", F.collect_list("key").over(recent)).repartition("key"))
        # A pair has too few members left if this can't be the first key that it shares.
        first = F.least("x_rest", "y_rest") * (100 + self.percent) >= (
            F.col("x_n") + F.col("y_n")) * self.percent
        return (side(rows, "x").join(side(rows, "y"), F.expr(
                    "x_key = y_key and not arrays_overlap(x_recent, y_recent)") & first & self.may_link())
                .select(F.col("x_node").alias("a"), F.col("y_node").alias("b")).distinct())

    def close(self, pairs: DataFrame, named: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of nodes that their wide sketches don't rule out."""
        percent = self.percent

        @F.pandas_udf("boolean")
        def near(x: pd.Series, y: pd.Series, size: pd.Series) -> pd.Series:
            apart = np.fromiter(map(bits_apart, x, y), np.int64, len(x))
            return apart * (100 + percent) <= size * (100 - percent)

        left = named.select(F.col("node").alias("a"), F.col("wide").alias("x"), "n")
        right = named.select(F.col("node").alias("b"), F.col("wide").alias("y"),
                             F.col("n").alias("m"))
        return self.scratch.keep(pairs.join(left, "a").join(right, "b")
                                 .where(near("x", "y", F.col("n") + F.col("m"))).select("a", "b"))

    def compared(self, pairs: DataFrame, named: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of nodes whose sets link, by exact comparison.

        ``named`` gives one document per node; only those of the pairs are read again.
        """
        size, percent = self.size, self.percent
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        needed = self.scratch.keep(named.join(ends, "node").select("doc_id").distinct())

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for texts in portions(batch["text"]):
                    sets = shingle_sets(texts, size)
                    yield pd.DataFrame({"node": [identity(s) for s in sets],
                                        "members": [s.tobytes() for s in sets]})

        sets = (self.docs.join(sent_if_small(needed), "doc_id").select("text")
                .mapInPandas(rows, "node long, members binary"))

        @F.pandas_udf("boolean")
        def link(left: pd.Series, right: pd.Series) -> pd.Series:
            found = []
            for x, y in zip(left, right, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= percent * (len(x) + len(y) - both))
            return pd.Series(found)

        # The pairs are sent to the sets, so only the sets of pairs travel, and those once.
        heads = sent_if_small(self.scratch.keep(pairs.select("a").distinct()))
        left = sets.join(heads, F.col("node") == F.col("a")).select(
            "a", F.col("members").alias("x"))
        right = sets.join(sent_if_small(pairs), F.col("node") == F.col("b")).select(
            "a", "b", F.col("members").alias("y"))
        return self.scratch.keep(
            right.join(left, "a").where(link("x", "y")).select("a", "b").distinct())

    def run(self) -> DataFrame:
        """``doc_id, n_shingles, component_id`` for every row."""
        percent, none = self.percent, np.empty(0, np.uint64)
        members = self.scratch.keep(self.members())
        named = self.scratch.keep(members.where("node is not null and doc_id is not null")
                                  .groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                       F.first("n_shingles").alias("n"),
                                                       F.first("wide").alias("wide"),
                                                       *[F.first(s).alias(s) for s in SKETCH]))
        counts = self.scratch.keep(self.index(0, none).groupBy("key").agg(F.count("*").alias("c"))
                                   .where("c > 1"))
        common = (counts.where(F.col("c") > FREQUENT_FROM).orderBy(F.desc("c"), "key")
                  .limit(FREQUENT_MOST).select("key").toPandas()["key"].to_numpy(np.int64))
        mean_list = counts.agg(F.avg("c")).first()[0] or 1.0
        boundary = choose_boundary(mean_list, percent)
        index = self.scratch.keep(self.index(boundary, np.sort(common.view(np.uint64))))

        # Nearly all keys have one set only. They leave before anything else is computed.
        shared_keys = self.scratch.keep(index.groupBy("key").agg(F.count("*").alias("c"))
                                        .where("c > 1"))
        lists = self.scratch.keep(index.join(sent_if_small(shared_keys), "key").distinct())
        self.scratch.drop(index)
        lists = self.scratch.keep(self.with_partner(lists))

        torn, groups = lists.withColumn("own", F.col("node")), None
        for turn in range(ROUNDS):
            pairs = self.close(self.drawn(torn, named, turn), named)
            found = self.compared(pairs, named)
            groups = components(found if groups is None else found.union(groups), self.scratch)
            placed = lists.join(groups, "node", "left").withColumn(
                "own", F.coalesce("component", "node")).drop("component")
            parts = placed.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high"))
            torn = self.scratch.keep(placed.join(parts.where("low != high").select("key"), "key"))
            if found.count() * FEW_LINKS <= pairs.count():
                break
        last = self.close(self.apart(torn, named), named)
        groups = components(self.compared(last, named).union(groups), self.scratch)

        grouped = named.join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        names = grouped.join(least, "component").select("node", "component_id")
        return members.join(names, "node", "left").select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
            .alias("component_id"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word runs are alike, by links and chains of links.

    ``docs`` has columns ``doc_id`` and ``text``; others are ignored. Two documents link when
    100 * intersection >= percent * union of their sets of ``size``-word runs. The result has
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``
    (least doc_id of its group). Documents without a word link with nothing and are their own
    group. Rows without a doc_id can't name a group: they link with nothing and get null.
    """
    return SetJoin(docs, size, percent).run()


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return similar_groups(documents(spark, base), size=4, percent=85)
