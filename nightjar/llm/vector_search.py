"""Exact top-k search by inner product, with a uniform threshold in three phases.

Vectors are cut into parts, stored as columns of their own. For a query, each part is a list
of scores that add up to the inner products, and the tasks of a part read that part alone.

1. Every part reports its best entries. The lowest of the k best whole scores among them is
   a safe cutoff: k vectors reach it.
2. A vector that reaches the cutoff does so on average over its parts, so at least one part
   holds an even share of it. Each part reports the entries with such a share.
3. Only these vectors are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch

#: Parts of a vector. With more, the share that a part must hold is less telling.
PARTS = 2
#: Query vectors that a task holds at once. More queries are answered in several blocks.
BLOCK_QUERIES = 4096
#: Scores that a task computes at once.
STEP = 4_000_000
LOWEST = np.iinfo(np.int64).min
PAIRS = "query int, vec_id long, score long"


def whole_numbers(embedding: Column) -> Column:
    """``floor(256 * x)`` of every component; null if one is null or not finite."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(256 * x.cast("double"))))


def unique_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """``key, code``: one row per key; of rows that share one, the greatest vector counts."""
    return (vectors.select(key, whole_numbers(F.col("embedding")).alias("code"))
            .where(f"{key} is not null and code is not null")
            .groupBy(key).agg(F.max("code").alias("code")))


def padded(table: DataFrame, width: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("long"), width - F.size("code"))
    return table.withColumn("code", F.concat("code", zeros))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows. Doubles are exact, and faster, while sums stay small."""
    if left.size and right.size:
        most = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
        if most < 2 ** 53:
            return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def steps(batches: Iterator[pa.RecordBatch], queries: np.ndarray
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some vectors and their products with all queries (one row per query)."""
    rows = max(1, STEP // len(queries))
    for batch in batches:
        for start in range(0, len(batch), rows):
            ids, part = batch.slice(start, rows).columns
            part = part.flatten().to_numpy().reshape(len(ids), queries.shape[1])
            yield ids.to_numpy(), products(queries, part)


class Block:
    """Searches a table of vectors for a block of distinct query vectors."""

    def __init__(self, table: DataFrame, queries: np.ndarray, k: int):
        self.table, self.k = table, k
        self.context = table.sparkSession.sparkContext
        self.parts = np.array_split(queries, PARTS, axis=1)
        self.queries = self.context.broadcast(queries)

    def of_parts(self, make) -> DataFrame:
        """What the tasks of all parts report, each of them reading its own part only."""
        return reduce(DataFrame.unionAll, [
            self.table.select("vec_id", f"part{i}").mapInArrow(
                make(self.context.broadcast(part)), PAIRS).withColumn("part", F.lit(i))
            for i, part in enumerate(self.parts)])

    def best_entries(self) -> DataFrame:
        """Each task's ``k`` best entries per query and part."""
        k = self.k

        def make(shared):
            def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                queries = shared.value
                best = np.full((len(queries), k), LOWEST)
                names = np.zeros_like(best)
                for ids, scores in steps(batches, queries):
                    scores = np.concatenate([best, scores], axis=1)
                    ids = np.concatenate([names, np.broadcast_to(ids, (len(queries), len(ids)))],
                                         axis=1)
                    top = np.argpartition(scores, -k, axis=1)[:, -k:]
                    best = np.take_along_axis(scores, top, axis=1)
                    names = np.take_along_axis(ids, top, axis=1)
                query, at = np.nonzero(best > LOWEST)
                yield pairs(query, names[query, at], best[query, at])
            return scan
        return self.of_parts(make)

    def entries_above(self, cutoff: np.ndarray) -> DataFrame:
        """Entries of every part that hold at least an even share of their query's cutoff."""
        limit = self.context.broadcast(cutoff // PARTS)

        def make(shared):
            def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for ids, scores in steps(batches, shared.value):
                    query, at = np.nonzero(scores >= limit.value[:, None])
                    yield pairs(query, ids[at], scores[query, at])
            return scan
        return self.of_parts(make)

    def whole_scores(self, entries: DataFrame) -> DataFrame:
        """The inner product of each pair of query and vector among the entries, once."""
        queries = self.queries

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                query, ids, code = batch.columns
                own = queries.value[query.to_numpy()]
                code = code.flatten().to_numpy().reshape(own.shape)
                yield pairs(query.to_numpy(), ids.to_numpy(), (own * code).sum(axis=1))

        wanted = entries.select("query", "vec_id").repartition("vec_id").distinct()
        code = F.concat(*[f"part{i}" for i in range(PARTS)])
        return wanted.join(self.table, "vec_id").select("query", "vec_id", code).mapInArrow(
            scan, PAIRS)

    def search(self) -> DataFrame:
        """``query, vec_id, score``: the ``k`` best vectors of each query by its position."""
        def best(scores: DataFrame, *of: str) -> DataFrame:
            order = Window.partitionBy("query", *of).orderBy(F.desc("score"), "vec_id")
            return scores.withColumn("rank", F.row_number().over(order)).where(
                F.col("rank") <= self.k)

        cutoff = np.full(len(self.queries.value), LOWEST)
        listed = best(self.whole_scores(best(self.best_entries(), "part")))
        for query, score in listed.where(F.col("rank") == self.k).select("query", "score").collect():
            cutoff[query] = score
        return best(self.whole_scores(self.entries_above(cutoff))).drop("rank")


def pairs(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int32()), pa.array(ids, pa.int64()), pa.array(score, pa.int64())],
        ["query", "vec_id", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner products.

    ``vectors`` has ``vec_id, embedding`` and ``queries`` has ``query_id, embedding``, with
    integers as ids. Components count as ``floor(256 * x)``, so scores are whole numbers, which
    must fit in 64 bits. Equal scores rank by ``vec_id``; a vector whose id is the query's own is
    left out. With fewer than ``k`` others, all are listed.

    Rows without id, and vectors that are null or hold null or non-finite components, take no
    part. A shorter vector counts as ending in zeros. Of rows that share an id, only the one with
    the greatest vector counts. Other columns play no part.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector_search")
    wanted = scratch.keep(unique_vectors(queries, "query_id"))
    table = scratch.keep(unique_vectors(vectors, "vec_id"))
    width = max(t.agg(F.coalesce(F.max(F.size("code")), F.lit(0))).first()[0]
                for t in (wanted, table))
    # Of equal vectors only those with the lowest ids can be listed, one more than k because the
    # query's own is left out.
    equal = Window.partitionBy("code").orderBy("vec_id")
    cuts = [0, *np.cumsum([len(p) for p in np.array_split(np.arange(width), PARTS)]).tolist()]
    table = scratch.keep(
        padded(table, width).withColumn("rank", F.row_number().over(equal))
        .where(F.col("rank") <= k + 1)
        .select("vec_id", *[F.slice("code", a + 1, b - a).alias(f"part{i}")
                            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]))
    wanted = padded(wanted, width)
    distinct = scratch.keep(wanted.select("code").distinct())
    blocks = -(-distinct.count() // BLOCK_QUERIES)
    found = spark.createDataFrame([], "code array<long>, best array<struct<order long, vec_id long>>")
    for number in range(blocks):
        block = distinct.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == number).toArrow()
        if not len(block):
            continue
        codes = block["code"].combine_chunks()
        best = Block(table, codes.flatten().to_numpy().reshape(len(codes), width), k + 1).search()
        best = best.groupBy("query").agg(
            F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")).alias("best"))
        numbered = spark.createDataFrame(pa.table({"query": np.arange(len(codes)), "code": codes}))
        found = found.unionByName(scratch.keep(
            best.join(numbered, "query").select("code", F.array_sort("best").alias("best"))))
    listed = (wanted.join(found, "code")
              .select("query_id", F.filter("best", lambda x: x["vec_id"] != F.col("query_id"))
                      .alias("best"))
              .select("query_id", F.posexplode(F.slice("best", 1, k)).alias("rank", "found")))
    return listed.select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id",
                         (-F.col("found.order")).alias("score"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The nearest neighbours of every 50th vector among all, as exact ground truth for indexes."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    queries = vectors.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return search(vectors, queries)


SEARCH_EMBEDDINGS_SQL = """
with v as (
  select vec_id, max(list_transform(embedding, lambda x: floor(256 * x::double)::bigint)) as code
  from embeddings
  where vec_id is not null and embedding is not null
    and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
  group by vec_id),
s as (
  select q.vec_id as query_id, v.vec_id,
    list_sum(list_transform(list_zip(q.code, v.code), lambda p: p[1] * p[2]))::bigint as score
  from v q join v on q.vec_id != v.vec_id where q.vec_id % 50 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
  vec_id, score
from s qualify rank <= 5
"""
