"""Ranked lexical search for a set of query items, straight from the texts.

One Aho-Corasick automaton holds the terms of all items, each between guard characters, so
that it only matches whole terms. Every text runs through it once, which gives each term's
count in that text; no index of the documents is built. What the automaton reports is a term
number, and a table of postings leads from there to the items that hold the term. Each task
keeps only its best documents per item.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nightjar.llm.scratch import Scratch
from nightjar.llm.text import documents, short_batches

#: Pairs of item and term that one automaton serves. More items are searched in several blocks.
BLOCK_TERMS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between terms: every ASCII character but letters and digits.
GUARDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Lower-cases A-Z and turns guards into spaces, byte by byte; other characters stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
             for b in range(256))
COUNTS = "n long, terms array<int>, counts array<long>"


class Postings(NamedTuple):
    """Terms and, from ``first[t]`` to ``first[t + 1]``, the items that hold term ``t``."""

    items: pa.Array
    terms: list[str]
    first: np.ndarray
    item: np.ndarray
    repeats: np.ndarray


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, repeats``: how often each item's text holds each of its terms."""
    term = F.explode(F.split(F.translate("text", UPPER, LOWER), GUARDS))
    return (items.select("item_id", "text").distinct().select("item_id", term.alias("term"))
            .where("term != ''").groupBy("item_id", "term").agg(F.count("*").alias("repeats")))


def postings(table: pa.Table) -> Postings:
    """The postings of collected rows of :func:`item_terms`."""
    table = table.combine_chunks()
    items, terms = (pa.array(table[c].to_pylist(), table.schema.field(c).type)
                    .dictionary_encode(null_encoding="encode") for c in ("item_id", "term"))
    term = terms.indices.to_numpy()
    order = np.argsort(term, kind="stable")
    first = np.searchsorted(term[order], np.arange(len(terms.dictionary) + 1))
    return Postings(items.dictionary, terms.dictionary.to_pylist(), first,
                    items.indices.to_numpy()[order], table["repeats"].to_numpy()[order])


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For every document: ``doc_id``, its number of terms and the counts of the given terms.

    ``terms`` holds positions in the given list. Texts are read whole; a null text has no terms.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Latin-1 gives one character per byte, so that UTF-8 texts need no decoding.
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        automaton.make_automaton()
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                text = b" " + (text.as_py() or b"").translate(FOLD) + b" "
                gaps = np.frombuffer(text, np.uint8) == 32
                sizes.append(np.count_nonzero(gaps[:-1] & ~gaps[1:]))
                found.append(Counter(map(itemgetter(1), automaton.iter(text.decode("latin-1")))))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array([t for f in found for t in f], pa.int32())),
                pa.ListArray.from_arrays(
                    ends, pa.array([n for f in found for n in f.values()], pa.int64()))],
                ["doc_id", "n", "terms", "counts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {COUNTS}"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(scan, schema)


def best_of_tasks(counts: DataFrame, block: Postings, item_type, k: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's ``k`` best documents for each item."""
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(block.terms), np.int64)
    for term, df in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = counts.sparkSession.sparkContext.broadcast((block, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = shared.value
        best = [[] for _ in block.items]
        floor = np.ones(len(best), np.int64)
        for batch in batches:
            ids, sizes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            ends = batch.column(2).offsets.to_numpy()
            terms = batch.column(2).values.to_numpy()
            counts = batch.column(3).values.to_numpy()
            for i, (doc, n) in enumerate(zip(ids, sizes, strict=True)):
                own, tf = terms[ends[i]:ends[i + 1]], counts[ends[i]:ends[i + 1]]
                if not len(own):
                    continue
                m = 25 + 75 * n * n_docs // n_terms
                gain = weights[own] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                start, held = block.first[own], block.first[own + 1] - block.first[own]
                at = np.repeat(start - np.cumsum(held) + held, held) + np.arange(held.sum())
                scores = np.zeros(len(best), np.int64)
                np.add.at(scores, block.item[at], np.repeat(gain, held) * block.repeats[at])
                for item in np.flatnonzero(scores >= floor).tolist():
                    heapq.heappush(best[item], (int(scores[item]), -doc))
                    if len(best[item]) > k:
                        heapq.heappop(best[item])
                        floor[item] = best[item][0][0]
        found = [(i, -doc, score) for i, own in enumerate(best) for score, doc in own]
        if found:
            item, doc, score = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [block.items.take(pa.array(item)), pa.array(doc, pa.int64()),
                 pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    schema = StructType([StructField("item_id", item_type), StructField("doc_id", LongType()),
                         StructField("score", LongType())])
    return counts.where("doc_id is not null").mapInArrow(rank, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item's text.

    A term's weight falls with the number of documents that hold it, and its gain levels off
    with its count, the later the longer the document is. Scores are whole numbers; equal ones
    rank by ``doc_id``, an integer, and documents with score 0 are left out.

    Rows that share an ``item_id`` form one item with the terms of their different texts, and
    so do rows without one. Each row of ``docs`` is a document of its own, so a repeated row can
    be listed twice. Documents without ``doc_id`` count in the weights but can't be listed. Null
    texts have no terms. Other columns of both tables play no part.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "term_search")
    wanted = scratch.keep(item_terms(items))
    blocks = max(1, -(-wanted.count() // BLOCK_TERMS))
    item_type = items.schema["item_id"].dataType
    found = None
    for number in range(blocks):
        block = postings(wanted.where(
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow())
        if block.terms:
            counts = scratch.keep(count_terms(docs, block.terms))
            best = scratch.keep(best_of_tasks(counts, block, item_type, k))
            scratch.drop(counts)
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], StructType([
            StructField("item_id", item_type), StructField("doc_id", LongType()),
            StructField("score", LongType())]))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The documents most like each benchmark item, to judge what a corpus gives away of it."""
    return search(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


SEARCH_BENCHMARK_SQL = rf"""
with d as (
  select doc_id, regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as terms from documents where text is not null),
i as (
  select item_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from benchmark),
c as (select count(*) as docs, sum(len(terms))::bigint as total from d where len(terms) > 0),
t as (select doc_id, len(terms) as n, unnest(terms) as term from d),
f as (select doc_id, n, term, count(*) as tf from t group by all),
w as (select term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::bigint as w
      from f, c group by term, docs),
s as (
  select item_id, doc_id, sum(w * ((1000000000 * tf)
    // (1000 * tf + 8 * (25 + (75 * n * docs) // total))))::bigint as score
  from i join f using (term) join w using (term), c group by item_id, doc_id)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank,
  doc_id, score
from s where score > 0 qualify rank <= 10
"""
