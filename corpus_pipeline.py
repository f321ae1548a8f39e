"""Prepare a training corpus: filter, deduplicate, redact, mix and encode its documents.

Every stage takes ``(spark, docs, base)`` and returns a table; all but the last keep the
columns of ``docs``. Each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import bpe, mixing, quality, secret_spans, setjoin
from nightjar.llm.scratch import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the quality rules or read unlike trusted text."""
    judged = quality.judge(docs.select(F.struct("*").alias("row"), "doc_id", "text"),
                           quality.trusted_documents(spark, base))
    return judged.where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the least doc_id.

    Rows are told apart by a number of their own, so a text is only dropped if the group keeps
    another row, whatever the ids: of a repeated row one stays, two different texts under one id
    both stay, and rows without an id stay if no row of their group has one. Texts without a word
    are no copies of each other.
    """
    numbered = Scratch(spark, "near_copies").keep(
        docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = setjoin.similar_groups(numbered.select(F.col("__row").alias("doc_id"), "text"))
    ids = numbered.select("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row").alias("order"))
    kept = (groups.join(ids, F.col("doc_id") == F.col("__row")).groupBy("component_id")
            .agg(F.min("order")["__row"].alias("__row")))
    return numbered.join(kept, "__row", "left_semi").select(docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_spans.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers."""
    coded = bpe.encode(docs, bpe.read_vocabulary())
    return coded.select("doc_id", "source", "lang",
                        F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", cut_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over the documents under ``base``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, base))
    return docs
