"""Quality rules: how much a text reads like trusted text rather than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets, one counted on trusted documents and one on all, give each bucket a log ratio; a
document's score is the mean ratio of its n-grams. Fixed rules on length and repetition
come first. Everything is built-in column functions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch, sent_if_small
from nightjar.llm.text import NOT_SPACE, documents, let, words

#: Hash buckets of the two multinomials. Their log ratios, one double each, go to every task.
BUCKETS = 1 << 14
#: Lowest mean log ratio of a kept document. Clean text of any language scores around 0.
MIN_SCORE = -0.1
#: Trusted documents to learn from, at most. Raw shares are counted on all documents.
TRUSTED = 20_000
#: Passages by which near copies of a text are counted.
PASSAGES = 5
SYMBOLS = "#*$%&|<>"


def ngram_buckets(tokens: Column) -> Column:
    """A bucket for every word and every pair of neighbouring words."""
    single = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)))
    pairs = F.zip_with(
        F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
        F.slice(tokens, F.lit(2), F.size(tokens)),
        lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)))
    return F.concat(single, pairs)


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, first ones included.

    Windows are compared by 64-bit hashes. Sorting them with their places puts equal ones
    side by side, so the work grows with n log n however repetitive a text is.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"])
                     | (x["h"] == F.get(s, k - 1)["h"])),
            lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))))

    return F.when(F.size(tokens) < 4, 0).otherwise(let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
        .otherwise(covered(h)))).cast("long")


def surface(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of each whole text, and the fixed rules' verdict."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(NOT_SPACE))
    return (
        docs.withColumn("__words", words(F.col(text)))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols",
                    F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("n_dup_lines", let(
            lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", let(F.col("__words"), repeated_words))
        .withColumn("base_failed", (F.col("n_words") < 50)
                    | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def passages(text: Column) -> Column:
    """The PASSAGES least hashes of a text's four-word runs; near copies share most of them.

    A text of fewer words has its own hash.
    """
    def joined(hashes: Column, apart: int) -> Column:
        return F.zip_with(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - apart, F.lit(0))),
            F.slice(hashes, F.lit(1 + apart), F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    runs = let(words(text), lambda w: let(joined(w, 1), lambda pairs: joined(pairs, 2)))
    least = F.array_distinct(F.slice(F.sort_array(runs), 1, PASSAGES))
    return let(least, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(F.xxhash64(text))))


def copies(docs: DataFrame, text: str) -> DataFrame:
    """``__text, __copies, __good_copies`` of every text that has copies or near copies.

    ``__text`` is the text's hash. The counts are medians over its passages of the documents,
    and of the trusted ones (``__trusted`` is not null), that share the passage. So one passage
    that many unlike texts share makes none of them a copy.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    texts = scratch.keep(
        docs.select(F.xxhash64(text).alias("__text"), "__trusted",
                    passages(F.col(text)).alias("passages"))
        .groupBy("__text").agg(F.count("*").alias("n"), F.count("__trusted").alias("good"),
                               F.first("passages").alias("passages")))
    spread = texts.select("__text", "n", "good", F.explode("passages").alias("passage"))
    shared = scratch.keep(spread.groupBy("passage").agg(
        F.sum("n").alias("all_n"), F.sum("good").alias("all_good")).where("all_n > 1"))

    def median(counts: str) -> Column:
        return F.element_at(F.sort_array(counts), F.expr("int((size(passages) + 1) div 2)"))

    return scratch.keep(
        spread.join(sent_if_small(shared), "passage", "left")
        .groupBy("__text").agg(
            F.collect_list(F.coalesce("all_n", "n")).alias("passages"),
            F.collect_list(F.coalesce("all_good", "good")).alias("goods"))
        .select("__text", median("passages").alias("__copies"),
                median("goods").alias("__good_copies"))
        .where("__copies > 1"))


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text") -> DataFrame:
    """One row with an array: for each bucket the log of its trusted over its raw share.

    ``trusted`` lists the doc_id of trusted documents; repeats and nulls do no harm. Of more
    than TRUSTED, those with the lowest hashes count. The raw counts cover all documents; all
    are smoothed by one. A group of copies or near copies weighs as much as a single text on
    either side, so that clean text is not taken for raw because it is repeated. Without any
    trusted text all ratios are 0, so that no document is judged by it.
    """
    ids = (trusted.select("doc_id").where("doc_id is not null").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
           .withColumn("__trusted", F.lit(1)))
    marked = docs.select("doc_id", text).join(F.broadcast(ids), "doc_id", "left")
    one_of = 1 / F.coalesce("__copies", F.lit(1))
    one_of_good = F.when(F.col("__trusted").isNotNull(),
                         1 / F.greatest(F.coalesce("__good_copies", F.lit(1)), F.lit(1)))
    counted = (
        marked.withColumn("__text", F.xxhash64(text))
        .join(sent_if_small(copies(marked, text)), "__text", "left")
        .select(one_of.alias("raw"), F.coalesce(one_of_good, F.lit(0.0)).alias("good"),
                F.explode(ngram_buckets(words(F.col(text)))).alias("bucket"))
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")))
    table = F.map_from_entries(F.collect_list(F.struct("bucket", F.struct("raw", "good"))))
    one = counted.agg(table.alias("t"), F.sum("raw").alias("raw"), F.sum("good").alias("good"))

    def ratio(counts: Column) -> Column:
        good = (F.coalesce(counts["good"], F.lit(0)) + 1) / (F.col("good") + BUCKETS)
        raw = (F.coalesce(counts["raw"], F.lit(0)) + 1) / (F.col("raw") + BUCKETS)
        return F.log(good / raw)

    return one.select(F.when(F.col("good") > 0, F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
        lambda b: ratio(F.element_at("t", b.cast("long")))))
        .otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, text: str = "text",
          min_score: float = MIN_SCORE) -> DataFrame:
    """Add the counts of :func:`surface`, ``score`` and ``kept`` to every document.

    A document is kept if the fixed rules pass and its score is at least ``min_score``; the
    same text always gets the same verdict. Null, empty and blank texts have no words, score
    0 and fail the rules. Columns of these names in ``docs`` are replaced.
    """
    ratios = log_ratios(docs, trusted, text).scalar()
    total = F.aggregate(ngram_buckets(F.col("__words")), F.lit(0.0),
                        lambda s, b: s + F.get("__ratios", b.cast("int")))
    return (surface(docs, text)
            .withColumn("__ratios", ratios)
            .withColumn("score", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1))
                        .otherwise(0.0))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
            .drop("__words", "__ratios"))


def trusted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that reviewers marked as good and not toxic."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every document, with the counts behind it, to filter a corpus and explain why."""
    return judge(documents(spark, base).select("doc_id", "text"),
                 trusted_documents(spark, base)).drop("text")
