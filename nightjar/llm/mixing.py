"""Mix a corpus to target weights by iterative proportional fitting.

Tokens are summed into cells, one for each combination of source, language and topic that
occurs. The cells' weights are raked: scaled to one margin's target shares after the other
until all margins hold at once. A document is then sampled with its cell's probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch
from nightjar.llm.text import documents, words

#: A topic is the first of these for which the text holds one of the strings, else "prose".
TOPICS = {
    "legal": ("icense", "icence", "opyright", "arranty"),
    "contact": ("@",),
    "tabular": (" | ", "\t"),
    "markup": ("</", "###", "$$$", "***"),
}
#: Target of each margin: an exponent between 0 (all values equal) and 1 (shares as they are),
#: or the shares by value.
MARGINS = {"source": 0.5, "lang": 0.8, "topic": 0.9}
#: Raking ends when no margin is off by more than this part of its target, or after ROUNDS.
TOLERANCE = 1e-6
ROUNDS = 50
#: Part of all tokens that a sample keeps at least.
SHARE = 0.5

Target = float | Mapping[str | None, float]


def topic(text: Column) -> Column:
    """The topic of a text; a null text is prose."""
    found = F.lit("prose")
    for name, marks in reversed(TOPICS.items()):
        held = reduce(lambda a, b: a | b, [F.contains(text, F.lit(m)) for m in marks])
        found = F.when(held, name).otherwise(found)
    return found


def _wanted(cells: DataFrame, margin: str, target: Target) -> DataFrame:
    """``at, tokens, raw``: for each value of a margin its tokens and its part of the target."""
    totals = cells.groupBy(F.col(margin).alias("at")).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, Mapping):
        raw = F.lit(0.0)
        for value, part in target.items():
            raw = F.when(F.col("at").eqNullSafe(F.lit(value)), float(part)).otherwise(raw)
    else:
        raw = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(target))).otherwise(0.0)
    return totals.withColumn("raw", raw)


def _level(wanted: DataFrame, size: float) -> DataFrame:
    """``at, wanted``: tokens of each value in a sample of ``size`` tokens.

    A value with fewer tokens than its share gives all it has, and the others fill the gap in
    proportion to their shares.
    """
    level = 0.0
    while True:
        full = F.col("tokens") <= F.col("raw") * level
        held, free = wanted.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                F.sum(F.when(full, 0.0).otherwise(F.col("raw")))).first()
        higher = (size - held) / free if free else level
        if higher <= level * (1 + 1e-12):
            return wanted.select("at", F.least("tokens", F.col("raw") * level).alias("wanted"))
        level = higher


def rake(counted: DataFrame, margins: Mapping[str, Target], share: float = SHARE) -> DataFrame:
    """Probability of every cell, from rows with the margins' columns and ``tokens``.

    The sample has ``share`` of all tokens, or more if the targets can be met exactly with
    more; then the most wanted cell gets 1. A cell that would be needed more than once gets 1
    and the others are raked again, so that a rare value can't set the size of the sample.
    Margins that contradict each other, for instance because a combination does not occur,
    end as close as ROUNDS rounds bring them.
    """
    scratch = Scratch(counted.sparkSession, "mixing")
    cells = scratch.keep(counted.groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
    wanted = {m: scratch.keep(_wanted(cells, m, t)) for m, t in margins.items()}
    size = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for table in wanted.values():  # values with a target of 0 can't fill the sample
        size = min(size, table.where("raw > 0").agg(F.sum("tokens")).first()[0] or 0)
    wanted = {m: scratch.keep(_level(table, size)) for m, table in wanted.items()}
    cells = cells.withColumn("factor", F.lit(float(share)))
    weight, whole = F.col("tokens") * F.col("factor"), F.col("factor") >= 1
    for _ in range(ROUNDS):
        cells = cells.withColumn("off", F.lit(0.0))
        for margin, table in wanted.items():
            now = cells.groupBy(F.col(margin).alias("at")).agg(
                F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("full"),
                F.sum(F.when(whole, 0.0).otherwise(weight)).alias("open"),
                F.sum(weight).alias("all"))
            # Both steps fall short of the target at most, as full cells can't grow further.
            step = F.greatest(F.try_divide(F.col("wanted") - F.col("full"), F.col("open")),
                              F.try_divide("wanted", "all"))
            have = F.col("full") + F.col("open")
            scale = now.join(table, now["at"].eqNullSafe(table["at"])).select(
                now["at"], F.when((F.col("open") == 0) & (F.col("wanted") >= F.col("full")), 1.0)
                .otherwise(step).alias("scale"),
                F.try_divide(F.abs(have - F.col("wanted")), F.greatest(have, "wanted"))
                .alias("gap"))
            cells = cells.join(scale, cells[margin].eqNullSafe(scale["at"])).select(
                *margins, "tokens", (F.col("factor") * F.col("scale")).alias("factor"),
                F.greatest("off", "gap").alias("off"))
        cells = scratch.keep(cells)
        off = cells.agg(F.max("off")).first()[0]
        if off is None or off <= TOLERANCE:
            break
    most = cells.where("tokens > 0").agg(F.max("factor")).first()[0]
    if most is None:  # no text has words
        return cells.select(*margins, F.lit(1.0).alias("probability"))
    return cells.select(*margins, F.least(F.lit(1.0), F.col("factor") / (min(most, 1.0) or 1.0))
                        .alias("probability"))


def sample(docs: DataFrame, cells: DataFrame, margins: Mapping[str, Target],
           seed: int = 0) -> DataFrame:
    """Add ``probability`` and ``sampled`` to every document by its cell.

    The choice depends on doc_id and seed alone: repeated rows share their fate, and so do
    all rows without a doc_id.
    """
    table = cells.select(F.struct(*margins).alias("__cell"), F.col("probability"))
    match = reduce(lambda a, b: a & b,
                   [docs[m].eqNullSafe(table["__cell"][m]) for m in margins])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return (docs.drop("probability", "sampled").join(table, match).drop("__cell")
            .withColumn("sampled", draw < F.col("probability")))


def mix(docs: DataFrame, margins: Mapping[str, Target] = MARGINS, seed: int = 0,
        share: float = SHARE) -> DataFrame:
    """The sampled documents, with the columns they came with; ``share`` is that of :func:`rake`.

    ``docs`` has doc_id, text, source and lang. Null sources and languages are values of
    their own. Texts without words weigh nothing and follow their cell.
    """
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang",
                      topic(F.col("text")).alias("topic"))
    cells = rake(own.withColumn("tokens", F.size(words(F.col("text")))), margins, share)
    return sample(own, cells, margins, seed).where("sampled").select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sampling plan of a corpus: each document's cell, tokens, probability and choice."""
    counted = Scratch(spark, "mixing").keep(documents(spark, base).select(
        "doc_id", "source", "lang", topic(F.col("text")).alias("topic"),
        F.size(words(F.col("text"))).cast("long").alias("tokens")))
    return sample(counted, rake(counted, MARGINS), MARGINS)
