"""Shards of even size that keep linked documents together: balanced label propagation.

Documents start in a shard by hash. In every round the linked ones move to the shard that
holds most of their neighbours, as long as its quota has room. Documents without links cut
nothing wherever they lie, so they fill the shards up at the end, large ones first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.scratch import Scratch
from nightjar.llm.text import documents

SHARDS = 40
#: Most rounds of moves; fewer if no document moves any more.
ROUNDS = 10
#: Running sums are taken inside so many slices of the table and then put end to end.
SLICES = 512
#: Documents are filled in by classes of size; one class spans this factor.
CLASS_FACTOR = 8
#: What a document adds to a shard besides its text.
OVERHEAD = 16


def running(table: DataFrame, value: Column, by: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows with the same ``by``."""
    table = table.withColumn("__value", value)
    inside = Window.partitionBy(*by, "slice").orderBy("doc_id", "size", "text_crc32")
    slices = (table.groupBy(*by, "slice").agg(F.sum("__value").alias("__sum"))
              .withColumn("__offset", F.sum("__sum").over(Window.partitionBy(*by).orderBy("slice"))
                          - F.col("__sum")).drop("__sum"))
    own = F.row_number().over(inside)
    rows = table.withColumn("__row", own).withColumn(
        "before", F.sum("__value").over(inside.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("__value"))
    return (rows.join(slices, [*by, "slice"])
            .withColumn("before", F.col("before") + F.col("__offset"))
            .drop("__value", "__row", "__offset"))


class Sharding:
    """One assignment of ``doc_id, size, text_crc32, group, slice`` to ``count`` shards.

    Documents of one ``group`` are linked with each other.
    """

    def __init__(self, nodes: DataFrame, count: int):
        self.count = count
        self.spark = nodes.sparkSession
        self.scratch = Scratch(self.spark, "sharding")
        first = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(count)).cast("int")
        groups = nodes.groupBy("group").agg((F.count("*") > 1).alias("linked"))
        self.nodes = self.scratch.keep(nodes.join(groups, "group").withColumn("shard", first))
        self.quota = (self.nodes.agg(F.sum("size")).first()[0] or 0) / count

    def room(self, placed: DataFrame) -> DataFrame:
        """``target, room`` of every shard, given the documents that have their place."""
        loads = placed.groupBy("shard").agg(F.sum("size").alias("load"))
        every = self.spark.range(self.count).select(F.col("id").cast("int").alias("shard"))
        return every.join(loads, "shard", "left").select(
            F.col("shard").alias("target"),
            (F.lit(self.quota) - F.coalesce("load", F.lit(0))).alias("room"))

    def propagate(self, linked: DataFrame) -> DataFrame:
        """Move linked documents to their neighbours' shards until none gains by it."""
        for _ in range(ROUNDS):
            room = self.scratch.keep(self.room(linked))
            votes = linked.groupBy("group", "shard").agg(F.struct(
                F.sum("size").alias("bytes"), (-F.col("shard")).alias("first")).alias("vote"))
            best = (votes.join(room.where("room > 0"), F.col("shard") == F.col("target"))
                    .groupBy("group").agg(F.max("vote").alias("best")))
            moves = votes.join(best, "group").where("best > vote").select(
                "group", "shard", (-F.col("best.first")).alias("target"))
            asked = self.scratch.keep(linked.join(moves, ["group", "shard"], "left"))
            granted = (running(asked.where("target is not null"), F.col("size"), ["target"])
                       .join(room, "target").withColumn(
                           "fits", F.col("before") + F.col("size") <= F.col("room"))
                       .withColumn("shard", F.when(F.col("fits"), F.col("target"))
                                   .otherwise(F.col("shard"))))
            moved = self.scratch.keep(granted.select(*linked.columns, "fits").unionByName(
                asked.where("target is null").select(*linked.columns, F.lit(False).alias("fits"))))
            linked = moved.drop("fits")
            if not moved.where("fits").limit(1).count():
                break
        return linked

    def fill(self, placed: DataFrame, rest: DataFrame) -> DataFrame:
        """Give the rest of the documents places so that all shards come out even.

        Each class of sizes is laid out on a line that is cut in proportion to the shards'
        room, so a shard is off by one document at most, and the next smaller class mends it.
        """
        level = F.floor(F.log(float(CLASS_FACTOR), "size")).cast("int")
        rest = rest.withColumn("level", level)
        levels = [r[0] for r in rest.select("level").distinct().orderBy(F.desc("level")).collect()]
        for each in levels:
            own = rest.where(F.col("level") == each).drop("level")
            room = self.room(placed).withColumn("room", F.greatest("room", F.lit(0.0)) + 1e-9)
            order = Window.orderBy("target")
            cuts = room.select(
                "target", (F.sum("room").over(order) - F.col("room")).alias("low"),
                F.sum("room").over(order).alias("high"),
                F.sum("room").over(Window.partitionBy()).alias("whole"))
            table = self.scratch.keep(cuts).agg(
                F.sort_array(F.collect_list(F.struct(
                    (F.col("high") / F.col("whole")).alias("upto"), "target"))).alias("cuts"))
            total = own.agg(F.sum("size")).scalar()
            middle = (F.col("before") + F.col("size") / 2) / F.col("total")
            found = F.element_at(F.filter("cuts", lambda c: c["upto"] > F.col("at")), 1)["target"]
            filled = (running(own, F.col("size"), []).withColumn("total", total)
                      .withColumn("at", F.least(middle, F.lit(1 - 1e-12)))
                      .crossJoin(F.broadcast(table))  # one row
                      .withColumn("shard", F.coalesce(found, F.lit(self.count - 1))))
            placed = self.scratch.keep(placed.unionByName(filled.select(placed.columns)))
        return placed

    def run(self) -> DataFrame:
        linked = self.propagate(self.nodes.where("linked"))
        # A shard may have started with more linked documents than its quota: some must leave.
        sums = self.scratch.keep(running(linked, F.col("size"), ["shard"]))
        within = F.col("before") + F.col("size") <= F.lit(self.quota)
        rest = self.nodes.where("not linked").unionByName(
            sums.where(~within).select(self.nodes.columns))
        return self.fill(sums.where(within).select(self.nodes.columns), self.scratch.keep(rest))


def assign(docs: DataFrame, count: int = SHARDS) -> DataFrame:
    """Put documents (``doc_id, text``) into ``count`` shards of near equal bytes.

    Equal texts are linked and share a shard where quotas allow. Returns ``doc_id, size,
    text_crc32, shard, slot``; slots number a shard's documents from 0 without gaps. Null texts
    count as empty. Rows without doc_id and repeated rows are placed like all others.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat_ws(":", F.xxhash64(text), F.crc32(text.cast("binary")), F.octet_length(text))
        .alias("group"),
        F.pmod(F.xxhash64(F.lit(1), "doc_id", text), F.lit(SLICES)).cast("int").alias("slice"))
    placed = Sharding(nodes, count).run()
    return running(placed, F.lit(1), ["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document in 40 shards, to write a corpus for parallel readers."""
    return assign(documents(spark, base)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
