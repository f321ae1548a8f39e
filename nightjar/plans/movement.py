"""Spread of an attacker from machine to machine, followed through the packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import norm
from nightjar.session import work_dir

#: Ports through which a machine can be taken over: SSH, Telnet, SMB and remote desktop.
REMOTE_PORTS = (22, 23, 445, 3389)


def reached_addresses(packets: DataFrame, attackers: DataFrame) -> DataFrame:
    """``address, reached_at, packet_id, from_ip`` of every address that attackers may have reached.

    ``packets`` has ``ts, packet_id, src, dst`` and ``attackers`` distinct values of ``address``.
    A packet reaches its destination if its sender is an attacker or was reached strictly earlier.
    Each round follows the packets of those addresses whose earliest time was found or improved
    in the round before, so there are as many rounds as the longest chain of such steps.
    """
    first = F.min(F.struct(F.col("ts").alias("reached_at"), "packet_id",
                           F.col("src").alias("from_ip"))).alias("how")
    inner = packets.join(attackers.withColumnRenamed("address", "dst"), "dst", "left_anti")
    senders = attackers.withColumnRenamed("address", "src")
    # Attackers send much of the traffic. Their packets are needed once and then left behind.
    reached = (inner.join(senders, "src", "left_semi").groupBy(F.col("dst").alias("address"))
               .agg(first).checkpoint())
    onward = inner.join(senders, "src", "left_anti").checkpoint()
    news = reached
    while news.limit(1).count():
        step = (onward.join(news.select(F.col("address").alias("src"), F.col("how.reached_at").alias("at")),
                            "src").where("ts > at").groupBy(F.col("dst").alias("address")).agg(first))
        known = reached.select("address", F.col("how").alias("was"))
        news = (step.join(known, "address", "left").where("was is null or how < was")
                .select("address", "how").checkpoint())
        reached = (reached.unionByName(news).groupBy("address").agg(F.min("how").alias("how"))
                   .checkpoint())
    return reached.select("address", "how.*")


def trace_lateral_movement(spark: SparkSession, base: str) -> DataFrame:
    """Addresses that listed attackers may have reached, directly or over others, to size up a break-in."""
    work_dir(spark)
    attackers = (tables.read(spark, base, "intel_indicators").where("kind = 'ip'")
                 .select(norm("indicator").alias("address")).distinct())
    # Repeated packets can't change the earliest one, so they may stay.
    packets = (tables.read(spark, base, "packets").where(F.col("dst_port").isin(*REMOTE_PORTS))
               .select("ts", "packet_id", norm("src_ip").alias("src"), norm("dst_ip").alias("dst")))
    return reached_addresses(packets, attackers)


TRACE_LATERAL_MOVEMENT_SQL = """
with recursive k as (select distinct lower(trim(indicator)) as a from intel_indicators where kind = 'ip'),
p as (select distinct ts, packet_id, lower(trim(src_ip)) as src, lower(trim(dst_ip)) as dst from packets
  where dst_port in (22, 23, 445, 3389) and lower(trim(dst_ip)) not in (select a from k)),
r as (select dst as a, ts from p where src in (select a from k)
  union select p.dst, p.ts from p join r on p.src = r.a and p.ts > r.ts),
f as (select a, min(ts) as ts from r group by a)
select distinct on (p.dst) p.dst as address, p.ts as reached_at, p.packet_id, p.src as from_ip
from p left join f on f.a = p.src where p.src in (select a from k) or p.ts > f.ts
order by p.dst, p.ts, p.packet_id
"""
