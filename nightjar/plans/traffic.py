"""Analyses that follow addresses through the traffic: flows, ratings and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.addresses import parse_address, parse_range, prefix_of
from nightjar.functions.columns import seconds_between
from nightjar.operators.sessions import sessions
from nightjar.plans import events

# Addresses that are never blocked.
ALLOWED = ["127.0.0.1"]


def network_flows(spark: SparkSession, base: str, gap_s: int = 3600) -> DataFrame:
    """Two-way flows: packets between the same two ends without a gap of over ``gap_s`` seconds.

    The sender of a flow's first packet is its source. Bytes are counted apart for each way; if
    both ends are equal, all are sent.
    """
    def end(ip: str, port: str):
        return F.struct(F.col(ip).alias("ip"), F.coalesce(port, F.lit(-1)).alias("port"))

    source, target = end("src_ip", "src_port"), end("dst_ip", "dst_port")
    size = F.col("length").cast("long")
    ends = ["src_ip", "src_port", "dst_ip", "dst_port"]
    packets = tables.packets(spark, base).select(
        "ts", "protocol", F.least(source, target).alias("low"),
        F.greatest(source, target).alias("high"),
        F.struct("ts", "packet_id", *ends, (source <= target).alias("upward")).alias("first"),
        F.lit(1).cast("long").alias("packets"),
        F.when(source <= target, size).otherwise(0).alias("up"),
        F.when(source <= target, 0).otherwise(size).alias("down"))
    flows = sessions(packets, ["protocol", "low", "high"], "ts", gap_s,
                     least=["first"], total=["packets", "up", "down"])
    upward = F.col("first.upward")
    return flows.select(
        *[f"first.{c}" for c in ends], "protocol", "first_ts", "last_ts",
        seconds_between("last_ts", "first_ts").alias("duration_s"), "packets",
        F.when(upward, F.col("up")).otherwise(F.col("down")).alias("bytes_sent"),
        F.when(upward, F.col("down")).otherwise(F.col("up")).alias("bytes_received"))


NETWORK_FLOWS_SQL = """
with p as (
  select *, src_ip || '|' || coalesce(src_port, -1) as s, dst_ip || '|' || coalesce(dst_port, -1) as d
  from (select distinct on (packet_id) * from packets)),
k as (select *, least(s, d) as a, greatest(s, d) as b from p),
g as (select *, coalesce(epoch_us(ts) - epoch_us(lag(ts) over w) > 3600000000, true)::int as begins
      from k window w as (partition by protocol, a, b order by ts, packet_id)),
f as (select *, sum(begins) over (partition by protocol, a, b order by ts, packet_id) as flow from g),
h as (select *, first_value(s) over (partition by protocol, a, b, flow order by ts, packet_id) as source
      from f)
select arg_min(src_ip, (ts, packet_id)) as src_ip,
  (arg_min({'v': src_port}, (ts, packet_id))).v as src_port,
  arg_min(dst_ip, (ts, packet_id)) as dst_ip, (arg_min({'v': dst_port}, (ts, packet_id))).v as dst_port,
  protocol, min(ts) as first_ts, max(ts) as last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 as duration_s, count(*) as packets,
  sum(case when s = source then length else 0 end)::bigint as bytes_sent,
  sum(case when s = source then 0 else length end)::bigint as bytes_received
from h group by protocol, a, b, flow
"""


def rate_addresses(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """``address, reputation, cidr, category`` of every address text, spaces at the ends removed.

    ``ranges`` has ``range_id, cidr, category``; of the ranges that contain an address the one
    with the lowest ``range_id`` counts. They become a table of prefixes. Each address is cut to
    the prefix lengths that the table holds for its version (at most 33 or 129) and joined on
    equality, so neither side is compared pair by pair and both can be of any size.
    """
    seen = (addresses.select(F.trim("address").alias("address")).where("address is not null")
            .distinct().withColumn("parsed", parse_address(F.col("address"))))
    prefixes = (ranges.select("range_id", F.trim("cidr").alias("cidr"), "category")
                .withColumn("range", parse_range(F.col("cidr"))).where("range is not null")
                .groupBy("range.network", "range.bits")
                .agg(F.min(F.struct("range_id", "cidr", "category")).alias("listed")))
    lengths = (prefixes.groupBy(F.col("network.version").alias("version"))
               .agg(F.collect_set("bits").alias("lengths")))
    cut = (seen.where("parsed is not null")
           .join(F.broadcast(lengths), F.col("parsed.version") == F.col("version"))
           .select("address", "parsed", F.explode("lengths").alias("bits"))
           .select("address", "bits", prefix_of(F.col("parsed"), F.col("bits")).alias("network")))
    found = (cut.join(prefixes, ["network", "bits"])
             .groupBy("address").agg(F.min("listed").alias("listed")))
    reputation = (F.when(F.col("listed").isNotNull(), "high_risk")
                  .when(F.col("parsed").isNotNull(), "low_risk").otherwise("unknown"))
    return seen.join(found, "address", "left").select(
        "address", reputation.alias("reputation"), "listed.cidr", "listed.category")


def ip_reputation_feed(spark: SparkSession, base: str) -> DataFrame:
    """Rate every address of events and packets against the list of risky ranges."""
    seen = [tables.read(spark, base, name).select(F.explode(F.array(*ends)).alias("address"))
            for name, ends in (("sec_events", ("source_ip", "destination_ip")),
                               ("packets", ("src_ip", "dst_ip")))]
    return rate_addresses(seen[0].unionAll(seen[1]), tables.read(spark, base, "ip_ranges"))


def blocks(alerts: DataFrame, length_s: int = 3600) -> DataFrame:
    """``source_ip, blocked_from, blocked_until``: the times at which alerts block an address.

    Every alert blocks its source for ``length_s`` seconds. Blocks of one address that overlap
    or touch form one longer block.
    """
    causes = alerts.where(F.col("source_ip").isNotNull() & ~F.col("source_ip").isin(ALLOWED))
    until = F.timestamp_add("SECOND", F.lit(length_s), F.col("last_ts"))
    return sessions(causes, ["source_ip"], "ts", length_s).select(
        "source_ip", F.col("first_ts").alias("blocked_from"), until.alias("blocked_until"))


def blocked_traffic(spark: SparkSession, base: str, bin_s: int = 3600) -> DataFrame:
    """Packets that an address sent while it was blocked.

    Blocks are cut into bins of ``bin_s`` seconds and joined on address and bin, so a busy
    address spreads over as many tasks as it has bins.
    """
    severe = events.alerts_from_events(tables.read(spark, base, "sec_events"))
    failed = events.brute_force_alerts(spark, base)
    blocked = blocks(severe.select("source_ip", "ts").unionAll(failed.select("source_ip", "ts")))

    def bin_of(time: str):
        return F.floor(F.unix_micros(time) / (bin_s * 1_000_000))

    binned = blocked.withColumn("bin", F.explode(F.sequence(
        bin_of("blocked_from"), bin_of("blocked_until"))))
    packets = tables.read(spark, base, "packets").select(
        "packet_id", "ts", F.col("src_ip").alias("source_ip"), bin_of("ts").alias("bin"))
    # A packet seen on two taps repeats as a whole; few packets are left to compare here.
    return (packets.join(binned, ["source_ip", "bin"])
            .where("ts >= blocked_from and ts < blocked_until").dropDuplicates(["packet_id"])
            .select("packet_id", "ts", F.col("source_ip").alias("src_ip"), "blocked_from",
                    "blocked_until"))


BLOCKED_TRAFFIC_SQL = f"""
with e as (select distinct * from sec_events where ts is not null and source_ip is not null),
b as (
  select source_ip, ts from e where lower(trim(severity)) in ('high', 'critical')
  union
  select e.source_ip, e.ts from e join ({events.BRUTE_FORCE_FREQUENCY_SQL}) f
    on f.ts = e.ts and f.group_key
      = 'source_ip:' || e.source_ip || '|target_user:' || coalesce(e.target_user, 'unknown')
  where lower(trim(e.event_type)) = 'login_failed'),
g as (select *, coalesce(ts - lag(ts) over (partition by source_ip order by ts) > interval 1 hour,
        true)::int as begins from b where source_ip != '127.0.0.1'),
s as (select *, sum(begins) over (partition by source_ip order by ts) as block from g),
j as (select source_ip, min(ts) as blocked_from, max(ts) + interval 1 hour as blocked_until
      from s group by source_ip, block)
select packet_id, ts, src_ip, blocked_from, blocked_until
from (select distinct on (packet_id) * from packets) p join j
  on p.src_ip = j.source_ip and p.ts >= blocked_from and p.ts < blocked_until
"""
