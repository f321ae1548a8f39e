"""Flows, address ratings and blocks on small inputs made for the test."""

import datetime as dt
import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from nightjar.operators.sessions import sessions
from nightjar.plans import traffic

START = dt.datetime(2024, 3, 1)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_sessions_join_across_bucket_borders(spark):
    draw = random.Random(1)
    times = {k: sorted(draw.choices(range(0, 40_000, 25), k=60)) for k in ("a", "b", None)}
    rows = [(k, at(t), t, 1) for k in times for t in times[k]] + [("a", None, 0, 1)]
    want = set()
    for k, own in times.items():
        first = last = own[0]
        n = 0
        for t in [*own, 10**9]:
            if t - last > 900:
                want.add((k, at(first), at(last), first, n))
                first, n = t, 0
            last, n = t, n + 1
    df = spark.createDataFrame(rows, "k string, ts timestamp, low long, n long").repartition(4)
    found = sessions(df, ["k"], "ts", 900, least=["low"], total=["n"]).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def packets_at(spark, tmp_path, rows):
    (spark.createDataFrame(rows, """packet_id long, ts timestamp, length int, protocol string,
        src_ip string, dst_ip string, src_port int, dst_port int""")
     .write.parquet(f"{tmp_path}/packets.parquet"))
    return str(tmp_path)


def test_flows_go_both_ways_and_last_over_long_gaps(spark, tmp_path):
    a, b = ("10.0.0.9", 5000), ("10.0.0.1", 443)
    def packet(i, t, size, s, d):
        return i, at(t), size, "TCP", s[0], d[0], s[1], d[1]
    rows = [packet(1, 3500, 10, a, b), packet(2, 3700, 200, b, a), packet(2, 3700, 200, b, a),
            packet(3, 7300, 30, a, b), packet(4, 10901, 7, b, a), packet(5, 0, 5, a, a),
            packet(6, 3600, 5, a, a), packet(7, 1, 9, ("x", None), ("x", 0)),
            packet(8, 2, 8, ("x", 0), ("x", None))]
    found = traffic.network_flows(spark, packets_at(spark, tmp_path, rows)).collect()
    assert {tuple(r) for r in found} == {
        (*a, *b, "TCP", at(3500), at(7300), 3800.0, 3, 40, 200),
        (*b, *a, "TCP", at(10901), at(10901), 0.0, 1, 7, 0),
        (*a, *a, "TCP", at(0), at(3600), 3600.0, 2, 10, 0),
        ("x", None, "x", 0, "TCP", at(1), at(2), 1.0, 2, 9, 8)}


ADDRESSES = ["10.1.2.3", " 10.1.2.3 ", "10.1.2.255", "10.200.0.1", "010.1.2.3", "10.1.2", "256.1.1.1", "",
             "2001:db8::1", "2001:DB8:0:0:0:0:0:1", "2001:0db8::0:1", "2001:db8:8000::", "::ffff:10.1.2.3",
             "::", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "1::2::3", ":1:2:3:4:5:6:7", "12345::", "fe80::1%eth0",
             "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "1:2:3:4:5:6:1.2.3.4", "::1.2.3.04", "10.1.2.3\n", None]
RANGES = ["10.1.2.3/33", "10.1.2.0/24 ", "10.0.0.0/8", "10.1.2.0/24", "10.1.2.3/8", "2001:db8::/33", "2001:DB8::/32",
          "::ffff:0:0/96", "::ffff:10.1.2.3", "nonsense", "", "10.0.0.0/", "1:2:3:4:5:6:7:0", "8000::/1",
          "10.1.2.3", "ffff::/129", "::/127"]


@pytest.mark.parametrize("order", [1, -1])
def test_ratings_agree_with_python_addresses(spark, order):
    ranges = [(i, c, None if i % 3 else f"c{i}") for i, c in enumerate(RANGES[::order])]
    networks = []
    for i, text, category in ranges:
        try:
            networks.append((ipaddress.ip_network(text.strip(" ")), text.strip(" "), category))
        except ValueError:
            pass
    want = set()
    for text in {a.strip(" ") for a in ADDRESSES if a is not None}:
        try:
            address = ipaddress.ip_address(text if "%" not in text else "no")
            hits = [n for n in networks if n[0].version == address.version and address in n[0]]
            want.add((text, "high_risk", *hits[0][1:]) if hits else (text, "low_risk", None, None))
        except ValueError:
            want.add((text, "unknown", None, None))
    found = traffic.rate_addresses(
        spark.createDataFrame([(a,) for a in ADDRESSES], "address string"),
        spark.createDataFrame(ranges, "range_id long, cidr string, category string")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_every_address_of_the_fleet_is_rated_as_python_does(spark, sf001):
    ranges = sorted(map(tuple, spark.read.parquet(f"{sf001}/ip_ranges.parquet").select(
        "range_id", F.trim("cidr"), "category").collect()))
    networks = []
    for _, text, category in ranges:
        try:
            networks.append((ipaddress.ip_network(text), text, category))
        except ValueError:
            pass
    found = traffic.ip_reputation_feed(spark, sf001).collect()
    assert any(r.reputation == "high_risk" for r in found)
    for r in found[::7]:
        hit = next((n for n in networks if ipaddress.ip_address(r.address) in n[0]), (None, None, None))
        assert (r.cidr, r.category) == hit[1:], r


def test_blocks_that_touch_are_one(spark):
    alerts = spark.createDataFrame(
        [("a", at(0)), ("a", at(3600)), ("a", at(7201)), ("b", at(5)), ("127.0.0.1", at(5)), (None, at(5)),
         ("b", None)], "source_ip string, ts timestamp")
    assert {tuple(r) for r in traffic.blocks(alerts).collect()} == {
        ("a", at(0), at(7200)), ("a", at(7201), at(10801)), ("b", at(5), at(3605))}
