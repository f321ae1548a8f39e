"""Boundary and property tests of the operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from nightjar.ml.density import density_noise
from nightjar.operators import cases, correlate, rules, windows
from nightjar.plans import network
from nightjar.sources import logs

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)
MIN = 60_000_000


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_frequency_excludes_row_exactly_window_old(spark):
    # Five failures, the oldest exactly 30 minutes before the last: no alert on the last.
    rows = [(f"e{i}", at(s), "10.0.0.1", "bob") for i, s in enumerate([0, 600, 900, 1200, 1800])]
    df = spark.createDataFrame(rows, "event_id string, ts timestamp, source_ip string, target_user string")
    out = correlate.correlate_frequency(df, ["source_ip", "target_user"], 5, 30 * MIN, "brute_force")
    assert out.count() == 0
    rows.append(("e5", at(1799), "10.0.0.1", "bob"))
    df = spark.createDataFrame(rows, df.schema)
    out = correlate.correlate_frequency(df, ["source_ip", "target_user"], 5, 30 * MIN, "brute_force")
    got = {r.event_id: r.in_window for r in out.collect()}
    assert got == {"e5": 5, "e4": 5}
    assert out.first().group_key == "source_ip:10.0.0.1|target_user:bob"


def test_frequency_null_key_reads_unknown(spark):
    rows = [(f"e{i}", at(i), None, "bob") for i in range(3)]
    df = spark.createDataFrame(rows, "event_id string, ts timestamp, source_ip string, target_user string")
    out = correlate.correlate_frequency(df, ["source_ip", "target_user"], 3, 30 * MIN, "x").collect()
    assert [r.group_key for r in out] == ["source_ip:unknown|target_user:bob"]


def test_trailing_count_equals_unsliced_window_across_slices(spark):
    rnd = random.Random(7)
    # Rows spread over three days so that frames cross slice boundaries.
    rows = [(f"e{i}", at(rnd.uniform(0, 3 * 86400)), rnd.choice("ab")) for i in range(400)]
    rows += [("tie1", at(86400 - 10), "a"), ("tie2", at(86400 - 10), "a")]
    df = spark.createDataFrame(rows, "event_id string, ts timestamp, k string")
    w_us = 2 * 3_600_000_000
    sliced = windows.trailing_count(df, ["k"], "ts", w_us, "n", slice_us=86_400_000_000)
    plain = df.withColumn("_u", F.unix_micros("ts")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("k").orderBy("_u").rangeBetween(-(w_us - 1), 0)))
    assert sorted((r.event_id, r.n) for r in sliced.collect()) == sorted(
        (r.event_id, r.n) for r in plain.collect())


def test_running_sum_equals_plain_running_sum(spark):
    rnd = random.Random(3)
    rows = [(i, at(rnd.uniform(0, 5 * 86400)), rnd.choice(["x", "y", None]), rnd.randint(0, 3))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, k string, v int")
    got = windows.running_sum(df, ["k"], "ts", ["ts", "id"], "v", "s")
    plain = df.withColumn("s", F.sum("v").over(Window.partitionBy("k").orderBy("ts", "id").rowsBetween(
        Window.unboundedPreceding, 0)))
    assert sorted((r.id, r.s) for r in got.collect()) == sorted((r.id, r.s) for r in plain.collect())


def test_sequence_needs_order_and_allows_unrelated_events(spark):
    schema = "event_id string, ts timestamp, user string, etype string"
    steps = [F.col("etype") == "login_success", F.col("etype") == "privilege_change",
             F.col("etype") == "admin_action"]
    ok = spark.createDataFrame([("a", at(0), "u", "login_success"), ("b", at(60), "u", "file_access"),
                                ("c", at(120), "u", "privilege_change"), ("d", at(180), "u", "admin_action")],
                               schema)
    hits = correlate.correlate_sequence(ok, steps, ["user"], 30 * MIN).collect()
    assert [(h.event_id, h.start_us) for h in hits] == [("d", int(at(0).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))]
    reversed_ = spark.createDataFrame([("a", at(0), "u", "admin_action"), ("b", at(60), "u", "privilege_change"),
                                       ("c", at(120), "u", "login_success")], schema)
    assert correlate.correlate_sequence(reversed_, steps, ["user"], 30 * MIN).count() == 0


def test_port_scans_twelve_ports_a_second_apart(spark):
    rows = [(i, at(i), "10.9.9.9", 1000 + i) for i in range(1, 13)]
    pk = spark.createDataFrame(rows, "packet_id long, ts timestamp, src_ip string, dst_port int")
    sliding = [r.packet_id for r in correlate.port_scan_sliding(pk).collect()]
    cumulative = sorted(r.packet_id for r in correlate.port_scan_cumulative(pk).collect())
    assert sliding == [12]
    assert cumulative == [11, 12]


def test_after_hours_edges(spark):
    from nightjar.plans.events import _features

    times = [dt.datetime(2024, 3, 5, h, m) for h, m in [(5, 59), (6, 0), (18, 59), (19, 0)]]
    df = spark.createDataFrame([(t, "x") for t in times], "ts timestamp, event_type string")
    _, late = _features(df)
    assert [r[0] for r in df.select(late).collect()] == [1.0, 0.0, 0.0, 1.0]


def test_threat_level_thresholds(spark):
    df = spark.createDataFrame([(0, 2, 0), (0, 3, 0), (1, 0, 0), (0, 0, 6)], "c int, h int, m int")
    lv = [r[0] for r in df.select(correlate.threat_level(F.col("c"), F.col("h"), F.col("m"))).collect()]
    assert lv == ["LOW", "HIGH", "CRITICAL", "MEDIUM"]


def test_field_rule_zero_is_falsy(spark):
    df = spark.createDataFrame([("a", '{"n": 0}'), ("b", '{"n": "0"}'), ("c", "not json")],
                               "event_id string, data string")
    out = rules.match_field_rules(df, [{"name": "R", "match": {"n": "0"}}]).collect()
    assert [r.event_id for r in out] == ["b"]


def test_mixed_logs_dash_size_and_named_user(spark):
    lines = [
        (1, '1.2.3.4 - - [15/Mar/2024:11:22:33 +0000] "GET /a HTTP/1.1" 200 - "-" "ua"'),
        (2, '1.2.3.4 - alice [15/Mar/2024:11:22:33 +0000] "GET /b HTTP/1.1" 200 12 "-" "ua"'),
        (3, '10.20.30.40 - - [02/Jun/2024:07:08:09 +0000] "POST /orders/7 HTTP/2" 201 88 "-" "probe/3"'),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.line_no: (r.log_format, r.user, r.bytes) for r in logs.ingest_mixed_logs(df, 2024).collect()}
    assert got == {1: ("UNPARSED", None, None), 2: ("CLF", "alice", 12), 3: ("APACHE", None, 88)}


def test_syslog_formats(spark):
    lines = [
        (1, "<13>Jun  2 07:08:09 db7 backup: volume 3 finished"),
        (2, '<13>1 2024-03-15T11:22:33Z host app 1 ID1 [id a="b"] msg'),
        (3, "<13>1 2024-03-15T11:22:33Z host app 1 ID1 - msg"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.line_no: r for r in logs.ingest_syslog(df, 2024).collect()}
    assert (got[1].format, got[1].host, got[1].tag, got[1].message) == (
        "RFC3164", "db7", "backup", "volume 3 finished")
    assert got[2].format == "RAW" and got[2].priority is None
    assert got[3].format == "RFC5424" and got[3].app_name == "app" and got[3].priority == 13
    tri = logs.triage_syslog(df.limit(1)).first()
    assert (tri.facility, tri.level, tri.urgent) == (1, 5, False)


def test_ip_reputation_edges(spark):
    df = spark.createDataFrame([("185.1.2.3",), ("::1",), ("999.1.1.1",), ("192.168.4.4",)], "address string")
    got = {r.address: (r.reputation, r.reason) for r in network.ip_reputation_of(df).collect()}
    assert got == {"185.1.2.3": ("high_risk", "in 185.0.0.0/8"), "::1": ("low_risk", None),
                   "999.1.1.1": ("unknown", None), "192.168.4.4": ("high_risk", "in 192.168.0.0/16")}


def test_alert_updates_last_write_wins(spark):
    alerts = spark.createDataFrame([("a1", "new"), ("a2", "new")], "alert_id string, status string")
    ups = spark.createDataFrame([
        ("a1", 1, at(0), "assign", "ann", None, None),
        ("a1", 2, at(10), "assign", "bob", None, None),
        ("a1", 3, at(20), "resolve", "bob", "done", True),
        ("zz", 1, at(0), "assign", "eve", None, None)],
        "alert_id string, seq long, ts timestamp, action string, actor string, notes string, false_positive boolean")
    got = {r.alert_id: r for r in cases.apply_alert_updates(alerts, ups).collect()}
    assert set(got) == {"a1", "a2"}
    assert (got["a1"].status, got["a1"].assigned_to, got["a1"].false_positive) == ("resolved", "bob", True)
    assert got["a2"].status == "new"


def test_weak_ssh_findings(spark):
    inv = spark.createDataFrame([("h", "kex", "diffie-hellman-group14-sha1"), ("h", "kex", "curve25519-sha256"),
                                 ("h", "cipher", "3des-cbc"), ("g", "cipher", "aes256-gcm")],
                                "host string, kind string, algorithm string")
    got = sorted((r.host, r.finding, tuple(r.algorithms)) for r in cases.weak_ssh_findings(inv).collect())
    assert got == [("h", "weak_cipher", ("3des-cbc",)), ("h", "weak_key_exchange", ("diffie-hellman-group14-sha1",))]


def _brute_noise(points: np.ndarray, eps: float, min_samples: int) -> set[int]:
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    return {i for i in range(len(points)) if not core[i] and not (near[i] & core).any()}


def test_density_noise_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 0.2, (150, 3)), rng.uniform(-4, 4, (30, 3))])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id long, a double, b double, c double")
    got = {r.id for r in density_noise(df, ["a", "b", "c"], ["id"], 0.3, 2).collect()}
    mean, std = pts.mean(0), pts.std(0)
    assert got == _brute_noise((pts - mean) / std, 0.3, 2)


def _reference_forest(x: np.ndarray, trees=100, sample=256, height=8, seed=1) -> np.ndarray:
    """A plain single-machine isolation forest, written independently for comparison."""
    rng = np.random.default_rng(seed)

    def c(n):
        return 0.0 if n <= 1 else (1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n)

    def path(point, data, depth):
        if depth >= height or len(data) <= 1:
            return depth + c(len(data))
        spans = data.max(0) - data.min(0)
        cand = np.flatnonzero(spans > 0)
        if not len(cand):
            return depth + c(len(data))
        f = rng.choice(cand)
        t = rng.uniform(data[:, f].min(), data[:, f].max())
        side = data[:, f] < t
        return path(point, data[side] if point[f] < t else data[~side], depth + 1)

    samples = [x[rng.choice(len(x), min(sample, len(x)), replace=False)] for _ in range(trees)]
    return np.array([2 ** (-np.mean([path(p, s, 0) for s in samples[:30]]) / c(sample)) for p in x])


def test_web_attack_categories(spark):
    df = spark.createDataFrame([("/../../etc/passwd",), ("/q?x=1' OR '1'='1",), ("/a?x=<script>",),
                                ("/run?cmd=;cat%20/etc/shadow",), ("/plain",)], "uri string")
    got = [tuple(r.categories) for r in rules.detect_web_attacks(df).collect()]
    assert got == [("traversal",), ("sql_injection",), ("xss",), ("shell",)]


def _brute_sliding(rows, w_s=60):
    out = {}
    for pid, t, src, port in rows:
        ports = {p for q, u, s, p in rows if s == src and p not in (None, 0) and t - w_s < u < t}
        out[pid] = len(ports)
    return out


def test_sliding_port_scan_equals_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        src = rnd.choice(["a", "b", "c"])
        t = rnd.choice([rnd.uniform(0, 400), float(rnd.randint(0, 400))])
        port = rnd.choice([None, 0] + list(range(1, 25)))
        rows.append((i, t, src, port))
    rows += [(1000, 100.0, "a", 5), (1001, 160.0, "a", 6), (1002, 160.0, "a", 7)]
    df = spark.createDataFrame([(p, at(t), s, q) for p, t, s, q in rows],
                               "packet_id long, ts timestamp, src_ip string, dst_port int")
    want = {k: v for k, v in _brute_sliding(rows).items() if v > 3}
    got = {r.packet_id: r.distinct_ports for r in correlate.port_scan_sliding(df, n=3).collect()}
    assert got == want
    # Slices of 70 s put many slice edges inside the 60 s frames.
    sliced = correlate.port_scan_sliding(df, n=3, slice_us=70 * 1_000_000)
    assert {r.packet_id: r.distinct_ports for r in sliced.collect()} == want


def test_next_time_equals_lead(spark):
    rnd = random.Random(4)
    rows = [(i, at(rnd.uniform(0, 4 * 86400)), rnd.choice(["h1", "h2"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, host string")
    got = windows.next_time(df, ["host"], "ts", "nxt")
    plain = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("host").orderBy("ts")))
    assert sorted((r.ts, r.host, r.nxt) for r in got.collect()) == sorted(
        (r.ts, r.host, r.nxt) for r in plain.collect())


def test_row_buckets_equal_plain_row_frames(spark):
    rnd = random.Random(12)
    rows = [(i, at(rnd.uniform(0, 3 * 86400)), rnd.choice(["h1", "h2"]), rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, host string, v int")
    tagged = windows.with_row_buckets(df, ["host"], "ts", ["ts", "id"], 4, bucket_rows=37)
    w = Window.partitionBy("host", "_b").orderBy("_idx").rowsBetween(-4, 0)
    got = tagged.withColumn("s", F.sum("v").over(w)).filter(F.col(windows.OWN))
    plain = df.withColumn("s", F.sum("v").over(Window.partitionBy("host").orderBy("ts", "id").rowsBetween(-4, 0)))
    assert sorted((r.id, r.s) for r in got.collect()) == sorted((r.id, r.s) for r in plain.collect())
