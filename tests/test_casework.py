"""Incidents, exposures and the spread of attackers on small tables made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from nightjar.plans import casework, movement, scans

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(minute):
    return START + dt.timedelta(minutes=minute)


def test_repeated_failed_logins_form_incidents(spark, odd, tmp_path):
    schema = spark.read.parquet(f"{odd}/sec_events.parquet").schema
    blank = dict.fromkeys(schema.names)

    def event(minute, **fields):
        when = None if minute is None else at(minute)
        return tuple((blank | {"ts": when, "received_at": START, "source": "made-up",
                               "source_ip": "10.0.0.9", **fields}).values())

    login = {"event_type": "login_failed", "severity": "low", "target_user": "eve", "host": "h1"}
    rows = [event(m, **login) for m in (0, 1, 2, 3, 4, 5)]
    rows += [event(35, severity=" HIGH", host="h2"), event(66, severity="critical"),
             event(None, severity="high"), event(None, severity="high", host="h3")]
    spark.createDataFrame(rows + rows[:3], schema).write.parquet(f"{tmp_path}/sec_events.parquet")
    spark.createDataFrame([], "alert_id string, seq long, action string, is_threat boolean").write.parquet(
        f"{tmp_path}/alert_updates.parquet")
    found = casework.group_incidents(spark, str(tmp_path)).orderBy("first_ts").select(
        F.unix_timestamp("first_ts") - int(START.timestamp()), "events", "severity", "rules", "hosts")
    assert [tuple(r) for r in found.collect()] == [
        (None, 2, "high", ["high_severity"], ["h3"]),
        (4 * 60, 3, "high", ["brute_force", "high_severity"], ["h1", "h2"]),
        (66 * 60, 1, "critical", ["high_severity"], [])]
    rated = {r.rule_name: (r.events, r.labelled, r.precision, r.recall)
             for r in casework.rate_detection_rules(spark, str(tmp_path)).collect()}
    assert set(rated) == set(casework.RULE_NAMES) and rated["brute_force"] == (2, 0, None, None)
    assert rated["Root login"] == (0, 0, None, None)


def test_an_exposure_ends_when_a_scan_clears_it_and_may_return(spark):
    db = spark.createDataFrame([("V1", "ssh", [">=1,<2", ">=1.5,<3"], "HIGH", None)],
                               "vuln_id string, service string, affected_versions array<string>, "
                               "severity string, remediation string")
    states = [("open", "1.7"), ("open", None), ("filtered", None), ("open", "3.0"), ("open", "2.9"),
              ("closed", None), ("open", "1.0"), ("open", "1.1")]
    rows = [(100 - i, "h", "tcp", 22, state, version, None, at(i)) for i, (state, version) in enumerate(states)]
    found = scans.exposures(spark.createDataFrame(
        rows + rows, "scan_id long, host string, protocol string, port int, state string, "
        "version string, banner string, ts timestamp"), db).orderBy("found_at")
    assert [(r.first_scan, r.severity, r.fixed_at and r.fixed_at.minute) for r in found.collect()] == [
        (100, "high", 3), (96, "high", 5), (94, "high", None)]


def plain_spread(packets, attackers):
    """Follow packets in order of time; those of one moment don't build on each other."""
    reached = {}
    for when in sorted({p[0] for p in packets}):
        now = sorted(p for p in packets if p[0] == when)
        new = [(dst, (when, number, src)) for _, number, src, dst in now
               if dst not in attackers and (src in attackers or src in reached)]
        for dst, how in new:
            if dst not in reached:
                reached.setdefault(dst, how)
    return reached


def test_spread_equals_following_packets_in_time(spark):
    rng = random.Random(4)
    packets = [(rng.randrange(60), n, f"m{rng.randrange(40)}", f"m{rng.randrange(40)}") for n in range(150)]
    packets += [(100 + i, 1000 + i, f"c{i}" if i else "m0", f"c{i + 1}") for i in range(6)]
    table = spark.createDataFrame([(at(t), *rest) for t, *rest in packets + packets[:20]],
                                  "ts timestamp, packet_id long, src string, dst string")
    attackers = spark.createDataFrame([("m0",), ("m7",)], "address string")
    found = {r.address: (r.packet_id, r.from_ip)
             for r in movement.reached_addresses(table, attackers).collect()}
    wanted = {a: how[1:] for a, how in plain_spread(packets, {"m0", "m7"}).items()}
    assert found == wanted and len(found) > 15 and "c6" in found
    assert movement.reached_addresses(table, attackers.limit(0)).count() == 0
