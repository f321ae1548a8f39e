"""Sequence scores of user days against a direct computation; the actions are made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from nightjar.plans import models


def test_scores_follow_the_order_of_actions(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 3, 1, 20)
    rows = []
    for user in ("ann", "bo", ""):
        for i in range(150):
            rows.append((user, start + dt.timedelta(minutes=draw.randrange(600)), "login" if i % 2 else "read"))
    # One user does things in an order that nobody else does.
    rows += [("eve", start + dt.timedelta(minutes=i), a) for i, a in enumerate(["wipe", "login", "wipe", "grant"])]
    rows += [("one", start, "login")]
    days = defaultdict(list)
    for user, ts, action in rows:
        days[user, ts.date()].append((ts, action))
    pairs = {k: [(a[1], b[1]) for a, b in zip(sorted(v), sorted(v)[1:])] for k, v in days.items()}
    times = Counter(p for own in pairs.values() for p in own)
    starts = Counter(a for own in pairs.values() for a, _ in own)
    kinds = len({r[2] for r in rows})
    found = models.sequence_scores(spark.createDataFrame(rows, "user string, ts timestamp, action string"))
    found = {(r.user, r.day): r for r in found.collect()}
    assert found.keys() == days.keys()
    for key, own in pairs.items():
        want = sum(1 - (times[p] + 1) / (starts[p[0]] + kinds) for p in own) / len(own) if own else None
        assert found[key].events == len(days[key])
        assert found[key].sequence_score == (want if want is None else pytest.approx(want))
    scores = {k: r.sequence_score for k, r in found.items() if r.sequence_score is not None}
    assert max(scores, key=scores.get)[0] == "eve"


def test_every_user_day_has_a_risk(spark, sf001):
    rows = models.score_user_days(spark, sf001).collect()
    events = spark.read.parquet(f"{sf001}/sec_events.parquet").where("ts is not null and user is not null")
    assert sum(r.events for r in rows) == events.distinct().count()
    assert len({(r.user, r.day) for r in rows}) == len(rows)
    for r in rows:
        parts = [x for x in (r.sequence_score, r.threat_probability) if x is not None]
        assert r.risk == pytest.approx(sum(parts) / len(parts))
    assert len({r.alert_level for r in rows}) > 1
