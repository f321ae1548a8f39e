"""Jobs that keep tables from run to run: a second run stores nothing twice and loses nothing."""

from collections import Counter

import pytest

from nightjar.plans import detect, events, logs, models, network, scans
from nightjar.sources import sinks


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_alerts_and_events_are_stored_once(spark, request, tmp_path, tables):
    base, alerts, archive = request.getfixturevalue(tables), f"{tmp_path}/alerts", f"{tmp_path}/days"
    for _ in range(2):
        found = events.promote_events(spark, base, alerts, archive)
    assert rows(spark.read.parquet(alerts).select(found.columns)) == rows(found)
    source = spark.read.parquet(f"{base}/sec_events.parquet").distinct()
    assert rows(spark.read.parquet(archive).select(source.columns)) == rows(source)


def test_expired_events_leave_the_stored_table(spark, sf001, tmp_path):
    path = str(tmp_path / "events")
    for days in (30, 10, 10):
        found = events.apply_retention(spark, sf001, days=days, path=path)
        source = spark.read.parquet(f"{sf001}/sec_events.parquet").distinct()
        kept = source.where(f"ts is null or ts >= timestamp '2024-03-31' - interval {days} days")
        assert rows(spark.read.parquet(path).select(source.columns)) == rows(kept)
    assert 0 < found.where("expired").count() < found.count()


def test_envelopes_are_split_into_events_and_dead_letters(spark, sf001, tmp_path):
    for _ in range(2):
        valid = logs.ingest_envelopes(spark, sf001, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/events")
    rejected = spark.read.parquet(f"{tmp_path}/dead_letters")
    assert rows(stored.select(valid.columns)) == rows(valid)
    assert rows(rejected.select("line_no", "line", "reject_reason")) == rows(logs.envelope_rejects(spark, sf001))
    assert stored.count() + rejected.count() == logs.envelope_lines(spark, sf001).count()


def test_scans_replace_themselves_in_the_archive(spark, sf001, tmp_path):
    for _ in range(2):
        found = scans.ingest_scan_results(spark, sf001, str(tmp_path / "scans"))
    archive = spark.read.parquet(str(tmp_path / "scans"))
    assert rows(archive.select(found.columns)) == rows(found) and "month" in archive.columns


def test_merged_feed_is_the_next_current_feed(spark, sf001, tmp_path):
    path = str(tmp_path / "feed")
    first = rows(detect.merge_indicator_feed(spark, sf001, path=path))
    assert first == rows(spark.read.parquet(path)) == rows(detect.merge_indicator_feed(spark, sf001, path=path))


def test_watchlist_grows_and_is_kept(spark, sf001, tmp_path):
    path = str(tmp_path / "watchlist")
    before = rows(network.traffic_risk(spark, sf001, path))
    watched = rows(spark.read.parquet(path))
    sinks.append_new(spark.read.parquet(f"{sf001}/connections.parquet").where("remote_ip is not null")
                     .select("remote_ip"), path, ["remote_ip"])
    after = network.traffic_risk(spark, sf001, path)
    assert max(watched.values()) == 1 and sum(before.values()) == after.count()
    assert after.where("risk < 50").count() == 0


def test_unified_table_is_split_by_day_and_replaced(spark, sf001, tmp_path):
    path = str(tmp_path / "unified")
    first = rows(detect.unify_events(spark, sf001, path))
    assert first == rows(detect.unify_events(spark, sf001, path)) == rows(detect.unify(spark, sf001))
    assert spark.read.parquet(path).where("to_date(ts) != day").count() == 0


def test_a_separate_run_scores_with_the_saved_forest(spark, sf001, tmp_path):
    fitted = models.host_anomaly_forest(spark, sf001, str(tmp_path / "model"))
    assert rows(fitted) == rows(models.score_host_samples(spark, sf001, str(tmp_path / "model")))


def test_log_files_are_read_once(spark, sf001, tmp_path):
    base, lines = tmp_path / "base", spark.read.parquet(f"{sf001}/log_lines.parquet").limit(500).checkpoint()
    for part in range(2):
        lines.where(f"line_no % 2 = {part}").write.mode("append").parquet(f"{base}/log_lines.parquet")
        found = [rows(logs.read_log_files(spark, str(base), str(tmp_path / "kept"))) for _ in range(2)]
        whole = logs.logs.nonblank_lines(spark.read.parquet(f"{base}/log_lines.parquet"))
        assert found[0] == found[1] == rows(whole.select("source", "line_no", "line"))


def test_only_keys_that_are_not_stored_are_appended(spark, tmp_path):
    table = spark.createDataFrame([(1, "2024-03-01"), (1, "2024-03-01"), (2, None), (3, "2024-03-02")],
                                  "k int, day string").selectExpr("k", "cast(day as date) day")
    path = str(tmp_path / "t")
    sinks.append_new(table.where("k = 9"), path, ["k"], "day")
    sinks.append_new(table.where("k != 3"), path, ["k"], "day")
    sinks.append_new(table, path, ["k"], "day")
    assert sorted(r.k for r in spark.read.schema(table.schema).parquet(path).collect()) == [1, 2, 3]
