"""Correlations over streams: the rows of many keys share a state, and each key is judged alone."""

from __future__ import annotations

from datetime import datetime, timedelta

from nightjar.streaming import jobs

START = datetime(2024, 3, 1)
EVENT = ("event_id string, ts timestamp, event_type string, user string, target_user string, "
         "source_ip string, host string")


def streamed(spark, folder, batches, schema, build):
    """Runs a job over the batches, one file each; returns its rows and the most states it held."""
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    result = build(jobs.read_stream(spark, f"{folder}/in", spark.createDataFrame([], schema).schema))
    query = jobs.start(result, f"{folder}/out", f"{folder}/progress")
    query.awaitTermination()
    states = max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]
                 if s["operatorName"] == "applyInPandasWithState")
    return spark.read.schema(result.schema).parquet(f"{folder}/out"), states


def event(minute, kind, user, source="10.0.0.1", host="h"):
    return (f"{user}-{minute}", START + timedelta(minutes=minute), kind, user, user, source, host)


def test_silences_remember_each_time_of_a_host_once(spark, tmp_path):
    # Events that differ in type and user only, in both batches; some have no host or no time.
    crowd = [event(m, kind, user, host=host) for m in (0, 10) for kind in "xyz" for user in "ab"
             for host in ("h", None)]
    crowd.append(("none", None, "x", "a", "a", None, "h"))
    batches = [crowd, crowd + [event(11, "x", "a", host="h")], [event(9000, "x", "end", host=None)]]
    for batch in batches:
        spark.createDataFrame(batch, EVENT).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    found = jobs.silent_hosts(jobs.read_stream(spark, f"{tmp_path}/in", spark.createDataFrame([], EVENT).schema))
    query = jobs.start(found, f"{tmp_path}/out", f"{tmp_path}/progress")
    query.awaitTermination()
    remembered = max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]
                     if s["operatorName"] == "dedupeWithinWatermark")
    assert remembered == 6  # minutes 0 and 10 with and without a host, minute 11 and the end
    assert [tuple(r) for r in spark.read.schema(found.schema).parquet(f"{tmp_path}/out").collect()] == [
        ("h", START, START + timedelta(minutes=10))]
