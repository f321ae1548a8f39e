"""Structured Streaming forms of the analyses.

Each builder takes a streaming DataFrame and returns a streaming DataFrame (or starts a
query for ``foreachBatch`` pipelines); callers choose the sink, the trigger and the
checkpoint location, which makes restarts resume where they stopped.
"""
