"""Jobs that turn raw exported records (log lines, Windows records, packets, scans,
files) into typed DataFrames, plus the writers for archives and reports."""
