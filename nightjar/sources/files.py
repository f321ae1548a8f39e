"""File sources: hashed file inventories and exported log files read line by line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.sources.logs import strip


def file_inventory(spark: SparkSession, paths: str | Sequence[str],
                   suffixes: Sequence[str] | None = None) -> DataFrame:
    """Recursive listing with size, modification time and SHA-256 of the content.

    The binary-file source reads each file as one row; the content column is consumed
    by the hash inside the scan, so no file body leaves the executor that read it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    df = reader.load(paths)
    if suffixes:
        cond = F.lit(False)
        for s in suffixes:
            cond = cond | F.lower("path").endswith(s.lower())
        df = df.filter(cond)
    return df.select("path", F.col("length").alias("size"),
                     F.col("modificationTime").alias("mtime"),
                     F.sha2("content", 256).alias("sha256"))


def read_log_lines(spark: SparkSession, path: str, stream: bool = False,
                   max_files: int = 10) -> DataFrame:
    """(source, line) for every non-blank line of the text files under ``path``.

    Lines are stripped of spaces, tabs, CR and LF; invalid bytes stay as replacement
    characters. As a stream, each file is read once and the checkpoint of the query
    records which files were delivered, so a restart neither repeats nor skips lines.
    """
    if stream:
        raw = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files)
                    .option("recursiveFileLookup", "true").load(path))
    else:
        raw = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    lines = raw.select(F.col("_metadata.file_path").alias("source"), strip(F.col("value")).alias("line"))
    return lines.filter(F.length("line") > 0)
