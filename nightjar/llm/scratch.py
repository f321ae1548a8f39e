"""Intermediate tables in the shared work folder.

A written table cuts the lineage of iterative work and outlives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.session import run_dir


#: A table of a few numbers per row is sent to every task up to this many rows.
BROADCAST_ROWS = 2_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it has few enough rows; else joins shuffle it."""
    few = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(table) if few else table


class Scratch:
    """The tables of one run, in a new folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)
        self.written = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Delete a table that :meth:`keep` wrote, once nothing will read it again."""
        jvm = self.spark.sparkContext._jvm
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if folder.rsplit("/", 2)[-2] == self.folder.rsplit("/", 1)[-1]:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(
                    path, True)
