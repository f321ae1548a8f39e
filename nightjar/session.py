"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(app: str = "nightjar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job relies on.

    All fleet times are UTC, so the session zone is fixed to UTC. Adaptive execution
    re-plans joins, coalesces small shuffles and splits skewed partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Day, hour and bucket boundaries are UTC in every job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only when the session has none (a local run or a test) is a
    fresh local folder made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="nightjar-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_dir(spark: SparkSession, base: str, name: str) -> str:
    """The folder of a table that jobs over ``base`` keep from run to run."""
    return f"{work_dir(spark)}/{name}/{hashlib.sha1(base.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the work folder for one run of one job."""
    import uuid

    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
