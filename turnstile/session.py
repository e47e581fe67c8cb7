"""Spark session settings and the shared working folder.

Jobs that write tables or cut lineage use a folder under the cluster's
``spark.checkpoint.dir`` (a shared file system on a cluster). The folder
is read from the session; a local session without one gets a fresh
folder under the system temporary directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for the lifecycle jobs: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions,
# also where that costs an extra shuffle (the following aggregates combine
# on the map side, so that shuffle is small).
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the job settings, for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName("turnstile")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime-modifiable job settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh local folder.

    Executors on other machines can't see such a folder, so a cluster session
    must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master!r} share")
        root = tempfile.mkdtemp(prefix="turnstile-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job under the shared root."""
    return f"{checkpoint_root(spark)}/turnstile-runs/{name}-{uuid.uuid4().hex[:12]}"


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once under the shared working folder and read them back.

    What follows starts from the files, so the work before them is neither
    repeated for each use nor lost with an executor.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: Rows, and shuffled bytes, that one task of a large job should take.
TASK_ROWS, TASK_BYTES = 250_000, "8m"


@contextmanager
def tasks_by_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let the shuffles of queries run inside grow in number of tasks with ``rows``, not in size of each task.

    Adaptive execution joins small partitions but never splits those of a
    grouping, so it has to start with enough of them.
    """
    count = str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS)))
    settings = {
        "spark.sql.shuffle.partitions": count,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": count,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
