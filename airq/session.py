"""Session settings the pipeline relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, broadcast switching), and
# ANSI mode left on (the code uses try_* casts throughout).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Spark deals rows to up to this many partitions straight into files (its default of
# spark.shuffle.sort.bypassMergeThreshold); for more, a task holds what it deals in memory.
DEALT_TO_FILES = 200


def partitions_for(rows: int, per_task: int, least: int) -> int:
    """Partitions to sort ``rows`` in: about ``per_task`` rows each, or more rows once there
    are as many partitions as can be dealt to without memory."""
    return max(least, min(DEALT_TO_FILES, -(-rows // per_task)))


def build_session(master: str | None = None, app_name: str = "airq",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write there, never to a
    machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        # A single-machine session has no other executors: a fresh local
        # folder is shared by construction.
        path = tempfile.mkdtemp(prefix="airq-shared-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; see :func:`shared_dir`."""
    return shared_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
