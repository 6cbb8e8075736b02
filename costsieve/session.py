"""Session helpers: the settings every job relies on and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct and scalable results.
JOB_SETTINGS = {
    # Day boundaries, usage dates and windows are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions,
    # and switch joins to broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Defaults for sessions this package creates (not forced on an existing session):
# let adaptive execution size post-shuffle partitions by data volume rather than
# by the default parallelism, which keeps small stages from fanning out into
# many near-empty tasks on a shared cluster.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def build_session(master: str | None = None, app_name: str = "costsieve",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the cost jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs need on an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            # The setting was made after the context started: let checkpoint() use it too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table-writing jobs")
    local = tempfile.mkdtemp(prefix="costsieve-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/costsieve/{name}-{uuid.uuid4().hex[:12]}"
