"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle
# partitions at runtime; skew-join splitting handles hot film keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir`` (the cluster's shared
    folder). When the session has none, the SparkContext's checkpoint folder is
    used. Failing that, a local session works below its SQL warehouse folder; on
    a cluster, where that may be a folder of one machine, this raises an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a unique child folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marquee_work"
    sc.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the working folder for one run of a job."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    work_dir(spark)
