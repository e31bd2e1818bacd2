"""Session set-up and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put them
under the folder the cluster names in ``spark.checkpoint.dir``: a shared,
fault-tolerant location every executor can reach.  Each run takes a fresh
sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on; applied only where the session lacks them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None, app_name: str = "tidewire", conf: dict | None = None
) -> SparkSession:
    """A session with the recommended settings (for command-line runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would lose
    data when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that write"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewire/{job}-{uuid.uuid4().hex[:12]}"
