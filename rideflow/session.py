"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results: instants are UTC, and a
# JSON object with a repeated key keeps the last value (as JSON parsers do).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a (possibly shared) session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, streaming progress and the tables they write there.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # Spark Connect: the setting is the only source
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rideflow-")
    context.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/rideflow/{purpose}/{uuid.uuid4().hex}"


def new_run_id() -> str:
    """Identifier of one load or scheduled run."""
    return str(uuid.uuid4())
