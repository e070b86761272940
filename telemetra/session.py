"""Session settings every job relies on, and the shared work folder.

All times are UTC, and payloads may repeat an object key (the last one wins),
so each job calls :func:`configure` on the session it is given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the decode and rollup rules depend on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Settings that help at scale but are not needed for correct results.
ADVISED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Where one side's share of every task is small, the other side is joined without being sorted.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Largest dimension, in bytes, that joins may broadcast after measuring it.
BROADCAST_LIMIT_KEY = "telemetra.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def configure(spark: SparkSession) -> SparkSession:
    """Apply the UTC and duplicate-key settings (and adaptive execution) to ``spark``."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in ADVISED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def broadcast_limit(spark: SparkSession) -> int:
    """Byte budget under which a measured dimension is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a cluster this must be ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``), visible to every executor.  Only a single-machine
    ``local`` session with none set gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs that keep state need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="telemetra-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/telemetra/{name}-{uuid.uuid4().hex[:12]}"
