"""Session settings and the shared working folder for written outputs."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job in this package relies on: UTC session time so that
# epoch-millisecond arithmetic and timestamp rendering agree everywhere, and
# adaptive execution so that shuffle partition counts, join strategies and
# skewed partitions are re-planned from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables written in many batch folders are listed by a bounded number of
    # tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(master: str | None = None, app_name: str = "keyline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the session-level settings the jobs rely on (UTC time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a session that
    runs in one process gets a fresh local folder; on a cluster, where executors
    could not see it, this is an error.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="keyline-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/keyline/{name}/{uuid.uuid4().hex}"
