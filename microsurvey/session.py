"""Session-level helpers: shared storage locations and recommended settings."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.microsurvey.output.dir"

# Settings the jobs are tuned for. Adaptive execution coalesces the small
# post-aggregation partitions and splits skewed shuffle partitions at runtime,
# both towards the advisory partition size. Spark removes the checkpoint files
# of intermediates once nothing references them, so the shared checkpoint
# folder does not fill up over a long session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "microsurvey", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``spark.checkpoint.dir`` is left to the cluster configuration; when it is
    unset and the master is local, a fresh local folder is used so that
    checkpoints and written reports still have a home.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder comes from ``spark.checkpoint.dir``. Only a local session with
    no such setting gets a fresh temporary folder; on a cluster the setting is
    required, because executors must share it.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not _is_local(spark):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="microsurvey-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and continue from there.

    For an intermediate result that feeds several branches of a job: the
    branches read the checkpoint instead of recomputing its lineage, and an
    executor lost later does not send the job back to the source. The rows
    are cached while the checkpoint is written, so they are computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their reports.

    ``spark.microsurvey.output.dir`` wins when set; otherwise reports go to a
    ``microsurvey-output`` folder beside the session's checkpoints, which is
    shared storage on a cluster.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/microsurvey-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of one named output below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
