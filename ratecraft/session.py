"""Session settings and the shared folder that jobs write to.

Jobs write their tables and checkpoints under the folder that the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own; on a cluster the setting is required, because
a machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="ratecraft-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ratecraft-runs/{job}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that `run_folder` named in this run, with what was written to it."""
    if "/ratecraft-runs/" not in folder:
        raise ValueError(f"not a folder of a run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several consumers (the clean panel,
    per-key fit summaries): they read the checkpoint instead of recomputing
    the stages before it, and a lost executor never replays those stages.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
