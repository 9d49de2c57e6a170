"""Helpers that depend on the running SparkSession."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate tables, stream checkpoints or exports without
    an explicit target put them under this folder, never on a machine-local
    temporary path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder "
            "or pass explicit target paths"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}"


def steady_dir(spark: SparkSession, name: str, location: str) -> str:
    """The folder under the shared folder where a job over ``location`` keeps ``name``, the same in every run."""
    return f"{shared_dir(spark)}/ledgerspark/{name}-{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a result is read several times or its sources are about to be
    overwritten; a lost executor then re-reads the checkpoint files instead of
    recomputing (or re-reading a rewritten source).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
