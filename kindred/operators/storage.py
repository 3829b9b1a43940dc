"""Where jobs cut lineage and write their tables.

Lineage is cut with a reliable ``checkpoint()`` into the shared folder named by
the session setting ``spark.checkpoint.dir`` (or an explicitly set checkpoint
directory). Jobs that write tables put them under ``kindred.work.dir`` when set,
else under the checkpoint folder. Nothing is ever written to a machine-local
temporary folder: if neither setting exists the job stops with an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "kindred.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; registers it if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def stable_job_dir(spark: SparkSession, job: str) -> str:
    """A fixed folder for ``job``; reruns overwrite the tables inside it."""
    return f"{work_dir(spark)}/{job}/current"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in a fresh folder of ``job`` and read it back.

    Columns are compressed, so large intermediate tables take far less room than in a checkpoint.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
