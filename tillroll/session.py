"""Session helpers: a shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Outputs that executors write and later read (job results, stream state) go
    under it.  When the setting is absent and the session runs in local mode
    (one machine, so its own disk is shared by every task), a scratch folder is
    created and set as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call setCheckpointDir) to a location "
        "every executor can read and write"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder under the shared folder that holds the latest output of ``job``."""
    return f"{shared_root(spark)}/tillroll-latest/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output location for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/tillroll-runs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps start from files that outlive any executor, and expensive or order-dependent
    expressions are evaluated exactly once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
