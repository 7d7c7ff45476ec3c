"""Session-level helpers: where jobs keep intermediate and output data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach, and it
    must be set there.  Only a local-mode session without the setting gets a
    fresh private folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for job output")
    root = tempfile.mkdtemp(prefix="gavel-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder it uses."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder under the checkpoint root where every run of ``job`` publishes its output."""
    return os.path.join(checkpoint_root(spark), "gavel", "published", job)


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "gavel", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back, so
    several branches that use it do not each recompute its lineage, and a
    lost executor does not reach back past it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """As :func:`materialize`, but written as Parquet, so that Spark knows how
    many bytes the rows take: a join sends them to every task only if they are few.
    ``options`` go to the Parquet writer."""
    path = job_dir(df.sparkSession, name)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
