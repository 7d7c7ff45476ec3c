"""Job output that a rerun replaces in one step.

Each run writes to a new folder.  Only when all of it is there does a small
record name that folder as the latest version, and readers follow the record.
So a reader never sees half of a run, a run that stops midway leaves the earlier
version in place, and two runs leave one version to read.  Nothing is deleted:
folders that no record's latest line names can be expired by the storage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
_RECORD = "number long, version string"


def _latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    try:
        records = spark.read.schema(_RECORD).json(os.path.join(folder, "published"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = records.agg(F.max(F.struct("number", "version")).alias("r")).first()["r"]
    return (last["number"], last["version"]) if last else (0, None)


def latest_version(spark: SparkSession, folder: str) -> str:
    """The path of the latest whole version in ``folder``."""
    version = _latest(spark, folder)[1]
    if version is None:
        raise FileNotFoundError(f"no version has been published in {folder}")
    return os.path.join(folder, version)


def publish(spark: SparkSession, folder: str, write: Callable[[str], T]) -> T:
    """Call ``write`` with a new path in ``folder``, then make it the latest version.

    Returns what ``write`` returns.  If it raises, the earlier version stays."""
    version = f"version-{uuid.uuid4().hex}"
    result = write(os.path.join(folder, version))
    record = spark.createDataFrame([(_latest(spark, folder)[0] + 1, version)], _RECORD)
    record.coalesce(1).write.mode("append").json(os.path.join(folder, "published"))
    return result
