"""An idempotent sink for keyed streaming aggregates.

A stateful aggregation in ``update`` mode emits, per micro-batch, the keys
whose value changed.  :func:`changelog_writer` stores each delivery of a
batch in its own folder ``batch_id=<n>/attempt=<id>`` and then records a
commit marker for it under ``_commits``.  A batch replayed after a restart
simply gets another attempt; nothing is deleted.  :func:`read_latest`
resolves the log to the current table: it keeps one committed attempt per
batch (replays of a batch hold the same rows) and, per key, the row of the
latest batch.  The aggregation state itself lives in the query's checkpoint,
which Structured Streaming restores on restart.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A letter first, so partition discovery reads the id as text.
        attempt = "a" + uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(
            os.path.join(path, f"batch_id={batch_id}", f"attempt={attempt}"))
        marker = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(path, COMMITS, f"{batch_id}-{attempt}"))
    return write_batch


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """Current table from the change log: the latest batch's row per key.
    A log without any committed batch is an empty table of ``schema``; every
    other failure to read it is raised."""
    try:
        log = spark.read.option("basePath", path).parquet(os.path.join(path, "batch_id=*", "attempt=*"))
        commits = spark.read.parquet(os.path.join(path, COMMITS, "*"))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    log = log.join(chosen, ["batch_id", "attempt"], "left_semi")
    value_cols = [c for c in log.columns if c not in keys and c not in ("batch_id", "attempt")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_to_completion(query_builder) -> None:
    """Start a ``DataStreamWriter`` with an available-now trigger and wait
    until it has processed all input present at start."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
