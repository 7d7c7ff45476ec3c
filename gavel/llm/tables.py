"""The tables of the training corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import job_dir
from gavel.sources.readers import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``, as it is."""
    return spark.read.parquet(table_path(data_dir, name))


def with_known_size(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a new folder and read back, so that Spark knows how many bytes they take.

    A join with few such rows sends them to every task and leaves the other side
    where it is; with many, it deals out both sides.
    """
    folder = job_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def in_share(key: str, share: float) -> Column:
    """Whether a row is in a sample of ``share`` of all rows, by a hash of ``key``.  There are 2**52 steps, so no sample runs empty for being small."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 52)) < int(min(1.0, share) * (1 << 52))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``doc_id``: for fitting small models."""
    return rows.where(in_share("doc_id", most / max(1, rows.count())))
