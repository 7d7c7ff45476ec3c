"""Writers for job outputs.

By default a write fails if its target already exists, so a job never
deletes data it did not create.  Callers that own an output folder and want
a rerun to replace it pass ``replace=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None, replace: bool = False) -> None:
    """Write ``df`` to ``path`` as Parquet."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(_mode(replace))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, *, single_file: bool = False, replace: bool = False) -> None:
    """Write ``df`` as CSV with a header row.

    ``single_file`` gathers the rows into one part file; use it only for
    results of bounded size such as a threshold table.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode(_mode(replace)).option("header", True).csv(path)
