"""Ordered-sequence windows for keys too large for one task.

A window partitioned by a key sorts all of that key's rows in one task.  For
very long auctions the operators here cut the sequence into blocks of a
fixed number of rows and run the window per (key, block):

* :func:`dense_positions` numbers rows 1..n within each key: rows are first
  grouped into coarse blocks of the order value, counted per block, and each
  block is offset by the counts of the blocks before it (a table with one row
  per block).
* :func:`with_carried_rows` and :func:`lags_in_blocks` take lags up to
  ``max_lag`` rows back: with dense positions every block but the last is
  full, so the rows a block's first rows look back to are exactly the last
  ``max_lag`` rows of the block before; those are copied into the next block.
* :func:`per_block` repeats a key's row for each of its blocks, so that joins
  to the sequence run per (key, block) too.

All keep every partition bounded by the block size, whatever the key's
length.  A short sequence is one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16
# Bids that one task sorts at most, on average.
TASK_ROWS = 1 << 19


def tasks_for(df: DataFrame, rows: int | None, task_rows: int = TASK_ROWS) -> int | None:
    """How many tasks about ``rows`` rows take, so that the memory of a task does not
    grow with the table.  None, which leaves it to Spark, where
    ``spark.sql.shuffle.partitions`` is enough or ``rows`` unknown."""
    tasks = -(-(rows or 0) // task_rows)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, keys: Sequence[str], rows: int | None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` to :func:`tasks_for` them."""
    tasks = tasks_for(df, rows, task_rows)
    return df.repartition(tasks, *keys) if tasks else df


def dense_positions(df: DataFrame, keys: Sequence[str], coarse_block: Column,
                    order_cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``keys`` in
    ``order_cols`` order.  ``coarse_block`` must not decrease along that
    order (for example ``price div B``)."""
    keys = list(keys)
    d = df.withColumn("_cb", coarse_block)
    counts = d.groupBy(*keys, "_cb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_cb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_cb").orderBy(*order_cols)
    return (d.withColumn("_r", F.row_number().over(w))
            .join(offsets, [*keys, "_cb"])
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_cb", "_r", "_off"))


def block_of(position: str, block_rows: int) -> Column:
    """The block, from 0, of a position from 1."""
    return F.floor((F.col(position) - 1) / F.lit(block_rows))


def per_block(rows: DataFrame, length: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Repeat each row for every ``_block`` of a sequence of ``length`` rows."""
    return rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), block_of(length, block_rows))))


def with_carried_rows(df: DataFrame, position: str, max_lag: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_block`` and ``_carried``; the last ``max_lag`` rows of a full
    block appear in the next one as well, carried.  ``position`` must be dense
    1..n per key."""
    if block_rows < max_lag:
        raise ValueError("block_rows must be at least max_lag")
    own = block_of(position, block_rows)
    tail = F.pmod(F.col(position) - 1, F.lit(block_rows)) >= block_rows - max_lag
    targets = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    return df.select("*", F.posexplode(targets).alias("_copy", "_block")).withColumn("_carried", F.col("_copy") > 0).drop("_copy")


def lags_in_blocks(df: DataFrame, keys: Sequence[str], position: str, lags: dict[str, tuple[str, int]]) -> DataFrame:
    """Add columns ``out = lag(col, k)`` in ``position`` order within ``keys``
    for each ``out: (col, k)`` of ``lags``, and drop the carried rows."""
    w = Window.partitionBy(*keys, "_block").orderBy(position)
    cols = [F.lag(c, k).over(w).alias(out) for out, (c, k) in lags.items()]
    return df.select("*", *cols).where(~F.col("_carried")).drop("_block", "_carried")
