"""Global numbering and running totals without a single-task window.

A window with no PARTITION BY runs in one task.  These operators instead sort
by range: Spark deals rows to partitions by sampled bounds over *all* order
columns, so a value that holds a third of the rows is spread by the next
column.  The sorted rows are stored once, with the partition and position of
each.  Both branches that follow, the totals per partition and the rows
themselves, read that copy, so they agree on the bounds even if an executor is
lost.  The number of jobs does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.blocked import tasks_for
from gavel.session import materialize

# monotonically_increasing_id() holds the partition above this many bits of position.
_POSITION_BITS = 33


def sorted_ranges(df: DataFrame, order_cols: Sequence[str], num_ranges: int | None = None,
                  descending: bool = False) -> DataFrame:
    """Store ``df`` sorted by ``order_cols`` over all partitions, and add
    ``_range``, the partition, and ``_at``, the position in it from 0."""
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    ranged = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    placed = materialize(ranged.sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()))
    return (placed.withColumn("_range", F.shiftright("_id", _POSITION_BITS))
            .withColumn("_at", F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)).drop("_id"))


def _before(totals: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """The sums over all earlier ranges; one row per range, so it stays small."""
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_range", *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long").alias(f"_off_{c}")
                                     for c in value_cols])


def dense_index(df: DataFrame, order_cols: Sequence[str], name: str = "idx",
                num_ranges: int | None = None, total_rows: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order_cols`` order
    (ascending).  ``total_rows``, if known, lets large tables take more ranges.  Values are dense (0..n-1); rows equal in every order column
    take consecutive positions in an unspecified order among themselves."""
    placed = sorted_ranges(df, order_cols, num_ranges or tasks_for(df, total_rows))
    before = _before(placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")), ["_n"])
    return placed.join(F.broadcast(before), "_range").select(
        *df.columns, (F.col("_off__n") + F.col("_at")).cast("long").alias(name))


def running_sums(df: DataFrame, order_col: str, value_cols: Sequence[str],
                 descending: bool = False, prefix: str = "cum_",
                 num_ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums ``<prefix><col>`` (bigint) of integral
    ``value_cols`` in the global order of ``order_col``; ``order_col`` should
    be unique (ties have no defined order among them)."""
    placed = sorted_ranges(df, [order_col], num_ranges, descending)
    before = _before(placed.groupBy("_range").agg(*[F.sum(c).alias(c) for c in value_cols]), value_cols)
    w = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    out = placed.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in value_cols]).join(F.broadcast(before), "_range")
    return out.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).cast("long").alias(f"{prefix}{c}")
                                     for c in value_cols])


def running_product(df: DataFrame, order_col: str, factor: Column, name: str,
                    num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the product of ``factor``, a double from 0 to 1, over this row
    and all before it in the order of ``order_col``, which should be unique."""
    placed = sorted_ranges(df.withColumn("_factor", factor), [order_col], num_ranges)
    ranges = placed.groupBy("_range").agg(F.product("_factor").alias("_all"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("_range", F.coalesce(F.product("_all").over(earlier), F.lit(1.0)).alias("_before"))
    w = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("_here", F.product("_factor").over(w)).join(F.broadcast(before), "_range").select(
        *df.columns, (F.col("_before") * F.col("_here")).alias(name))
