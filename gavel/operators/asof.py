"""Backward as-of join: each left row takes the right row with the greatest
``on`` value not above its own, within the same ``by`` key.

Spark has no as-of join in the DataFrame API, and an inequality join is
quadratic per key.  Both sides are instead unioned and, in ``on`` order,
each left row takes the last right row seen (right rows sort before left
rows at equal ``on``).

To keep one hot ``by`` key from landing in a single task, ``on`` is cut into
blocks of ``block_size``; the window runs per (key, block).  Each block is
seeded with the last right row of all earlier blocks, found on a table with
one row per (key, block), which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.blocked import dealt


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str,
              value_cols: Sequence[str], block_size: int = 1 << 20,
              total_rows: int | None = None) -> DataFrame:
    """Left rows with ``value_cols`` from the matching right row (null when
    none).  ``right`` must hold at most one row per (``by``, ``on``), and
    ``on`` must be an integral column.  ``total_rows``, the number of left rows,
    lets large tables take more tasks."""
    by = list(by)

    def block_of(c: str):
        return F.floor(F.col(c) / F.lit(block_size)).cast("long")

    payload = F.struct(*[F.col(c) for c in value_cols])
    r = right.select(*by, F.col(on).alias("_on"), payload.alias("_v")).withColumn("_blk", block_of("_on"))
    lcols = left.columns
    l_keyed = left.withColumn("_on", F.col(on)).withColumn("_blk", block_of("_on"))

    # Last right row of each block, then the last one of all earlier blocks,
    # for every block that holds left rows.
    last_r = r.groupBy(*by, "_blk").agg(F.max_by("_v", "_on").alias("_last"))
    l_blocks = (l_keyed.select(*by, "_blk").distinct()
                .withColumn("_last", F.lit(None).cast(last_r.schema["_last"].dataType)))
    blocks = last_r.withColumn("_is_left", F.lit(False)).unionByName(
        l_blocks.withColumn("_is_left", F.lit(True)))
    w_blocks = (Window.partitionBy(*by).orderBy("_blk")
                .rangeBetween(Window.unboundedPreceding, -1))
    seeds = (blocks.withColumn("_seed", F.last("_last", ignorenulls=True).over(w_blocks))
             .where(F.col("_is_left") & F.col("_seed").isNotNull())
             .select(*by, "_blk", F.lit(None).cast("long").alias("_on"),
                     F.col("_seed").alias("_v"), F.lit(0).alias("_side")))

    # At equal ``on``, seeds (side 0) and right rows (1) sort before left rows (2).
    rights = r.withColumn("_side", F.lit(1))
    lefts = (l_keyed.select(*by, "_blk", "_on", F.lit(None).cast(r.schema["_v"].dataType).alias("_v"),
                            F.lit(2).alias("_side"), F.struct(*[F.col(c) for c in lcols]).alias("_row")))
    no_row = F.lit(None).cast(lefts.schema["_row"].dataType)
    unioned = (seeds.withColumn("_row", no_row)
               .unionByName(rights.withColumn("_row", no_row))
               .unionByName(lefts))
    w = (Window.partitionBy(*by, "_blk").orderBy(F.col("_on").asc_nulls_first(), "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    matched = (dealt(unioned, [*by, "_blk"], total_rows).withColumn("_m", F.last("_v", ignorenulls=True).over(w))
               .where(F.col("_side") == 2))
    return matched.select(*[F.col(f"_row.{c}").alias(c) for c in lcols],
                          *[F.col(f"_m.{c}").alias(c) for c in value_cols])
