"""Draw whole groups of rows again and again, to see how far a metric can be trusted.

A draw takes as many groups as there are, at random with replacement.  Groups are
numbered and cut into blocks of ``BLOCK_UNITS``.  How many of a draw's groups fall
into a block follows from halving the range of blocks over and over, each time
with one binomial number whose seed names the range.  So every task finds the same
numbers by itself, and together they are exactly a draw from all groups.  All
draws are made in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordering import dense_index

#: Groups whose draws are held in memory at a time.
BLOCK_UNITS = 512


def times_drawn(block: int, units: int, draws: int, seed: int, block_units: int = BLOCK_UNITS) -> np.ndarray:
    """How often each draw takes each unit of ``block``: an array (draws, units of the block)."""
    low, high = 0, -(-units // block_units)
    left = np.full(draws, units)
    while high - low > 1:
        middle = (low + high) // 2
        share = (middle - low) * block_units / (min(high * block_units, units) - low * block_units)
        first = np.random.default_rng([seed, 0, low, high]).binomial(left, share)
        if block < middle:
            high, left = middle, first
        else:
            low, left = middle, left - first
    size = min((block + 1) * block_units, units) - block * block_units
    return np.random.default_rng([seed, 1, block]).multinomial(left, np.full(size, 1 / size))


def resampled_sums(cells: DataFrame, unit: str, width: int, draws: int, seed: int = 11,
                   block_units: int = BLOCK_UNITS) -> DataFrame:
    """Return (draw, sums): for each draw of whole units, ``width`` sums.

    ``cells`` has the columns ``unit``, ``place`` (from 0 to ``width`` - 1) and ``value``;
    a unit drawn twice adds its values twice.  Without cells there are no rows."""
    numbered = dense_index(cells.select(unit).distinct(), [unit], "_unit")
    units = numbered.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            at, place, value = (batch.column(i).to_numpy() for i in range(3))
            for block in np.unique(at // block_units).tolist():
                own = at // block_units == block
                drawn = times_drawn(block, units, draws, seed, block_units)
                values = np.zeros((drawn.shape[1], width))
                np.add.at(values, (at[own] - block * block_units, place[own]), value[own])
                sums = drawn @ values if sums is None else sums + drawn @ values
        if sums is not None:
            ends = np.arange(0, sums.size + 1, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), pa.ListArray.from_arrays(ends, sums.ravel())], ["draw", "sums"])

    placed = cells.join(numbered, unit).select("_unit", F.col("place").cast("long"), F.col("value").cast("double"))
    blocks = placed.repartition(F.floor(F.col("_unit") / block_units)).sortWithinPartitions("_unit")
    parts = blocks.mapInArrow(run, "draw long, sums array<double>")
    return parts.groupBy("draw").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
