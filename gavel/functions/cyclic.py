"""Cyclic encodings of clock values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The auction model encodes both the start hour and the start minute with a
# period of 23, so hours 0 and 23 coincide, as do minutes 0, 23 and 46.
HOUR_PERIOD = 23
MINUTE_PERIOD = 23


def cyclic_sin(value: Column, period: int) -> Column:
    return F.sin(value.cast("double") * F.lit(2.0 * math.pi / period))


def cyclic_cos(value: Column, period: int) -> Column:
    return F.cos(value.cast("double") * F.lit(2.0 * math.pi / period))
