"""Money conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars_to_cents(col: Column | str) -> Column:
    """Dollars (decimal) to signed whole cents, rounding half to even.

    1.005 dollars gives 100 and 1.015 gives 102.  The arithmetic stays in
    decimal, so no binary rounding error creeps in, and a value beyond
    bigint raises an error under ANSI casts.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c * F.lit(100), 0).cast("long")


def discounted(price: Column | str, percent_off: Column | str) -> Column:
    """``price * (1 - percent_off / 100)`` as a double; null percent is 0."""
    p = F.col(price) if isinstance(price, str) else price
    pct = F.col(percent_off) if isinstance(percent_off, str) else percent_off
    return p.cast("double") * (F.lit(1.0) - F.coalesce(pct, F.lit(0)).cast("double") / F.lit(100.0))
