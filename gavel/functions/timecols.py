"""Time arithmetic on zone-less timestamps (timestamp_ntz).

Differences are taken between two timestamp_ntz values, which Spark does as
plain calendar arithmetic, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BUCKET_MINUTES = 30
BUCKET_MICROS = BUCKET_MINUTES * 60 * MICROS_PER_SECOND



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds as bigint (negative if end is earlier)."""
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00, reading the wall clock as UTC."""
    return micros_between(_epoch(), ts)


def whole_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, truncated toward zero (SQL ``div``)."""
    return (micros.cast("decimal(24,0)") / F.lit(MICROS_PER_SECOND)).cast("long")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def bucket_index(ts: Column | str, width_micros: int = BUCKET_MICROS) -> Column:
    """Index of the fixed-width interval holding ``ts``, aligned to 1970-01-01."""
    return floor_div(epoch_micros(ts), width_micros)


def bucket_start(bucket: Column | str, width_micros: int = BUCKET_MICROS) -> Column:
    """Start time (timestamp_ntz) of bucket number ``bucket``."""
    seconds = (_c(bucket).cast("decimal(38,0)") * F.lit(width_micros // MICROS_PER_SECOND))
    return _epoch() + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
