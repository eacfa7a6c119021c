"""Elapsed whole minutes and watch ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` as INT.

    Each instant is first rounded down to its whole epoch second, then the
    difference in seconds is divided by 60 and truncated toward zero: 119 s
    gives 1, -90 s gives -1, and 00:00:00.900 to 00:01:00.100 gives 1.
    Negative spans are kept; a NULL endpoint gives NULL.  The quotient of two
    integers is exact enough in a double for the truncating cast to be exact.
    """
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return (seconds / F.lit(60)).try_cast("int")


def watch_ratio(minutes: Column, runtime: Column) -> Column:
    """Minutes watched divided by the runtime, as a plain ratio (not a
    percentage, not rounded or capped).  NULL when either side is NULL or
    the runtime is 0."""
    return F.try_divide(minutes.cast("double"), runtime.cast("double"))
