"""A bitmap of fixed size that tells most rows outside a set of ids apart.

It lets a pass over texts skip rows before any work on them.  Its size never
grows, so it can go to every executor; with very many ids it only skips
fewer rows, and an exact join after it decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def membership(ids: DataFrame, column: str) -> np.ndarray:
    """The bitmap in which the bit of every value of a long column is set.
    Null values have no bit."""
    places = ids.where(F.col(column).isNotNull()).select(F.expr(f"({column} ^ shiftright({column}, 25)) & {BITS - 1}").alias("place"))
    words = (
        places.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    )
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap


def may_contain(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for values that are surely not in the set."""
    values = values.astype(np.int64, copy=False)
    place = (values ^ (values >> 25)) & (BITS - 1)
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1
