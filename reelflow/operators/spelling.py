"""Joining texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_within_edits(left: DataFrame, right: DataFrame, left_text: str, right_text: str, most: int = 2) -> DataFrame:
    """Pairs of texts at most ``most`` edits apart, with ``edits``.

    An edit inserts, deletes or replaces one code point.  Both sides should
    hold each text once; nulls match nothing.  The right texts are cut into
    one part more than edits are allowed.  The edits of a pair leave at least
    one part as it is, and move it by no more places than there are edits, so
    pairs meet in an equi-join on that part and the length.  Only those pairs
    are compared.
    """
    parts = most + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("number")

    def cut(length: str, part: int) -> F.Column:
        return F.floor((F.col("number") + part) * F.col(length) / parts).cast("int")

    indexed = (
        right.select(right_text, F.length(right_text).alias("length"), number)
        .withColumn("part", F.substring(right_text, cut("length", 0) + 1, cut("length", 1) - cut("length", 0)))
    )
    size = F.length(left_text)
    sought = (
        left.select(left_text, F.explode(F.sequence(size - most, size + most)).alias("length")).where("length >= 0")
        .select("*", number).select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("moved"))
        .select(left_text, "length", "number", (cut("length", 0) + F.col("moved")).alias("start"), (cut("length", 1) - cut("length", 0)).alias("size"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= size))
        .select(left_text, "length", "number", F.substring(left_text, F.col("start") + 1, F.col("size")).alias("part"))
    )
    return (
        sought.join(indexed, ["length", "number", "part"])
        .select(left_text, right_text, F.levenshtein(left_text, right_text, most).alias("edits"))
        .where("edits >= 0").distinct()
    )
