"""Consecutive ranks over a total order, computed without a single-partition
window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of all earlier partitions; only
one count per partition is broadcast back as a small join side.  The
partitioned rows are written once, since range bounds come from a sample
that may differ when they are computed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.operators.tables import materialize
from reelflow.workspace import shared_root


def global_rank(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total
    order (ties give an arbitrary but consistent ranking)."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_root(df.sparkSession)  # a local session without a checkpoint folder gets one here
    ranged = materialize(df.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
