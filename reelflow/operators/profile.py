"""Missing-value profile of every column and struct leaf of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelflow.operators.nested import leaf_column


def profile_paths(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Every top-level column and every struct leaf below it, depth-first.

    Top-level struct columns get a row of their own and one per leaf;
    arrays are one column and are not entered.
    """
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        paths.append(path)
        if isinstance(field.dataType, StructType):
            paths.extend(_leaves(field.dataType, path))
    return paths


def _leaves(schema: StructType, prefix: tuple[str, ...]) -> list[tuple[str, ...]]:
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            paths.extend(_leaves(field.dataType, path))
        else:
            paths.append(path)
    return paths


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count, null_share)`` for
    each column and dotted struct-leaf path, from one aggregate over one scan.

    A leaf is NULL when it or any enclosing struct is NULL; a NULL array is
    NULL, an empty one is not.
    """
    paths = profile_paths(df.schema)
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(leaf_column(p).isNull()).alias(f"n{i}") for i, p in enumerate(paths)],
    )
    stacked = counts.select(
        "row_count",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(".".join(p)).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                    for i, p in enumerate(paths)
                ]
            )
        ),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double")).alias("null_share"),
    )
