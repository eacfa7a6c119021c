"""Operators over nested records: flattening structs and expanding arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LeafNameCollision(ValueError):
    """Two struct leaves would become columns with the same name."""


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def struct_leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of all non-struct leaves, depth-first in schema order.

    Arrays (and structs inside arrays) are leaves: they are not entered.
    """
    paths: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            paths.extend(struct_leaves(field.dataType, path))
        else:
            paths.append(path)
    return paths


def leaf_column(path: Sequence[str]) -> Column:
    """Column for a field path; each step is one field, so dots in names are safe."""
    column = F.col(_quoted(path[0]))
    for step in path[1:]:
        column = column.getField(step)
    return column


def flatten_structs(df: DataFrame) -> DataFrame:
    """One column per struct leaf, named by the leaf name only.

    ``a.b.c`` becomes a column ``c``; a leaf is NULL when any enclosing struct
    is NULL.  Two leaves with the same name (as the session compares
    names) raise ``LeafNameCollision`` while the plan is built, before any row is read.  A single ``select``, so the
    scan only reads the leaves later used.
    """
    paths = struct_leaves(df.schema)
    seen: dict[str, tuple[str, ...]] = {}
    exact_case = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    for path in paths:
        leaf = path[-1] if exact_case else path[-1].lower()
        if leaf in seen:
            raise LeafNameCollision(
                f"leaves {'.'.join(seen[leaf])!r} and {'.'.join(path)!r} both flatten to {path[-1]!r}"
            )
        seen[leaf] = path
    return df.select(*[leaf_column(path).alias(path[-1]) for path in paths])


def join_array_field(array: Column, field: str, separator: str = ",") -> Column:
    """Join one string field of every array element, in array order.

    NULL values are skipped, empty strings and repeats are kept; a NULL or
    empty array gives ``''``, never NULL (``['a', NULL, '', 'a']`` gives
    ``'a,,a'``).
    """
    return F.concat_ws(separator, array.getField(field))


def explode_pairs(
    df: DataFrame,
    first: Column,
    second: Column,
    first_name: str,
    second_name: str,
    keep: Sequence[str],
    first_filter=None,
) -> DataFrame:
    """One row per (first element, second element) pair of two arrays.

    ``first`` and ``second`` are arrays of scalars, typically one field taken
    from arrays of structs so that only that field is read.  ``first_filter``
    (a function of the element column) drops first elements before the second
    explode, so filtered rows are never multiplied.  A NULL or empty array
    gives no row.  Both explodes are narrow: no shuffle.
    """
    step = df.select(*keep, F.explode(first).alias(first_name), second.alias("_second"))
    if first_filter is not None:
        step = step.where(first_filter(F.col(first_name)))
    return step.select(*keep, first_name, F.explode("_second").alias(second_name))
