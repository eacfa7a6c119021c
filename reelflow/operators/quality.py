"""Data-quality checks reported as rows, never raising.

Every check yields one report row ``(table_name, check_name, column_name,
violations, passed)``; passing checks are reported too.  All not-null checks
of one table share a single aggregation over one scan, and a foreign-key
check first aggregates the child per key value, so the anti-join only sees
distinct values and a hot key costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def _report(df: DataFrame) -> DataFrame:
    return df.select(
        "table_name",
        "check_name",
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def failing_rows(
    df: DataFrame, table_name: str, not_null: Sequence[str], references: dict[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Rows that are NULL in a ``not_null`` column, or whose value in a column
    of ``references`` isn't in the given column of its parent, with the list
    of ``failed_checks``.  A NULL value has no parent."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    columns = df.columns
    for i, (column, (parent, parent_column)) in enumerate(references.items()):
        known = parent.select(F.col(parent_column).alias(f"_parent_{i}")).where(F.col(f"_parent_{i}").isNotNull()).distinct()
        df = df.join(known, F.col(column) == F.col(f"_parent_{i}"), "left")
        checks.append(F.when(F.col(f"_parent_{i}").isNull(), F.lit(f"foreign_key:{column}")))
    failed = df.withColumn("failed_checks", F.array_compact(F.array(*checks))).where(F.size("failed_checks") > 0)
    return failed.select(F.lit(table_name).alias("table_name"), "failed_checks", *columns)


def not_null_checks(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One report row per column: how many rows hold NULL there.

    One aggregate over one scan, then unpivoted; an empty table counts 0.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("violations"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    return _report(
        stacked.select(
            F.lit(table_name).alias("table_name"),
            F.lit("not_null").alias("check_name"),
            "column_name",
            F.coalesce("violations", F.lit(0)).alias("violations"),
        )
    )


def orphan_values(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Distinct child values with no exactly equal parent value, with the
    number of child rows holding each: ``(value, rows)``.

    A NULL child value never has a parent, so it forms one orphan row.
    """
    per_value = child.groupBy(F.col(child_column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias("parent_value")).where(
        F.col("parent_value").isNotNull()
    ).distinct()
    return per_value.join(parents, per_value["value"] == parents["parent_value"], "left_anti")


def foreign_key_check(
    child: DataFrame,
    table_name: str,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Report row: child rows whose value has no parent row (NULLs included)."""
    orphans = orphan_values(child, child_column, parent, parent_column)
    return _report(
        orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
            F.lit(table_name).alias("table_name"),
            F.lit("foreign_key").alias("check_name"),
            F.lit(child_column).alias("column_name"),
            "violations",
        )
    )


def not_empty_check(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_count, passed)`` with passed = row_count > 0."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count"),
        (F.col("row_count") > 0).alias("passed"),
    )


def orphan_sample(
    child: DataFrame,
    table_name: str,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    size: int = 20,
) -> DataFrame:
    """The first ``size`` distinct orphan values, ascending by code point with
    NULL first, numbered from 1.  A top-k, so no full sort is made."""
    orphans = orphan_values(child, child_column, parent, parent_column)
    top = orphans.orderBy(F.col("value").asc_nulls_first()).limit(size)
    numbered = top.select(
        "value",
        F.row_number().over(Window.orderBy(F.col("value").asc_nulls_first())).alias("sample_position"),
    )
    return numbered.select(
        F.lit(table_name).alias("table_name"),
        F.lit(child_column).alias("column_name"),
        F.col("sample_position").cast("int"),
        F.col("value").cast("string").alias("key_value"),
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), reports)
