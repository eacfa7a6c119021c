"""Helpers for the DuckDB statements kept beside the jobs."""

from __future__ import annotations

from collections.abc import Sequence


def utc_wall_clock(sql: str, columns: Sequence[str]) -> str:
    """Wrap a statement so that the named TIMESTAMPTZ columns come out as
    UTC wall-clock TIMESTAMPs, the way a UTC Spark session returns them."""
    replaced = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
