"""Key normalisation and the session-to-catalog lookup join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import watch_ratio, whole_minutes_between


def lowercase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case string columns in place (Unicode, locale-neutral; no
    trimming or accent folding; NULL stays NULL).  One projection."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def enrich_with_runtime(
    sessions: DataFrame,
    movies: DataFrame,
    catalog_columns: Sequence[str] = (),
    session_columns: Sequence[str] = (),
) -> DataFrame:
    """Join sessions to catalog runtimes and derive minutes watched and ratio.

    ``movies`` is the normalised catalog (lower-cased titles).  The session
    title is lower-cased and must equal a catalog title exactly; unmatched
    and NULL titles drop out, and catalog titles that are equal multiply the
    session.  The session's own ``size_mb`` is kept.  ``catalog_columns``
    and ``session_columns`` carry further columns along (e.g.
    ``original_language``, ``ingested_at``).

    An inner equi-join on one key: Spark broadcasts the catalog side when its
    size allows, so the session side is never shuffled for the join, and
    otherwise shuffles with adaptive skew splitting for hot titles.
    """
    runtimes = movies.where(F.col("title").isNotNull()).select(
        F.col("title").alias("movie_title"),
        F.col("duration_mins").alias("movie_duration_mins"),
        *catalog_columns,
    )
    prepared = sessions.where(F.col("movie_title").isNotNull()).select(
        F.lower("movie_title").alias("movie_title"),
        "user_email",
        "size_mb",
        "start_at",
        "end_at",
        whole_minutes_between(F.col("start_at"), F.col("end_at")).alias("watch_duration_mins"),
        *session_columns,
    )
    joined = prepared.join(runtimes, "movie_title", "inner")
    return joined.select(
        "movie_title",
        "user_email",
        "size_mb",
        "start_at",
        "end_at",
        "watch_duration_mins",
        "movie_duration_mins",
        watch_ratio(F.col("watch_duration_mins"), F.col("movie_duration_mins")).alias("perc_watch_stream"),
        *catalog_columns,
        *session_columns,
    )
