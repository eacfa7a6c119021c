"""First-party data: the movie catalog and viewing sessions.

Normalises catalog titles, matches sessions to runtimes, and validates,
de-duplicates and profiles the landed session records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions import utc_date
from reelflow.operators import enrich_with_runtime, lowercase_columns
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed

SESSION_TUPLE = ["movie_title", "user_email", "size_mb", "start_at", "end_at"]
MICROS_PER_HOUR = 3_600_000_000


def normalize_movies(catalog: DataFrame) -> DataFrame:
    """Lower-case every title; other columns (language case included) stay."""
    return lowercase_columns(catalog, ["title"]).select(
        "title", "duration_mins", "original_language", "size_mb"
    )


def enrich_sessions(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Sessions matched to normalised catalog runtimes, with whole minutes
    watched and the watch ratio (the eight columns of the streams table)."""
    return enrich_with_runtime(sessions, movies)


def quarantine_sessions(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tag every landed session with the first reason it is rejected, or
    NULL when accepted: missing_title, unknown_title, missing_end,
    negative_duration (end before start).

    The catalog side is reduced to its distinct lower-cased titles before
    the left join, so no session is multiplied.
    """
    known = (
        catalog.select(F.lower("title").alias("_title_key"))
        .where(F.col("_title_key").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    tagged = sessions.join(known, F.lower(sessions["movie_title"]) == known["_title_key"], "left")
    reason = (
        F.when(F.col("movie_title").isNull(), F.lit("missing_title"))
        .when(F.col("_known").isNull(), F.lit("unknown_title"))
        .when(F.col("end_at").isNull(), F.lit("missing_end"))
        .when(F.col("end_at") < F.col("start_at"), F.lit("negative_duration"))
    )
    return tagged.select(
        "movie_title", "user_email", "size_mb", "start_at", "end_at", "ingested_at", reason.alias("reason")
    )


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per distinct session tuple (NULL equal to NULL), with its first
    landing time and number of copies.  Partial aggregation collapses copies
    on the map side, so heavily repeated tuples never meet in one task."""
    return sessions.groupBy(*SESSION_TUPLE).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def catalog_title_collisions(catalog: DataFrame) -> DataFrame:
    """Lower-cased titles held by two or more catalog rows, which would
    multiply sessions in the runtime join."""
    return (
        catalog.where(F.col("title").isNotNull())
        .groupBy(F.lower("title").alias("title_key"))
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.countDistinct("title").alias("spellings"),
            F.countDistinct("duration_mins").alias("runtimes"),
        )
        .where(F.col("catalog_rows") >= 2)
    )


def unmatched_session_titles(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lower-cased session titles matching no lower-cased catalog title,
    with sessions, distinct viewers and whether trimming blanks would match.

    Sessions are aggregated per title first; the anti-join then only sees
    distinct titles.
    """
    per_title = (
        sessions.where(F.col("movie_title").isNotNull())
        .groupBy(F.lower("movie_title").alias("title_key"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_email").alias("viewers"))
    )
    catalog_keys = (
        catalog.select(F.lower("title").alias("catalog_key")).where(F.col("catalog_key").isNotNull()).distinct()
    )
    unmatched = per_title.join(catalog_keys, per_title["title_key"] == catalog_keys["catalog_key"], "left_anti")
    trimmed_keys = catalog_keys.select(F.trim("catalog_key").alias("trimmed_key")).distinct().withColumn(
        "_hit", F.lit(True)
    )
    return unmatched.join(
        trimmed_keys, F.trim(unmatched["title_key"]) == trimmed_keys["trimmed_key"], "left"
    ).select(
        "title_key",
        "sessions",
        "viewers",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match"),
    )


def landing_latency_profile(sessions: DataFrame) -> DataFrame:
    """Per UTC landing day: rows landed, rows landing over 24 hours after the
    session's later endpoint, and the largest lag in hours."""
    later_end = F.greatest(F.col("start_at"), F.col("end_at"))
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros(later_end)
    return (
        sessions.select(utc_date(F.col("ingested_at")).alias("landing_date"), lag_micros.alias("_lag"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(F.col("_lag") > 24 * MICROS_PER_HOUR).alias("late_rows"),
            (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )


# Jobs over the landed tables under ``source_dir``.


def normalize_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_movies(read_landed(spark, source_dir, "movie_catalog"))


def enrich_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies)


def distinct_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_sessions(read_landed(spark, source_dir, "viewing_sessions"))


def catalog_title_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_title_collisions(read_landed(spark, source_dir, "movie_catalog"))


def unmatched_session_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_session_titles(
        read_landed(spark, source_dir, "viewing_sessions"), read_landed(spark, source_dir, "movie_catalog")
    )


def landing_latency_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_latency_profile(read_landed(spark, source_dir, "viewing_sessions"))


# SQL statements of the same results, for DuckDB over the landed tables.

# Whole minutes between two instants, each floored to its epoch second,
# truncated toward zero.
_MINUTES_SQL = (
    "CAST(trunc((floor(epoch_us({end}) / 1000000.0) - floor(epoch_us({start}) / 1000000.0)) / 60.0) AS INTEGER)"
)

NORMALIZED_MOVIES_SQL = """
SELECT lower(title) AS title, duration_mins, original_language, size_mb FROM movie_catalog
"""

ENRICHED_SESSIONS_SQL = utc_wall_clock(
    f"""
WITH movies AS (SELECT lower(title) AS title, duration_mins FROM movie_catalog),
joined AS (
    SELECT lower(s.movie_title) AS movie_title, s.user_email, s.size_mb, s.start_at, s.end_at,
           {_MINUTES_SQL.format(start="s.start_at", end="s.end_at")} AS watch_duration_mins,
           m.duration_mins AS movie_duration_mins
    FROM viewing_sessions s JOIN movies m ON lower(s.movie_title) = m.title
)
SELECT movie_title, user_email, size_mb, start_at, end_at, watch_duration_mins, movie_duration_mins,
       CAST(watch_duration_mins AS DOUBLE) / NULLIF(movie_duration_mins, 0) AS perc_watch_stream
FROM joined
""",
    ['start_at', 'end_at'],
)

DISTINCT_SESSIONS_SQL = utc_wall_clock(
    """
SELECT movie_title, user_email, size_mb, start_at, end_at,
       min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM viewing_sessions
GROUP BY movie_title, user_email, size_mb, start_at, end_at
""",
    ['start_at', 'end_at', 'first_ingested_at'],
)

CATALOG_TITLE_COLLISIONS_SQL = """
SELECT lower(title) AS title_key, count(*) AS catalog_rows, count(DISTINCT title) AS spellings,
       count(DISTINCT duration_mins) AS runtimes
FROM movie_catalog WHERE title IS NOT NULL
GROUP BY lower(title) HAVING count(*) >= 2
"""

UNMATCHED_SESSION_TITLES_SQL = """
WITH keys AS (SELECT DISTINCT lower(title) AS k FROM movie_catalog WHERE title IS NOT NULL),
unmatched AS (
    SELECT lower(movie_title) AS title_key, count(*) AS sessions, count(DISTINCT user_email) AS viewers
    FROM viewing_sessions
    WHERE movie_title IS NOT NULL AND lower(movie_title) NOT IN (SELECT k FROM keys)
    GROUP BY lower(movie_title)
)
SELECT title_key, sessions, viewers,
       title_key IN (SELECT trim(k) FROM keys) OR trim(title_key) IN (SELECT trim(k) FROM keys) AS trimmed_match
FROM unmatched
"""

LANDING_LATENCY_PROFILE_SQL = """
WITH lags AS (
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
           epoch_us(ingested_at) - epoch_us(CASE WHEN end_at IS NULL OR end_at < start_at THEN start_at ELSE end_at END) AS lag
    FROM viewing_sessions
)
SELECT landing_date, count(*) AS landed_rows, count(*) FILTER (WHERE lag > 86400000000) AS late_rows,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM lags GROUP BY landing_date
"""

QUARANTINED_SESSIONS_SQL = utc_wall_clock(
    """
WITH keys AS (SELECT DISTINCT lower(title) AS k FROM movie_catalog WHERE title IS NOT NULL)
SELECT movie_title, user_email, size_mb, start_at, end_at, ingested_at,
       CASE WHEN movie_title IS NULL THEN 'missing_title'
            WHEN lower(movie_title) NOT IN (SELECT k FROM keys) THEN 'unknown_title'
            WHEN end_at IS NULL THEN 'missing_end'
            WHEN end_at < start_at THEN 'negative_duration'
       END AS reason
FROM viewing_sessions
""",
    ['start_at', 'end_at', 'ingested_at'],
)
