"""Viewing analytics over enriched sessions and landed session records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import iso_weekday, utc_date, utc_hour_of_day, utc_month_start
from reelflow.operators import enrich_with_runtime
from reelflow.plans.catalog import enrich_sessions, normalize_movies
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed


def _minutes_sum() -> F.Column:
    return F.sum("watch_duration_mins").cast("bigint")


def movie_watch_summary(streams: DataFrame) -> DataFrame:
    """Per movie: sessions, distinct viewers, minutes, mean ratio, sessions
    watched to at least 90 %, and megabytes streamed."""
    return streams.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_email").alias("viewers"),
        _minutes_sum().alias("watch_minutes"),
        F.avg("perc_watch_stream").alias("avg_ratio"),
        F.count_if(F.col("perc_watch_stream") >= 0.9).alias("completed"),
        F.sum("size_mb").alias("megabytes"),
    )


def daily_viewing(streams: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, viewers, movies, minutes, MB."""
    return streams.groupBy(utc_date(F.col("start_at")).alias("view_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_email").alias("viewers"),
        F.countDistinct("movie_title").alias("movies"),
        _minutes_sum().alias("watch_minutes"),
        F.sum("size_mb").alias("megabytes"),
    )


def top_movies_per_language(streams_with_language: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` movies of each original language by sessions (ties by
    title, code-point order).  Sessions are counted per (language, movie)
    before ranking, so the window only sees one row per movie."""
    counts = streams_with_language.groupBy("original_language", "movie_title").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    rank = Window.partitionBy("original_language").orderBy(F.col("sessions").desc(), F.col("movie_title").asc())
    return (
        counts.withColumn("movie_rank", F.row_number().over(rank).cast("int"))
        .where(F.col("movie_rank") <= top)
        .select("original_language", "movie_rank", "movie_title", "sessions")
    )


def user_watch_profile(streams: DataFrame) -> DataFrame:
    """Per viewer (exact e-mail): sessions, movies, minutes, first and last
    session start, mean ratio."""
    return (
        streams.where(F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.countDistinct("movie_title").alias("movies"),
            _minutes_sum().alias("watch_minutes"),
            F.min("start_at").alias("first_start"),
            F.max("start_at").alias("last_start"),
            F.avg("perc_watch_stream").alias("avg_ratio"),
        )
    )


def completion_band(ratio: F.Column) -> F.Column:
    """Watch-ratio band: unknown, negative, under_25, under_50, under_90,
    full [0.9, 1.1) and repeat (1.1 and above)."""
    return (
        F.when(ratio.isNull(), F.lit("unknown"))
        .when(ratio < 0, F.lit("negative"))
        .when(ratio < 0.25, F.lit("under_25"))
        .when(ratio < 0.5, F.lit("under_50"))
        .when(ratio < 0.9, F.lit("under_90"))
        .when(ratio < 1.1, F.lit("full"))
        .otherwise(F.lit("repeat"))
    )


def watch_completion_bands(streams: DataFrame) -> DataFrame:
    """Per movie and band: sessions and their share of the movie's sessions."""
    counts = streams.groupBy("movie_title", completion_band(F.col("perc_watch_stream")).alias("band")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    per_movie = Window.partitionBy("movie_title")
    return counts.select(
        "movie_title",
        "band",
        "sessions",
        (F.col("sessions") / F.sum("sessions").over(per_movie)).alias("share"),
    )


def language_watch_share(streams_with_language: DataFrame) -> DataFrame:
    """Per original language: sessions and minutes, and their shares of all.

    The totals come from a window over the per-language rows only (one row
    per language), never over session rows.
    """
    per_language = streams_with_language.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("sessions"), _minutes_sum().alias("watch_minutes")
    )
    everything = Window.partitionBy()
    return per_language.select(
        "original_language",
        "sessions",
        "watch_minutes",
        (F.col("sessions") / F.sum("sessions").over(everything)).alias("session_share"),
        F.try_divide(
            F.col("watch_minutes").cast("double"), F.sum("watch_minutes").over(everything).cast("double")
        ).alias("minute_share"),
    )


def viewing_heatmap(sessions: DataFrame) -> DataFrame:
    """Sessions by ISO weekday and UTC hour of start, with open sessions and
    distinct viewers; over every landed record."""
    day = utc_date(F.col("start_at"))
    return sessions.groupBy(
        iso_weekday(day).cast("int").alias("weekday"), utc_hour_of_day(F.col("start_at")).alias("start_hour")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("end_at").isNull()).alias("open_sessions"),
        F.countDistinct("user_email").alias("viewers"),
    )


def monthly_active_viewers(streams: DataFrame) -> DataFrame:
    """Per UTC month of session start: distinct viewers, sessions, minutes."""
    return streams.groupBy(utc_month_start(F.col("start_at")).alias("month_start")).agg(
        F.countDistinct("user_email").alias("active_viewers"),
        F.count(F.lit(1)).alias("sessions"),
        _minutes_sum().alias("watch_minutes"),
    )


def viewer_retention_cohorts(streams: DataFrame) -> DataFrame:
    """Viewers grouped by the month of their first session, counted in each
    month they are active again (offset 0 is the cohort month itself).

    Works on distinct (viewer, month) pairs -- at most one row per viewer and
    month -- so a viewer present all year is twelve rows, not all sessions.
    """
    active = (
        streams.where(F.col("user_email").isNotNull())
        .select("user_email", utc_month_start(F.col("start_at")).alias("month"))
        .distinct()
    )
    by_viewer = Window.partitionBy("user_email")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(by_viewer))
    offsets = with_cohort.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("viewers"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort_month", F.col("viewers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "viewers",
        "cohort_size",
        (F.col("viewers") / F.col("cohort_size")).alias("retention"),
    )


# Jobs over the landed tables under ``source_dir``.


def _streams(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies)


def read_streams_with_language(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return enrich_with_runtime(
        read_landed(spark, source_dir, "viewing_sessions"), movies, catalog_columns=["original_language"]
    )


def movie_watch_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return movie_watch_summary(_streams(spark, source_dir))


def daily_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_viewing(_streams(spark, source_dir))


def top_movies_per_language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_movies_per_language(read_streams_with_language(spark, source_dir))


def user_watch_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_watch_profile(_streams(spark, source_dir))


def watch_completion_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return watch_completion_bands(_streams(spark, source_dir))


def language_watch_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return language_watch_share(read_streams_with_language(spark, source_dir))


def viewing_heatmap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing_heatmap(read_landed(spark, source_dir, "viewing_sessions"))


def monthly_active_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_active_viewers(_streams(spark, source_dir))


def viewer_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewer_retention_cohorts(_streams(spark, source_dir))


# SQL statements of the same results, for DuckDB over the landed tables.

# Enriched sessions carrying the catalog language.
STREAMS_WITH_LANGUAGE_SQL = """
WITH movies AS (SELECT lower(title) AS title, duration_mins, original_language FROM movie_catalog),
joined AS (
    SELECT lower(s.movie_title) AS movie_title, s.user_email, s.size_mb, s.start_at, s.end_at,
           CAST(trunc((floor(epoch_us(s.end_at) / 1000000.0) - floor(epoch_us(s.start_at) / 1000000.0)) / 60.0)
                AS INTEGER) AS watch_duration_mins,
           m.duration_mins AS movie_duration_mins, m.original_language
    FROM viewing_sessions s JOIN movies m ON lower(s.movie_title) = m.title
)
SELECT *, CAST(watch_duration_mins AS DOUBLE) / NULLIF(movie_duration_mins, 0) AS perc_watch_stream FROM joined
"""

MOVIE_WATCH_SUMMARY_SQL = f"""
SELECT movie_title, count(*) AS sessions, count(DISTINCT user_email) AS viewers,
       sum(watch_duration_mins) AS watch_minutes, avg(perc_watch_stream) AS avg_ratio,
       count(*) FILTER (WHERE perc_watch_stream >= 0.9) AS completed, sum(size_mb) AS megabytes
FROM ({STREAMS_WITH_LANGUAGE_SQL}) GROUP BY movie_title
"""

DAILY_VIEWING_SQL = f"""
SELECT CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS view_date, count(*) AS sessions,
       count(DISTINCT user_email) AS viewers, count(DISTINCT movie_title) AS movies,
       sum(watch_duration_mins) AS watch_minutes, sum(size_mb) AS megabytes
FROM ({STREAMS_WITH_LANGUAGE_SQL}) GROUP BY 1
"""

TOP_MOVIES_PER_LANGUAGE_SQL = f"""
WITH counts AS (
    SELECT original_language, movie_title, count(*) AS sessions FROM ({STREAMS_WITH_LANGUAGE_SQL}) GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY original_language ORDER BY sessions DESC, movie_title ASC) AS movie_rank
    FROM counts
)
SELECT original_language, CAST(movie_rank AS INTEGER) AS movie_rank, movie_title, sessions
FROM ranked WHERE movie_rank <= 10
"""

USER_WATCH_PROFILE_SQL = utc_wall_clock(
    f"""
SELECT user_email, count(*) AS sessions, count(DISTINCT movie_title) AS movies,
       sum(watch_duration_mins) AS watch_minutes, min(start_at) AS first_start, max(start_at) AS last_start,
       avg(perc_watch_stream) AS avg_ratio
FROM ({STREAMS_WITH_LANGUAGE_SQL}) WHERE user_email IS NOT NULL GROUP BY user_email
""",
    ['first_start', 'last_start'],
)

WATCH_COMPLETION_BANDS_SQL = f"""
WITH banded AS (
    SELECT movie_title,
           CASE WHEN perc_watch_stream IS NULL THEN 'unknown'
                WHEN perc_watch_stream < 0 THEN 'negative'
                WHEN perc_watch_stream < 0.25 THEN 'under_25'
                WHEN perc_watch_stream < 0.5 THEN 'under_50'
                WHEN perc_watch_stream < 0.9 THEN 'under_90'
                WHEN perc_watch_stream < 1.1 THEN 'full'
                ELSE 'repeat' END AS band
    FROM ({STREAMS_WITH_LANGUAGE_SQL})
), counts AS (SELECT movie_title, band, count(*) AS sessions FROM banded GROUP BY 1, 2)
SELECT movie_title, band, sessions,
       CAST(sessions AS DOUBLE) / sum(sessions) OVER (PARTITION BY movie_title) AS share
FROM counts
"""

LANGUAGE_WATCH_SHARE_SQL = f"""
WITH per_language AS (
    SELECT original_language, count(*) AS sessions, sum(watch_duration_mins) AS watch_minutes
    FROM ({STREAMS_WITH_LANGUAGE_SQL}) GROUP BY 1
)
SELECT original_language, sessions, watch_minutes,
       CAST(sessions AS DOUBLE) / sum(sessions) OVER () AS session_share,
       CAST(watch_minutes AS DOUBLE) / NULLIF(sum(watch_minutes) OVER (), 0) AS minute_share
FROM per_language
"""

VIEWING_HEATMAP_SQL = """
SELECT CAST(isodow(start_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(start_at AT TIME ZONE 'UTC') AS INTEGER) AS start_hour,
       count(*) AS sessions, count(*) FILTER (WHERE end_at IS NULL) AS open_sessions,
       count(DISTINCT user_email) AS viewers
FROM viewing_sessions GROUP BY 1, 2
"""

MONTHLY_ACTIVE_VIEWERS_SQL = f"""
SELECT CAST(date_trunc('month', start_at AT TIME ZONE 'UTC') AS DATE) AS month_start,
       count(DISTINCT user_email) AS active_viewers, count(*) AS sessions, sum(watch_duration_mins) AS watch_minutes
FROM ({STREAMS_WITH_LANGUAGE_SQL}) GROUP BY 1
"""

VIEWER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_email, CAST(date_trunc('month', start_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM ({STREAMS_WITH_LANGUAGE_SQL}) WHERE user_email IS NOT NULL
), cohorts AS (
    SELECT user_email, min(month) AS cohort_month FROM active GROUP BY user_email
), counts AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
           count(DISTINCT a.user_email) AS viewers
    FROM active a JOIN cohorts c USING (user_email) GROUP BY 1, 2
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT counts.cohort_month, month_offset, viewers, cohort_size, CAST(viewers AS DOUBLE) / cohort_size AS retention
FROM counts JOIN sizes USING (cohort_month)
"""
