"""Viewing figures that can leave the company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions import utc_date
from reelflow.operators.tables import materialize
from reelflow.plans.catalog import ENRICHED_SESSIONS_SQL, enrich_sessions, normalize_movies
from reelflow.sources import read_landed

LEAST_VIEWERS = 10
PERIODS = ("day", "month", "year")


def publish_viewing_figures(streams: DataFrame, least_viewers: int = LEAST_VIEWERS) -> DataFrame:
    """Sessions, viewers and minutes per movie for the shortest periods that
    ``least_viewers`` different viewers stand behind.

    Days with enough viewers are published.  What is left is tried again by
    month, then by year, and otherwise withheld, so no session counts twice
    and no published figure can be taken apart.  Addresses that differ only
    in case are one viewer; sessions without one count as sessions only.
    Sessions are added up per viewer and day once, which is all that later
    steps read.
    """
    left = materialize(
        streams.groupBy("movie_title", utc_date(F.col("start_at")).alias("day"), F.lower("user_email").alias("viewer"))
        .agg(F.count("*").alias("sessions"), F.sum("watch_duration_mins").alias("watch_minutes"))
    )
    published = None
    for period in PERIODS:
        dated = left.withColumn("period_start", F.col("day") if period == "day" else F.trunc("day", period))
        enough = materialize(
            dated.groupBy("movie_title", F.lit(period).alias("period"), "period_start")
            .agg(F.countDistinct("viewer").alias("viewers"), F.sum("sessions").alias("sessions"), F.sum("watch_minutes").alias("watch_minutes"))
            .where(F.col("viewers") >= least_viewers)
        )
        left = dated.join(enough, ["movie_title", "period_start"], "left_anti").drop("period_start")
        published = enough if published is None else published.unionByName(enough)
    return published


def publish_viewing_figures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return publish_viewing_figures(enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies))


# For DuckDB over the landed tables.
PUBLISHED_VIEWING_FIGURES_SQL = f"""
WITH streams AS (
    SELECT movie_title, lower(user_email) AS viewer, watch_duration_mins, CAST(start_at AS DATE) AS day,
           CAST(date_trunc('month', start_at) AS DATE) AS month, CAST(date_trunc('year', start_at) AS DATE) AS year
    FROM ({ENRICHED_SESSIONS_SQL})
), days AS (
    SELECT *, (SELECT count(DISTINCT viewer) FROM streams b WHERE b.movie_title = a.movie_title AND b.day = a.day) >= 10 AS by_day
    FROM streams a
), by_day AS (SELECT * FROM days WHERE by_day), after_days AS (SELECT * FROM days WHERE NOT by_day),
months AS (SELECT movie_title, month FROM after_days GROUP BY ALL HAVING count(DISTINCT viewer) >= 10),
by_month AS (SELECT * FROM after_days SEMI JOIN months USING (movie_title, month)),
by_year AS (SELECT * FROM after_days ANTI JOIN months USING (movie_title, month)),
published AS (
    SELECT movie_title, 'day' AS period, day AS period_start, viewer, watch_duration_mins FROM by_day
    UNION ALL SELECT movie_title, 'month', month, viewer, watch_duration_mins FROM by_month
    UNION ALL SELECT movie_title, 'year', year, viewer, watch_duration_mins FROM by_year
)
SELECT movie_title, period, period_start, count(DISTINCT viewer) AS viewers, count(*) AS sessions, sum(watch_duration_mins) AS watch_minutes
FROM published GROUP BY movie_title, period, period_start HAVING count(DISTINCT viewer) >= 10
"""
