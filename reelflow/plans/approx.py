"""Approximate viewing metrics for very large session volumes.

Distinct viewers use HyperLogLog sketches: fixed memory per group, merged
on the map side, so no group ever holds its viewers' e-mails.  The daily
sketches are kept as a column so that weeks or months can be rolled up by
merging sketches instead of rescanning sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions import utc_date
from reelflow.plans.catalog import enrich_sessions, normalize_movies
from reelflow.sources import read_landed
from reelflow.workspace import new_run_dir

# Sketch size: 2^14 registers, about 0.8 % relative standard error.
DAILY_SKETCH_LG_K = 14
# Relative standard deviation allowed per movie.
MOVIE_RSD = 0.02
# Titles in a daily sketch: counts are exact to about 1 in 2,300 sessions.
TRACKED_TITLES = 4_000
# Rank accuracy of the quantile sketch: rank error at most n / accuracy, a
# tenth of the 1 % allowed, with a sketch a tenth the size of the default.
QUANTILE_ACCURACY = 1_000


def approx_distinct_viewers(streams: DataFrame) -> DataFrame:
    """Per movie: exact sessions and an estimate of distinct viewers."""
    return streams.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_email", rsd=MOVIE_RSD).alias("approx_viewers"),
    )


def daily_viewer_sketches(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: exact sessions and a mergeable sketch
    of the distinct viewers."""
    return sessions.groupBy(utc_date(F.col("start_at")).alias("view_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_agg("user_email", DAILY_SKETCH_LG_K).alias("viewer_sketch"),
    )


def merge_viewer_sketches(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Roll daily sketches up to coarser groups (e.g. a week column):
    sessions are summed and sketches unioned, then estimated."""
    return sketches.groupBy(*group_columns).agg(
        F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("viewer_sketch", True)).alias("approx_viewers"),
    )


def approx_daily_distinct_viewers(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: exact sessions, estimated viewers."""
    return daily_viewer_sketches(sessions).select(
        "view_date", "sessions", F.hll_sketch_estimate("viewer_sketch").alias("approx_viewers")
    )


def approx_monthly_distinct_viewers(sessions: DataFrame) -> DataFrame:
    """Per UTC month of session start: exact sessions and estimated distinct
    viewers, from the daily sketches merged per month."""
    daily = daily_viewer_sketches(sessions).withColumn("month_start", F.trunc("view_date", "month"))
    return merge_viewer_sketches(daily, "month_start")


def approx_watch_ratio_quantiles(streams: DataFrame) -> DataFrame:
    """Per movie with known ratios: their number, and approximate median and
    90th percentile from a bounded-size quantile sketch."""
    quantiles = F.percentile_approx("perc_watch_stream", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        streams.where(F.col("perc_watch_stream").isNotNull())
        .groupBy("movie_title")
        .agg(F.count(F.lit(1)).alias("ratios"), quantiles.alias("_q"))
        .select("movie_title", "ratios", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def daily_title_sketches(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: the rows with a title, and a mergeable
    sketch of how often each lower-cased title occurs.  The sketch tracks at
    most ``TRACKED_TITLES`` titles, however many there are."""
    return sessions.where(F.col("movie_title").isNotNull()).groupBy(utc_date(F.col("start_at")).alias("view_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.expr(f"approx_top_k_accumulate(lower(movie_title), {TRACKED_TITLES})").alias("title_sketch"),
    )


def approx_weekly_top_titles(sketches: DataFrame, least_share: float = 0.009) -> DataFrame:
    """Per week from Monday: the titles with at least ``least_share`` of its
    sessions, from the daily sketches alone.

    Estimates are never too low, and too high by at most about 0.05 % of the
    week's sessions.  So no title with 0.9 % of them is missed and none with
    less than 0.85 % is listed.
    """
    most = int(1 / least_share) + 1
    weeks = sketches.groupBy(F.trunc("view_date", "week").alias("week_start")).agg(
        F.sum("sessions").alias("week_sessions"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(title_sketch, {TRACKED_TITLES}), {most})").alias("titles"),
    )
    return (
        weeks.select("week_start", "week_sessions", F.inline("titles"))
        .where(F.col("count") >= least_share * F.col("week_sessions"))
        .select("week_start", F.col("item").alias("movie_title"), F.col("count").alias("approx_sessions"), "week_sessions")
    )


def _streams(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies)


def approx_distinct_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_viewers(_streams(spark, source_dir))


def approx_daily_distinct_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_distinct_viewers(read_landed(spark, source_dir, "viewing_sessions"))


def approx_monthly_distinct_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_distinct_viewers(read_landed(spark, source_dir, "viewing_sessions"))


def approx_watch_ratio_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_watch_ratio_quantiles(_streams(spark, source_dir))


def approx_weekly_top_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the daily sketches and computes the weeks from what is stored."""
    path = f"{new_run_dir(spark, 'title-sketches')}/daily"
    daily_title_sketches(read_landed(spark, source_dir, "viewing_sessions")).write.parquet(path)
    return approx_weekly_top_titles(spark.read.parquet(path))
