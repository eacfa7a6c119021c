"""How viewers watch: bouts of sessions, when they give up on a movie, and in
which order they discover movies."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import utc_hour_start, whole_minutes_between
from reelflow.operators.tables import materialize
from reelflow.plans.catalog import DISTINCT_SESSIONS_SQL, distinct_sessions, enrich_sessions, normalize_movies
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed

BREAK_MINUTES = 30


def _numbered_runs(rows: DataFrame, groups: list[str], start: str, end: str, break_minutes: int) -> DataFrame:
    """Number the runs of intervals whose breaks are shorter than given,
    within ``groups``.  Intervals with one start share a run."""
    order = Window.partitionBy(*groups).orderBy(start)
    latest_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col(start)) - F.unix_micros(latest_end)
    opens = F.coalesce(gap >= break_minutes * 60_000_000, F.lit(True)).cast("int")
    return rows.withColumn("_opens", opens).withColumn("run", F.sum("_opens").over(order)).drop("_opens")


def viewing_bouts(sessions: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """Runs of one viewer's distinct sessions with breaks shorter than
    ``break_minutes``, with their sessions and distinct movies.

    A session without a usable end ends where it starts.  Sessions are first
    joined into runs within each hour, then those runs within each viewer.  An
    hour has few runs, so an account that streams all day long is split over
    many tasks and only its short list of runs is put in order by one.
    """
    start, end = F.col("start_at"), F.greatest("start_at", "end_at")
    watched = distinct_sessions(sessions.where(F.col("user_email").isNotNull())).select(
        "user_email", F.lower("movie_title").alias("movie_title"), "start_at", end.alias("end_at"), utc_hour_start(start).alias("hour")
    )
    in_hour = _numbered_runs(watched, ["user_email", "hour"], "start_at", "end_at", break_minutes)
    pieces = in_hour.groupBy("user_email", "hour", "run").agg(F.min("start_at").alias("piece_start"), F.max("end_at").alias("piece_end"))
    bouts = _numbered_runs(pieces.withColumnRenamed("run", "piece"), ["user_email"], "piece_start", "piece_end", break_minutes)
    return (
        in_hour.withColumnRenamed("run", "piece")
        .join(bouts.select("user_email", "hour", "piece", "run"), ["user_email", "hour", "piece"])
        .groupBy("user_email", "run")
        .agg(
            F.min("start_at").alias("bout_start"), F.max("end_at").alias("bout_end"),
            F.count("*").alias("sessions"), F.countDistinct("movie_title").alias("movies"),
        )
        .drop("run")
    )


def abandonment_curve(sessions: DataFrame) -> DataFrame:
    """Per movie and minute at which a session ended: the sessions at least
    that long, those that ended then, and the share still watching after it.

    The share is the product-limit estimate.  An open session counts until it
    landed and then leaves the sessions at risk without ending.  Windows run
    over one row per title and minute, however often a title was watched.
    """
    until = F.coalesce("end_at", "first_ingested_at")
    lengths = (
        distinct_sessions(sessions.where(F.col("movie_title").isNotNull())).where(until >= F.col("start_at"))
        .groupBy(F.lower("movie_title").alias("movie_title"), whole_minutes_between(F.col("start_at"), until).cast("bigint").alias("minute"))
        .agg(F.count("*").alias("sessions"), F.count("end_at").alias("ended"))
    )
    title = Window.partitionBy("movie_title")
    at_risk = lengths.withColumn("at_risk", F.sum("sessions").over(title.orderBy(F.desc("minute")))).where("ended > 0")
    still_watching = F.product(1 - F.col("ended") / F.col("at_risk")).over(title.orderBy("minute"))
    return at_risk.select("movie_title", "minute", "at_risk", "ended", still_watching.alias("still_watching"))


def movie_sequences(streams: DataFrame, least_viewers: int = 10, least_share: float = 0.01) -> DataFrame:
    """Ordered lists of two or more movies that enough viewers discovered in
    that order, with other movies in between or not.

    A viewer discovers a movie with their first session of it.  Movies
    discovered at the same instant have no order among themselves.  Movies
    that too few viewers watched can't be in a list and go first, so a
    viewer's history is at most as long as the list of popular movies.
    """
    found = materialize(
        streams.where(F.col("user_email").isNotNull()).groupBy("user_email", "movie_title").agg(F.min("start_at").alias("found_at"))
    )
    viewers = found.select("user_email").distinct().count()
    # Decimal text keeps the share exact: 0.01 * 700 is above 7 in binary.
    least = max(least_viewers, math.ceil(Decimal(str(least_share)) * viewers))
    # By its threshold, at most 1 / least_share times as many titles as a viewer
    # watches on average, so it can go to every task.
    popular = found.groupBy("movie_title").agg(F.count("*").alias("viewers")).where(F.col("viewers") >= least).select("movie_title")
    together = found.join(F.broadcast(popular), "movie_title").groupBy("user_email", "found_at").agg(F.sort_array(F.collect_list("movie_title")).alias("titles"))
    history = F.transform(F.sort_array(F.collect_list(F.struct("found_at", "titles"))), lambda step: step["titles"])
    histories = materialize(together.groupBy("user_email").agg(history.alias("sequence")).select("sequence"))
    share = (least - 0.5) / max(histories.count(), least)  # rounded up to ``least`` viewers
    miner = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1)
    return (
        miner.findFrequentSequentialPatterns(histories)
        .where((F.col("freq") >= least) & (F.size("sequence") > 1) & F.forall("sequence", lambda titles: F.size(titles) == 1))
        .select(F.flatten("sequence").alias("movies"), F.col("freq").alias("viewers"), (F.col("freq") / F.lit(viewers)).alias("viewer_share"))
    )


def viewing_bouts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing_bouts(read_landed(spark, source_dir, "viewing_sessions"))


def abandonment_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return abandonment_curve(read_landed(spark, source_dir, "viewing_sessions"))


def movie_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return movie_sequences(enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies))


# For DuckDB over the landed tables.

VIEWING_BOUTS_SQL = utc_wall_clock(
    """
WITH watched AS (
    SELECT user_email, lower(movie_title) AS title, start_at,
           CASE WHEN end_at > start_at THEN end_at ELSE start_at END AS until
    FROM (SELECT DISTINCT movie_title, user_email, size_mb, start_at, end_at FROM viewing_sessions)
    WHERE user_email IS NOT NULL
), breaks AS (
    SELECT *, max(until) OVER (PARTITION BY user_email ORDER BY start_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM watched
), bouts AS (
    SELECT *, count(*) FILTER (WHERE latest IS NULL OR start_at >= latest + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_email ORDER BY start_at) AS bout
    FROM breaks
)
SELECT user_email, min(start_at) AS bout_start, max(until) AS bout_end, count(*) AS sessions, count(DISTINCT title) AS movies
FROM bouts GROUP BY user_email, bout
""",
    ["bout_start", "bout_end"],
)

ABANDONMENT_CURVE_SQL = f"""
WITH watched AS (
    SELECT lower(movie_title) AS movie_title, start_at, coalesce(end_at, first_ingested_at) AS until, end_at IS NOT NULL AS ended
    FROM ({DISTINCT_SESSIONS_SQL}) WHERE movie_title IS NOT NULL AND coalesce(end_at, first_ingested_at) >= start_at
), lengths AS (
    SELECT movie_title, count(*) AS sessions, count(*) FILTER (WHERE ended) AS ended,
           CAST(trunc((floor(epoch_us(until) / 1000000.0) - floor(epoch_us(start_at) / 1000000.0)) / 60) AS BIGINT) AS minute
    FROM watched GROUP BY ALL
), risks AS (
    SELECT *, CAST(sum(sessions) OVER (PARTITION BY movie_title ORDER BY minute DESC) AS BIGINT) AS at_risk FROM lengths
)
SELECT movie_title, minute, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY movie_title ORDER BY minute) AS still_watching
FROM risks WHERE ended > 0
"""
