"""Peak concurrent sessions per day (and per account, to find shared
accounts), by a partitioned sweep line.

Each session interval [start, end) becomes +1 at its start and -1 at its
end, split at UTC midnights (an interval carried into a day starts there at
midnight).  The count open at an instant is the running sum of the changes
up to it.  Instead of one ordered pass over a whole day, the day is cut into
fixed buckets: each bucket computes its own running sums, maximum and net
change in parallel, and a second pass over one row per bucket adds the net
change of all earlier buckets.  No task ever holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import day_start, utc_date
from reelflow.plans.catalog import distinct_sessions
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed

BUCKET_MICROS = 60_000_000


def interval_changes(intervals: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per (groups, day, instant): the net change of open intervals there."""
    last_instant = F.col("end_at") - F.expr("INTERVAL 1 MICROSECOND")
    days = intervals.select(
        *groups,
        "start_at",
        "end_at",
        F.explode(F.sequence(utc_date(F.col("start_at")), utc_date(last_instant))).alias("view_date"),
    )
    midnight = day_start(F.col("view_date"))
    next_midnight = day_start(F.date_add(F.col("view_date"), 1))
    opening = F.struct(F.greatest(F.col("start_at"), midnight).alias("at"), F.lit(1).alias("change"))
    closing = F.struct(F.col("end_at").alias("at"), F.lit(-1).alias("change"))
    events = days.select(
        *groups,
        "view_date",
        F.explode(
            F.when(F.col("end_at") < next_midnight, F.array(opening, closing)).otherwise(F.array(opening))
        ).alias("e"),
    )
    return events.groupBy(*groups, "view_date", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))


def peak_concurrency(intervals: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per UTC day touched by an interval (and per ``groups``, when given):
    the largest number of intervals open at one instant and the earliest
    instant it is reached."""
    groups = list(groups)
    changes = interval_changes(intervals, groups).withColumn(
        "bucket",
        F.floor((F.unix_micros("at") - F.unix_micros(day_start(F.col("view_date")))) / F.lit(BUCKET_MICROS)),
    )
    in_bucket = Window.partitionBy(*groups, "view_date", "bucket").orderBy("at")
    local = changes.withColumn("running", F.sum("change").over(in_bucket))
    per_bucket = local.groupBy(*groups, "view_date", "bucket").agg(
        F.max("running").alias("local_peak"),
        F.sum("change").alias("net"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("local_peak_at"),
    )
    before = Window.partitionBy(*groups, "view_date").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    candidates = per_bucket.withColumn(
        "peak", F.coalesce(F.sum("net").over(before), F.lit(0)) + F.col("local_peak")
    )
    return candidates.groupBy(*groups, "view_date").agg(
        F.max("peak").cast("bigint").alias("peak_sessions"),
        F.min_by("local_peak_at", F.struct(-F.col("peak"), F.col("local_peak_at"))).alias("peak_at"),
    )


def session_intervals(sessions: DataFrame, *columns: str) -> DataFrame:
    """Distinct sessions with a known end later than their start."""
    return distinct_sessions(sessions).where(
        F.col("end_at").isNotNull() & (F.col("end_at") > F.col("start_at"))
    ).select(*columns, "start_at", "end_at")


def shared_account_candidates(sessions: DataFrame) -> DataFrame:
    """Accounts that stream two or more distinct sessions at the same
    instant: the largest number open at once, the earliest instant it is
    reached, and the number of days with any overlap.

    The sweep is split by account, day and minute bucket, so an account that
    streams all year still spreads over many tasks.
    """
    intervals = session_intervals(sessions.where(F.col("user_email").isNotNull()), "user_email")
    daily = peak_concurrency(intervals, ["user_email"])
    return (
        daily.groupBy("user_email")
        .agg(
            F.max("peak_sessions").alias("peak_sessions"),
            F.min_by("peak_at", F.struct(-F.col("peak_sessions"), F.col("peak_at"))).alias("peak_at"),
            F.count_if(F.col("peak_sessions") >= 2).alias("overlap_days"),
        )
        .where(F.col("peak_sessions") >= 2)
    )


def peak_concurrent_viewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrency(session_intervals(read_landed(spark, source_dir, "viewing_sessions")))


def shared_account_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_account_candidates(read_landed(spark, source_dir, "viewing_sessions"))


# SQL statement of the same result, for DuckDB over the landed tables: a
# sweep over all interval changes of each day.
PEAK_CONCURRENT_VIEWERS_SQL = utc_wall_clock(
    """
WITH intervals AS (
    SELECT DISTINCT movie_title, user_email, size_mb, start_at, end_at FROM viewing_sessions
    WHERE end_at IS NOT NULL AND end_at > start_at
), days AS (
    SELECT start_at, end_at,
           CAST(unnest(generate_series(CAST(start_at AT TIME ZONE 'UTC' AS DATE),
                                       CAST((end_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS view_date
    FROM (SELECT start_at, end_at FROM intervals)
), events AS (
    SELECT view_date, greatest(start_at, timezone('UTC', CAST(view_date AS TIMESTAMP))) AS instant, 1 AS change FROM days
    UNION ALL
    SELECT view_date, end_at AS instant, -1 AS change FROM days
    WHERE end_at < timezone('UTC', CAST(view_date + INTERVAL 1 DAY AS TIMESTAMP))
), net AS (
    SELECT view_date, instant, sum(change) AS change FROM events GROUP BY 1, 2
), running AS (
    SELECT view_date, instant, sum(change) OVER (PARTITION BY view_date ORDER BY instant) AS open_sessions FROM net
), peaks AS (
    SELECT *, max(open_sessions) OVER (PARTITION BY view_date) AS peak FROM running
)
SELECT view_date, CAST(peak AS BIGINT) AS peak_sessions, min(instant) AS peak_at
FROM peaks WHERE open_sessions = peak GROUP BY view_date, peak
""",
    ['peak_at'],
)

SHARED_ACCOUNT_CANDIDATES_SQL = utc_wall_clock(
    """
WITH intervals AS (
    SELECT DISTINCT movie_title, user_email, size_mb, start_at, end_at FROM viewing_sessions
    WHERE end_at IS NOT NULL AND end_at > start_at AND user_email IS NOT NULL
), days AS (
    SELECT user_email, start_at, end_at,
           CAST(unnest(generate_series(CAST(start_at AT TIME ZONE 'UTC' AS DATE),
                                       CAST((end_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE),
                                       INTERVAL 1 DAY)) AS DATE) AS view_date
    FROM (SELECT user_email, start_at, end_at FROM intervals)
), events AS (
    SELECT user_email, view_date, greatest(start_at, timezone('UTC', CAST(view_date AS TIMESTAMP))) AS instant,
           1 AS change FROM days
    UNION ALL
    SELECT user_email, view_date, end_at AS instant, -1 AS change FROM days
    WHERE end_at < timezone('UTC', CAST(view_date + INTERVAL 1 DAY AS TIMESTAMP))
), net AS (
    SELECT user_email, view_date, instant, sum(change) AS change FROM events GROUP BY 1, 2, 3
), running AS (
    SELECT user_email, view_date, instant,
           sum(change) OVER (PARTITION BY user_email, view_date ORDER BY instant) AS open_sessions
    FROM net
), daily AS (
    SELECT user_email, view_date, max(open_sessions) AS peak FROM running GROUP BY 1, 2
), overall AS (
    SELECT user_email, max(peak) AS peak_sessions, count(*) FILTER (WHERE peak >= 2) AS overlap_days
    FROM daily GROUP BY 1
)
SELECT o.user_email, CAST(o.peak_sessions AS BIGINT) AS peak_sessions,
       (SELECT min(r.instant) FROM running r WHERE r.user_email = o.user_email AND r.open_sessions = o.peak_sessions)
           AS peak_at,
       o.overlap_days
FROM overall o WHERE o.peak_sessions >= 2
""",
    ['peak_at'],
)
