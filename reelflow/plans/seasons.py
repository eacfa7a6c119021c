"""Viewing over the calendar: totals at every level of detail, and days that
stand out from their weekday and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import iso_weekday, utc_date
from reelflow.plans.catalog import distinct_sessions
from reelflow.plans.viewing import STREAMS_WITH_LANGUAGE_SQL, read_streams_with_language
from reelflow.sources import read_landed

SEASON_WEEKS = 8
UNUSUAL_DEVIATIONS = 4.5


def viewing_totals_by_level(streams_with_language: DataFrame) -> DataFrame:
    """Sessions, distinct viewers and minutes by language, month and weekday,
    and by every combination of them up to the grand total.

    ``by_language``, ``by_month`` and ``by_weekday`` tell which of the three a
    row is split by, as a null language is a value of its own.  Sessions are
    added up per viewer at the finest level first.  A viewer with several such
    rows counts at each level only in the first row of each group, so viewers
    can be added up like sessions: the eight levels are made from one row per
    language, month and weekday, not from eight copies of every viewer's rows.
    """
    day, levels = utc_date(F.col("start_at")), ["original_language", "month_start", "weekday"]
    finest = (
        streams_with_language.select(
            "original_language", F.trunc(day, "month").alias("month_start"), iso_weekday(day).alias("weekday"), "user_email", "watch_duration_mins"
        )
        .groupBy(*levels, "user_email").agg(F.count("*").alias("sessions"), F.sum("watch_duration_mins").alias("watch_minutes"))
    )

    def flag(split: list[str]) -> str:
        """Numbered like grouping_id, which adds 4, 2 or 1 for a level that rows aren't split by."""
        return f"viewers_{sum(4 >> i for i, level in enumerate(levels) if level not in split)}"

    # Each order of the levels shows a viewer's first rows for the groups by its first levels.
    counted = finest.withColumn(flag(levels), F.lit(True))
    for order in (levels, levels[1:] + levels[:1], levels[2:] + levels[:2]):
        in_order = Window.partitionBy("user_email").orderBy(*order)
        is_first, found = F.row_number().over(in_order) == 1, {}
        for depth, level in enumerate(order):
            found[flag(order[:depth])] = is_first
            is_first = is_first | ~F.lag(level).over(in_order).eqNullSafe(F.col(level))
        counted = counted.withColumns({name: first for name, first in found.items() if name not in counted.columns})
    by_level = [f"viewers_{number}" for number in range(8)]
    cells = counted.groupBy(*levels).agg(
        F.sum("sessions").alias("sessions"), F.sum("watch_minutes").alias("watch_minutes"),
        *[F.count_if(F.col(name) & F.col("user_email").isNotNull()).alias(name) for name in by_level],
    )
    viewers = F.element_at(F.array(*[F.sum(name) for name in by_level]), F.grouping_id().cast("int") + 1)
    split_by = [(F.grouping(level) == 0).alias(name) for level, name in zip(levels, ("by_language", "by_month", "by_weekday"))]
    return (
        cells.cube(*levels)
        .agg(*split_by, F.sum("sessions").alias("sessions"), viewers.alias("viewers"), F.sum("watch_minutes").alias("watch_minutes"))
        .select("by_language", "by_month", "by_weekday", *levels, "sessions", "viewers", "watch_minutes")
    )


def unusual_viewing_days(sessions: DataFrame, weeks: int = SEASON_WEEKS, most: float = UNUSUAL_DEVIATIONS) -> DataFrame:
    """Every date with its distinct sessions, the median of the same weekday
    up to ``weeks`` before and after, and whether the distance from that is
    more than ``most`` times the median distance of all dates.

    Medians keep one extreme day from hiding itself or its neighbours.  All
    steps after the count see one row per date.
    """
    counts = distinct_sessions(sessions).groupBy(utc_date(F.col("start_at")).alias("view_date")).agg(F.count("*").alias("sessions"))
    calendar = counts.agg(F.min("view_date").alias("first"), F.max("view_date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("view_date")
    )
    # At most 2 * weeks + 1 counts, whose middle is taken in order.
    season = Window.partitionBy(F.weekday("view_date")).orderBy("view_date").rowsBetween(-weeks, weeks)
    days = (
        calendar.join(counts, "view_date", "left").select("view_date", F.coalesce("sessions", F.lit(0)).alias("sessions"))
        .withColumn("near", F.sort_array(F.collect_list("sessions").over(season)))
        .select("view_date", "sessions", F.expr("(near[(size(near) - 1) div 2] + near[size(near) div 2]) / 2").alias("usual_sessions"))
        .withColumn("deviation", F.col("sessions") - F.col("usual_sessions"))
    )
    usual_deviation = F.median(F.abs("deviation")).over(Window.partitionBy(F.lit(0)))
    return days.withColumn("unusual", F.abs("deviation") > most * usual_deviation)


def viewing_totals_by_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return viewing_totals_by_level(read_streams_with_language(spark, source_dir))


def unusual_viewing_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_viewing_days(read_landed(spark, source_dir, "viewing_sessions"))


# For DuckDB over the landed tables.

VIEWING_TOTALS_BY_LEVEL_SQL = f"""
WITH streams AS (
    SELECT original_language, CAST(date_trunc('month', start_at AT TIME ZONE 'UTC') AS DATE) AS month_start, CAST(isodow(start_at AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
           user_email, watch_duration_mins
    FROM ({STREAMS_WITH_LANGUAGE_SQL})
)
SELECT grouping(original_language) = 0 AS by_language, grouping(month_start) = 0 AS by_month, grouping(weekday) = 0 AS by_weekday,
       original_language, month_start, weekday, count(*) AS sessions, count(DISTINCT user_email) AS viewers,
       sum(watch_duration_mins) AS watch_minutes
FROM streams GROUP BY CUBE (original_language, month_start, weekday)
"""

UNUSUAL_VIEWING_DAYS_SQL = """
WITH counts AS (
    SELECT CAST(start_at AT TIME ZONE 'UTC' AS DATE) AS view_date, count(*) AS sessions
    FROM (SELECT DISTINCT movie_title, user_email, size_mb, start_at, end_at FROM viewing_sessions) GROUP BY 1
), calendar AS (
    SELECT CAST(unnest(generate_series(min(view_date), max(view_date), INTERVAL 1 DAY)) AS DATE) AS view_date FROM counts
), days AS (
    SELECT view_date, coalesce(sessions, 0) AS sessions FROM calendar LEFT JOIN counts USING (view_date)
), usual AS (
    SELECT a.view_date, a.sessions, median(b.sessions) AS usual_sessions
    FROM days a JOIN days b ON (b.view_date - a.view_date) % 7 = 0 AND abs(b.view_date - a.view_date) <= 56 GROUP BY ALL
)
SELECT view_date, sessions, usual_sessions, sessions - usual_sessions AS deviation,
       abs(sessions - usual_sessions) > 4.5 * (SELECT median(abs(sessions - usual_sessions)) FROM usual) AS unusual
FROM usual
"""
