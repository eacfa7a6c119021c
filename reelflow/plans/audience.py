"""What viewers have in common with reviews and with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import utc_hour_start
from reelflow.operators.ranking import global_rank
from reelflow.operators.tables import materialize
from reelflow.plans.catalog import ENRICHED_SESSIONS_SQL, enrich_sessions, normalize_movies
from reelflow.plans.vendor import LATEST_REVIEW_VERSIONS_SQL, conformed_reviews, latest_review_versions
from reelflow.sources import read_landed


#: The movies are dealt into this many blocks, each compared in a task of its own.
BLOCKS = 48
#: About as many viewer and movie pairs are held against a block at once.
HELD_PAIRS = 32_000_000
#: A movie's viewers are looked at in slices of about this many of their movies.
SLICE = 4_000_000


def _shared_viewers(viewers: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seen: np.ndarray, places: int):
    """The places that occur in the lists of ``viewers``, and how often.  The
    list of one viewer is ``seen`` from its start on, as long as its size."""

    def lists(some: np.ndarray) -> np.ndarray:
        length = sizes[some]
        ends = np.cumsum(length)
        return seen[np.repeat(starts[some] - ends + length, length) + np.arange(ends[-1])]

    totals = np.cumsum(sizes[viewers])
    if totals[-1] < min(places // 8, SLICE):  # sorting a few is faster than a count for every place
        found = np.sort(lists(viewers))
        first = np.flatnonzero(np.diff(found, prepend=-1))
        return found[first], np.diff(first, append=len(found))
    counts = np.zeros(places, np.int64)
    cuts = np.unique(np.searchsorted(totals, np.arange(SLICE, totals[-1], SLICE)) + 1)
    for some in np.split(viewers, cuts[cuts < len(viewers)]):
        counts += np.bincount(lists(some), minlength=places)
    place = np.flatnonzero(counts)
    return place, counts[place]


def _nearest_movies(audiences: list[tuple[int, int]], parts: int, size: int):
    """Compares a block of movies with one part of all movies, through the
    viewers they share.  ``audiences`` holds each number of viewers that a
    movie has, with the number of such movies, ascending like the movies."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        part = key[1].as_py()
        viewers_of = np.repeat(*np.array(audiences, np.int64).T)
        own, other = table["own"], table["other"]
        sizes = pc.list_value_length(other).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        seen = pc.list_flatten(other).to_numpy() // parts
        movies = pc.list_flatten(own).to_numpy()
        viewers = np.repeat(np.arange(len(table)), pc.list_value_length(own).to_numpy())
        order = np.argsort(movies, kind="stable")
        movies, first = np.unique(movies[order], return_index=True)
        places = len(viewers_of) // parts + 1

        found = []
        for movie, watched_by in zip(movies, np.split(viewers[order], first[1:])):
            place, shared = _shared_viewers(watched_by, starts, sizes, seen, places)
            related = place.astype(np.int64) * parts + part
            others = related != movie
            related, shared = related[others], shared[others]
            similarity = shared / (viewers_of[movie] + viewers_of[related] - shared)
            if len(related) > size:
                near = similarity >= np.partition(similarity, -size)[-size]
                related, shared, similarity = related[near], shared[near], similarity[near]
            best = np.lexsort((related, -shared, -similarity))[:size]
            found.append((np.full(len(best), movie, np.int64), related[best], shared[best].astype(np.int64), similarity[best]))
        columns = [np.concatenate(column) for column in zip(*found)]
        return pa.table(columns, names=["movie", "related", "shared_viewers", "similarity"])

    return compare


def related_movies(streams: DataFrame, size: int = 10) -> DataFrame:
    """For each watched movie the ``size`` movies that share most viewers
    with it, by shared viewers over the viewers of either movie.

    Movies are numbered by their viewers, then by title, so that a number
    also tells how many viewers a movie has and which of two equally similar
    movies comes first.  A block of movies meets the lists of what its viewers
    watched, and counts shared viewers movie by movie.  So the pairs of movies,
    whose number grows with the square of a viewer's list, are neither
    shuffled nor stored: only the best of each movie leave the task.
    """
    watched = materialize(streams.where(F.col("user_email").isNotNull()).select("movie_title", "user_email").distinct())
    audience = watched.groupBy("movie_title").agg(F.count("*").alias("viewers"))
    numbered = global_rank(audience, [F.col("viewers"), F.col("movie_title")], "rank").select(
        "movie_title", "viewers", (F.col("rank") - 1).alias("movie")
    )
    # Different audience sizes are few: their sum can't exceed the watched pairs.
    audiences = sorted(tuple(row) for row in numbered.groupBy("viewers").agg(F.count("*")).collect())
    parts = 1 + sum(viewers * movies for viewers, movies in audiences) // HELD_PAIRS

    by_viewer = watched.join(numbered, "movie_title").select("user_email", "movie").repartition("user_email")
    own = by_viewer.groupBy("user_email", (F.col("movie") % BLOCKS).alias("block")).agg(F.collect_list("movie").alias("own"))
    other = by_viewer.groupBy("user_email", (F.col("movie") % parts).alias("part")).agg(F.collect_list("movie").alias("other"))
    best = (
        own.join(other, "user_email").select("block", "part", "own", "other").groupBy("block", "part")
        .applyInArrow(_nearest_movies(audiences, parts, size), "movie long, related long, shared_viewers long, similarity double")
    )
    order = Window.partitionBy("movie").orderBy(F.desc("similarity"), F.desc("shared_viewers"), "related")
    ranked = best.withColumn("related_rank", F.row_number().over(order)).where(F.col("related_rank") <= size)
    return (
        ranked.join(numbered.select("movie", "movie_title"), "movie")
        .join(numbered.select(F.col("movie").alias("related"), F.col("movie_title").alias("related_title")), "related")
        .select("movie_title", "related_rank", "related_title", "shared_viewers", "similarity")
    )


def reviews_before_viewing(streams: DataFrame, latest: DataFrame) -> DataFrame:
    """Every session with the number, mean rating and latest time of the
    reviews that its movie had before the session began.

    A review of several books counts once, with its greatest rating.  Totals
    run within each movie and hour, on top of totals of the movie's earlier
    hours, so that a popular movie's sessions spread over many tasks.
    """
    reviews = latest.groupBy("movie_title", "created_at").agg(F.max("rate").alias("rate"))
    # At one instant sessions sort first: only strictly earlier reviews count.
    events = streams.select(
        "movie_title", F.col("start_at").alias("at"), F.lit(0).alias("is_review"), F.lit(None).cast("int").alias("rate"),
        "user_email", "perc_watch_stream",
    ).unionByName(
        reviews.select("movie_title", F.col("created_at").alias("at"), F.lit(1).alias("is_review"), "rate"), allowMissingColumns=True
    ).withColumn("hour", utc_hour_start(F.col("at")))

    totals = {
        "reviews": F.sum("is_review"),
        "rated": F.count("rate"),
        "rates": F.sum("rate"),
        "last": F.max(F.when(F.col("is_review") == 1, F.col("at"))),
    }
    per_hour = events.groupBy("movie_title", "hour").agg(*[total.alias(name) for name, total in totals.items()])
    earlier = Window.partitionBy("movie_title").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = per_hour.select(
        "movie_title", "hour", *[F.sum(name).over(earlier).alias(f"{name}_before") for name in ("reviews", "rated", "rates")],
        F.max("last").over(earlier).alias("last_before"),
    )
    so_far = Window.partitionBy("movie_title", "hour").orderBy("at", "is_review").rowsBetween(Window.unboundedPreceding, 0)
    sessions = events.select("*", *[total.over(so_far).alias(name) for name, total in totals.items()]).where("is_review = 0")

    def both(name: str):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    return sessions.join(before, ["movie_title", "hour"], "left").select(
        "movie_title", "user_email", F.col("at").alias("start_at"), "perc_watch_stream",
        both("reviews").alias("prior_reviews"),
        F.when(both("rated") > 0, both("rates") / both("rated")).alias("prior_avg_rate"),
        F.coalesce("last", "last_before").alias("last_review_at"),
    )


def _streams(spark: SparkSession, source_dir: str) -> DataFrame:
    movies = normalize_movies(read_landed(spark, source_dir, "movie_catalog"))
    return enrich_sessions(read_landed(spark, source_dir, "viewing_sessions"), movies)


def related_movies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return related_movies(_streams(spark, source_dir))


def reviews_before_viewing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    latest = latest_review_versions(conformed_reviews(read_landed(spark, source_dir, "review_feed")))
    return reviews_before_viewing(_streams(spark, source_dir), latest)


# For DuckDB over the landed tables.

RELATED_MOVIES_SQL = f"""
WITH watched AS (SELECT DISTINCT movie_title, user_email FROM ({ENRICHED_SESSIONS_SQL}) WHERE user_email IS NOT NULL),
audience AS (SELECT movie_title, count(*) AS viewers FROM watched GROUP BY movie_title),
pairs AS (
    SELECT x.movie_title, y.movie_title AS related_title, count(*) AS shared_viewers
    FROM watched x JOIN watched y ON x.user_email = y.user_email AND x.movie_title <> y.movie_title GROUP BY ALL
),
rated AS (
    SELECT p.*, p.shared_viewers / (a.viewers + b.viewers - p.shared_viewers) AS similarity
    FROM pairs p JOIN audience a ON a.movie_title = p.movie_title JOIN audience b ON b.movie_title = p.related_title
)
SELECT movie_title, row_number() OVER (
           PARTITION BY movie_title ORDER BY similarity DESC, shared_viewers DESC, related_title) AS related_rank,
       related_title, shared_viewers, similarity
FROM rated QUALIFY related_rank <= 10
"""

REVIEWS_BEFORE_VIEWING_SQL = f"""
WITH sessions AS (SELECT *, row_number() OVER () AS n FROM ({ENRICHED_SESSIONS_SQL})),
reviews AS (
    SELECT movie_title, created_at, max(rate) AS rate FROM ({LATEST_REVIEW_VERSIONS_SQL}) GROUP BY movie_title, created_at
)
SELECT s.movie_title, s.user_email, s.start_at, s.perc_watch_stream, count(r.created_at) AS prior_reviews,
       avg(r.rate) AS prior_avg_rate, max(r.created_at) AS last_review_at
FROM sessions s LEFT JOIN reviews r ON r.movie_title = s.movie_title AND r.created_at < s.start_at
GROUP BY s.n, s.movie_title, s.user_email, s.start_at, s.perc_watch_stream
"""
