"""Session titles that are nearly, but not quite, in the catalog: finding the
title that was meant, and saving the sessions that would be lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.operators import TableStore, enrich_with_runtime
from reelflow.operators.spelling import join_within_edits
from reelflow.operators.tables import materialize
from reelflow.plans.catalog import enrich_sessions, normalize_movies, unmatched_session_titles
from reelflow.plans.loads import media_store
from reelflow.sources import read_landed, schemas
from reelflow.workspace import new_run_dir


def misspelt_titles(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every unmatched session title with the catalog titles one or two
    typing errors away, and whether one of them is nearer than all others.

    Titles are compared in lower case; blanks and accents count.  ``sessions``
    is the number of session records with the title.
    """
    unmatched = unmatched_session_titles(sessions, catalog).select("title_key", "sessions")
    titles = catalog.select(F.lower("title").alias("catalog_title")).where(F.col("catalog_title").isNotNull()).distinct()
    near = join_within_edits(unmatched, titles, "title_key", "catalog_title")
    ranked = near.withColumns({
        "place": F.rank().over(Window.partitionBy("title_key").orderBy("edits")),
        "as_near": F.count("*").over(Window.partitionBy("title_key", "edits")),
    })
    sole = (F.col("place") == 1) & (F.col("as_near") == 1)
    return ranked.withColumn("sole_nearest", sole).join(unmatched, "title_key").select(
        "title_key", "catalog_title", "edits", "sole_nearest", "sessions"
    )


def recover_unmatched_sessions(store: TableStore, sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store the enriched sessions together with those whose misspelt title
    has one nearest catalog title, and return the latter.

    The returned rows also have ``reported_title``, the session's own title in
    lower case.  Sessions without a title, or with no or several nearest ones,
    go to the ``uncorrected_sessions`` table.  Both tables are replaced, so a
    second run adds no session twice.
    """
    movies = normalize_movies(catalog)
    meant = materialize(misspelt_titles(sessions, catalog).where("sole_nearest").select(F.col("title_key").alias("reported_title"), "catalog_title"))
    reported = sessions.select(schemas.VIEWING_SESSIONS.names).withColumn("reported_title", F.lower("movie_title"))
    corrected = reported.join(meant, "reported_title").withColumn("movie_title", F.col("catalog_title"))
    recovered = materialize(enrich_with_runtime(corrected, movies, session_columns=["reported_title"]))
    known = movies.select(F.col("title").alias("reported_title")).union(meant.select("reported_title"))
    store.commit({
        "streams": enrich_sessions(sessions, movies).unionByName(recovered.drop("reported_title")),
        "uncorrected_sessions": reported.join(known, "reported_title", "left_anti").drop("reported_title"),
    })
    return recovered.select("reported_title", *schemas.STREAMS.names)


def recover_unmatched_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sessions, catalog = (read_landed(spark, source_dir, name) for name in ("viewing_sessions", "movie_catalog"))
    return recover_unmatched_sessions(media_store(spark, new_run_dir(spark, "recovered-sessions")), sessions, catalog)


def misspelt_titles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return misspelt_titles(read_landed(spark, source_dir, "viewing_sessions"), read_landed(spark, source_dir, "movie_catalog"))
