"""Streaming jobs: results independent of micro-batch boundaries, and
restarts from the checkpoint lose or double nothing."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.plans import catalog, vendor
from pyspark.sql.window import Window

from reelflow.sources import read_landed, schemas, stream_landed
from reelflow.streaming import reviews as review_streams
from reelflow.streaming import sessions as session_streams
from reelflow.workspace import new_run_dir
from tests.comparison import assert_same_rows, multiset

PARTS = 5


def land_in_parts(spark, source_dir, name, target_dir, parts=PARTS, order="ingested_at"):
    """Write a landed table as several files in landing order, one landing
    directory per table, with the catalog copied alongside."""
    table = read_landed(spark, source_dir, name)
    if order == "delivered_at":
        # Whole deliveries per file, as a vendor delivers them.
        deliveries = table.select("delivered_at").distinct()
        numbered = deliveries.withColumn("_part", F.ntile(parts).over(Window.orderBy("delivered_at")))
        ranked = table.join(numbered, "delivered_at").select(*table.columns, "_part")
    else:
        ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{target_dir}/{name}.parquet"
        )
    read_landed(spark, source_dir, "movie_catalog").coalesce(1).write.mode("overwrite").parquet(
        f"{target_dir}/movie_catalog.parquet"
    )


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landed_parts(spark, source):
    target = new_run_dir(spark, "test-landing")
    land_in_parts(spark, source, "viewing_sessions", target)
    land_in_parts(spark, source, "review_feed", target, order="delivered_at")
    return target


def test_enrichment_stream_in_parts_with_restart(spark, landed_parts, source):
    run = new_run_dir(spark, "test-stream-enrich")
    for max_files in (2, 1):
        session_streams.start_enrich_sessions(
            spark, landed_parts, f"{run}/streams", f"{run}/checkpoint", available_now=True, max_files_per_trigger=max_files
        ).awaitTermination()
    result = session_streams.read_sink(spark, f"{run}/streams", schemas.STREAMS)
    expected = catalog.enrich_sessions_job(spark, source)
    assert multiset(map(tuple, result.collect())) == multiset(map(tuple, expected.collect()))


def test_dedupe_stream_matches_first_landings(spark, landed_parts, source):
    run = new_run_dir(spark, "test-stream-dedupe")
    for max_files in (2, 1):
        sessions = stream_landed(spark, landed_parts, "viewing_sessions", max_files)
        session_streams.start_parquet_sink(
            session_streams.dedupe_session_stream(sessions), f"{run}/out", f"{run}/checkpoint", True
        ).awaitTermination()
    result = session_streams.read_sink(spark, f"{run}/out", schemas.VIEWING_SESSIONS)
    assert_same_rows(result, source, session_streams.FIRST_LANDINGS_SQL)


def test_hourly_stream_matches_batch_rule(spark, landed_parts, source):
    run = new_run_dir(spark, "test-stream-hourly")
    movies = catalog.normalize_movies(read_landed(spark, landed_parts, "movie_catalog"))
    for max_files in (2, 1):
        sessions = stream_landed(spark, landed_parts, "viewing_sessions", max_files)
        stream = session_streams.hourly_viewing_stream(session_streams.enriched_with_landing(sessions, movies))
        session_streams.start_parquet_sink(stream, f"{run}/hourly", f"{run}/checkpoint", True).awaitTermination()
    closed = session_streams.read_sink(spark, f"{run}/hourly", schemas.HOURLY_VIEWING)
    result = closed.unionByName(session_streams.open_hourly_windows(spark, f"{run}/checkpoint"))
    assert_same_rows(result, source, session_streams.HOURLY_VIEWING_SQL)
    assert closed.count() > 0


def test_review_landing_and_upsert_streams(spark, landed_parts, source):
    from reelflow.plans import loads

    run = new_run_dir(spark, "test-stream-reviews")
    for max_files in (2, 1):
        review_streams.land_flat_reviews(
            spark, landed_parts, f"{run}/landing", f"{run}/checkpoint", True, max_files
        ).awaitTermination()
    landed = session_streams.read_sink(spark, f"{run}/landing", review_streams.FLAT_REVIEWS)
    assert_same_rows(landed, source, vendor.FLAT_REVIEW_FEED_SQL)

    store = loads.media_store(spark, f"{run}/tables")
    for max_files in (1, 3):
        review_streams.start_review_upsert(
            spark, landed_parts, store, f"{run}/upsert-checkpoint", True, max_files
        ).awaitTermination()
    expected = loads.replay_review_deliveries_job(spark, source)
    assert Counter(map(tuple, store.read("reviews").collect())) == Counter(map(tuple, expected.collect()))


def test_hourly_stream_reports_windows_still_open(spark, small_dir):
    landing = new_run_dir(spark, "test-hourly-open-landing")
    table = read_landed(spark, small_dir, "viewing_sessions")
    early = table.withColumn("_part", F.ntile(5).over(Window.orderBy("ingested_at"))).where(F.col("_part") <= 2)
    early.drop("_part").coalesce(1).write.parquet(f"{landing}/viewing_sessions.parquet")
    read_landed(spark, small_dir, "movie_catalog").write.parquet(f"{landing}/movie_catalog.parquet")
    run = new_run_dir(spark, "test-hourly-open")
    movies = catalog.normalize_movies(read_landed(spark, landing, "movie_catalog"))
    stream = session_streams.hourly_viewing_stream(
        session_streams.enriched_with_landing(stream_landed(spark, landing, "viewing_sessions"), movies)
    )
    session_streams.start_parquet_sink(stream, f"{run}/hourly", f"{run}/checkpoint", True).awaitTermination()
    still_open = session_streams.open_hourly_windows(spark, f"{run}/checkpoint")
    assert still_open.count() > 0
    closed = session_streams.read_sink(spark, f"{run}/hourly", schemas.HOURLY_VIEWING)
    assert_same_rows(closed.unionByName(still_open), landing, session_streams.HOURLY_VIEWING_SQL)


def test_copies_within_and_after_a_batch_leave_the_first_landing(spark):
    """Copies lie in falling order of landing, and come again after a restart."""
    run = new_run_dir(spark, "test-stream-copies")
    start = dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc)
    tuples = [("A", "a@example.org", 1.5, start, start), (None, None, None, start, None), ("A", None, 1.5, start, start)]

    def land(days):
        rows = [(*values, start + dt.timedelta(days=day)) for day in days for values in tuples]
        spark.createDataFrame(rows, schemas.VIEWING_SESSIONS).coalesce(1).write.mode("append").parquet(f"{run}/viewing_sessions.parquet")
        stream = session_streams.dedupe_session_stream(stream_landed(spark, run, "viewing_sessions"))
        session_streams.start_parquet_sink(stream, f"{run}/out", f"{run}/checkpoint", True).awaitTermination()
        return stream

    land([9, 4, 2, 7])
    stream = land([12, 11])
    result = session_streams.read_sink(spark, f"{run}/out", schemas.VIEWING_SESSIONS)
    expected = spark.createDataFrame([(*values, start + dt.timedelta(days=2)) for values in tuples], schemas.VIEWING_SESSIONS)
    assert multiset(map(tuple, result.collect())) == multiset(map(tuple, expected.collect()))
    # No Python call for each distinct session.
    assert "TransformWithState" not in stream._jdf.queryExecution().analyzed().toString()
