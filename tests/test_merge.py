"""Upsert replay against the one-delivery-at-a-time merge rules."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.operators import replay_upserts, upsert
from reelflow.operators.tables import TableStore, empty_frame
from reelflow.plans import loads, vendor
from reelflow.sources import read_landed, schemas
from reelflow.sources.schemas import BIGINT, STRING, TIMESTAMP, struct
from reelflow.workspace import new_run_dir
from tests.brute_force import replay

KEYED = struct(("k", STRING), ("v", BIGINT))
DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def frame(spark, rows, schema=KEYED):
    return spark.createDataFrame(rows, schema)


def deliveries_frame(spark, deliveries):
    rows = [(k, v, START + d * DAY) for d, batch in deliveries.items() for (k, v) in batch]
    return spark.createDataFrame(rows, struct(("k", STRING), ("v", BIGINT), ("delivered_at", TIMESTAMP)))


def test_merge_cases_from_one_delivery(spark):
    # Kept, updated (every copy), inserted (all copies), NULL keys inserted again.
    target = frame(spark, [("a", 1), ("b", 2), ("b", 3), (None, 4), ("k", 5)])
    source = frame(spark, [("a", None), ("b", 20), (None, 40), ("n", 50), ("n", 51)])
    result, status = upsert(target, source, ["k"])
    assert status == "loaded"
    assert Counter(map(tuple, result.collect())) == Counter(
        [("a", None), ("b", 20), ("b", 20), ("k", 5), ("n", 50), ("n", 51), (None, 4), (None, 40)]
    )
    again, status = upsert(result, source, ["k"])
    assert status == "failed"
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, result.collect()))


def test_empty_source_changes_nothing(spark):
    target = frame(spark, [("a", 1), (None, 2)])
    result, status = upsert(target, frame(spark, []), ["k"])
    assert status == "loaded"
    assert sorted(map(tuple, result.collect()), key=repr) == sorted([("a", 1), (None, 2)], key=repr)


@pytest.mark.parametrize("seed", range(12))
def test_replay_equals_sequential_merges(spark, seed):
    rng = random.Random(seed)
    keys = ["a", "b", "c", "d", None]
    deliveries = {
        d: [(rng.choice(keys), rng.randrange(100)) for _ in range(rng.randrange(0, 6))] for d in range(rng.randrange(1, 6))
    }
    deliveries = {d: rows for d, rows in deliveries.items() if rows}
    table = [(rng.choice(keys), rng.randrange(100)) for _ in range(rng.randrange(0, 4))]
    expected, statuses = replay(deliveries, [0], table)
    result, outcome = replay_upserts(frame(spark, table), deliveries_frame(spark, deliveries), ["k"])
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    for d, (status, offered, rows_after) in statuses.items():
        when = START + d * DAY
        assert outcome.status[when] == status
        assert outcome.source_rows[when] == offered
        assert outcome.rows_after[when] == rows_after


def _conformed_rows(df, columns):
    by_delivery = {}
    for row in df.collect():
        by_delivery.setdefault(row["delivered_at"], []).append(tuple(row[c] for c in columns))
    return by_delivery


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,job,conformed,key",
    [
        ("books", loads.replay_book_deliveries_job, vendor.conformed_books, ["name", "author"]),
        ("reviews", loads.replay_review_deliveries_job, vendor.conformed_reviews, ["movie_title", "created_at"]),
        ("authors", loads.replay_author_deliveries_job, vendor.conformed_authors, ["name"]),
        (
            "reviews",
            loads.replay_reviews_by_book_key_job,
            vendor.conformed_reviews,
            ["movie_title", "book_name", "created_at"],
        ),
    ],
)
def test_replay_jobs_equal_sequential_merges(spark, data_root, tables, name, job, conformed, key):
    source_dir = os.path.join(data_root, tables)
    columns = schemas.STORED[name].names
    feed = {"books": "book_feed", "reviews": "review_feed", "authors": "author_feed"}[name]
    deliveries = _conformed_rows(conformed(read_landed(spark, source_dir, feed)), columns)
    expected, _ = replay(deliveries, [columns.index(k) for k in key])
    result = job(spark, source_dir)
    assert result.columns == columns
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_vendor_load_log_follows_delivery_order(spark, data_root, tables):
    source_dir = os.path.join(data_root, tables)
    feeds = {
        "books": vendor.conformed_books(read_landed(spark, source_dir, "book_feed")),
        "reviews": vendor.conformed_reviews(read_landed(spark, source_dir, "review_feed")),
        "authors": vendor.conformed_authors(read_landed(spark, source_dir, "author_feed")),
    }
    everything = set()
    rows = {}
    for name, df in feeds.items():
        rows[name] = _conformed_rows(df, schemas.STORED[name].names)
        everything |= set(rows[name])
    expected_log = {}
    tables_now = {name: [] for name in feeds}
    for delivery in sorted(everything):
        blocked = False
        for name in loads.VENDOR_ORDER:
            columns = schemas.STORED[name].names
            if blocked:
                expected_log[(name, delivery)] = ("skipped", 0, len(tables_now[name]))
                continue
            source = rows[name].get(delivery, [])
            table, statuses = replay({delivery: source}, [columns.index(k) for k in schemas.MERGE_KEYS[name]],
                                     tables_now[name])
            status = statuses[delivery]
            expected_log[(name, delivery)] = status
            tables_now[name] = table
            blocked = status[0] == "failed"
    store = loads.media_store(spark, new_run_dir(spark, "test-vendor-load"))
    loads.create_media_tables(store)
    log = loads.load_vendor_feeds(
        store,
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
        read_landed(spark, source_dir, "author_feed"),
    )
    actual = {
        (r["table_name"], r["delivered_at"]): (r["status"], r["source_rows"], r["rows_after"]) for r in log.collect()
    }
    assert actual == expected_log
    for name in loads.VENDOR_ORDER:
        assert Counter(map(tuple, store.read(name).collect())) == Counter(tables_now[name])
    # A rerun finds nothing pending and leaves tables and log unchanged.
    again = loads.load_vendor_feeds(
        store,
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
        read_landed(spark, source_dir, "author_feed"),
    )
    assert again.count() == len(expected_log)


def test_vendor_load_resumes_after_last_delivery(spark, small_dir):
    books = read_landed(spark, small_dir, "book_feed")
    reviews = read_landed(spark, small_dir, "review_feed")
    authors = read_landed(spark, small_dir, "author_feed")
    cut = sorted({r[0] for r in books.select("delivered_at").distinct().collect()})[10]
    early = [f.where(F.col("delivered_at") <= F.lit(cut)) for f in (books, reviews, authors)]
    resumed = loads.media_store(spark, new_run_dir(spark, "test-resume"))
    loads.create_media_tables(resumed)
    loads.load_vendor_feeds(resumed, *early)
    log = loads.load_vendor_feeds(resumed, books, reviews, authors)
    whole = loads.media_store(spark, new_run_dir(spark, "test-whole"))
    loads.create_media_tables(whole)
    full_log = loads.load_vendor_feeds(whole, books, reviews, authors)
    assert Counter(map(tuple, log.collect())) == Counter(map(tuple, full_log.collect()))
    for name in loads.VENDOR_ORDER:
        assert Counter(map(tuple, resumed.read(name).collect())) == Counter(map(tuple, whole.read(name).collect()))


def test_failed_write_keeps_previous_version(spark):
    store = loads.media_store(spark, new_run_dir(spark, "test-failed-write"))
    loads.create_media_tables(store)
    good = spark.createDataFrame([("t", 100, "English", 5)], schemas.MOVIES)
    store.overwrite("movies", good)
    broken = good.withColumn("duration_mins", F.raise_error("write interrupted"))
    with pytest.raises(Exception):
        store.overwrite("movies", broken)
    assert [tuple(r) for r in store.read("movies").collect()] == [("t", 100, "English", 5)]
    assert empty_frame(spark, schemas.MOVIES).count() == 0


def files_of(spark, store):
    return store.read("reviews").inputFiles()


def test_incremental_load_rewrites_only_touched_months(spark, small_dir):
    books = read_landed(spark, small_dir, "book_feed")
    reviews = read_landed(spark, small_dir, "review_feed")
    authors = read_landed(spark, small_dir, "author_feed")
    last = max(r[0] for r in reviews.select("delivered_at").distinct().collect())
    store = loads.media_store(spark, new_run_dir(spark, "test-touched-months"))
    loads.create_media_tables(store)
    loads.load_vendor_feeds(store, *[f.where(F.col("delivered_at") < F.lit(last)) for f in (books, reviews, authors)])
    before = set(files_of(spark, store))
    loads.load_vendor_feeds(store, books, reviews, authors)
    after = set(files_of(spark, store))
    months = {path.split("/")[-2] for path in before & after}
    assert months, "an incremental load should keep the files of months it does not touch"
    assert months.isdisjoint(path.split("/")[-2] for path in before ^ after)


def test_refresh_rerun_replaces_and_create_discards(spark, small_dir):
    store = loads.media_store(spark, new_run_dir(spark, "test-refresh-rerun"))
    loads.create_media_tables(store)
    catalog_rows = read_landed(spark, small_dir, "movie_catalog")
    session_rows = read_landed(spark, small_dir, "viewing_sessions")
    first = Counter(map(tuple, loads.refresh_movies_and_streams(store, catalog_rows, session_rows).collect()))
    second = Counter(map(tuple, loads.refresh_movies_and_streams(store, catalog_rows, session_rows).collect()))
    assert first == second
    assert store.read("movies").count() == catalog_rows.count()
    assert [f.name for f in store.read("streams").schema.fields] == schemas.STREAMS.names
    loads.create_media_tables(store)
    assert all(store.read(name).count() == 0 for name in schemas.STORED)
    assert {name: store.description(name) for name in schemas.STORED} == schemas.DESCRIPTIONS


def test_interrupted_replacement_of_months_is_finished_by_the_next_reader(spark, monkeypatch):
    root = new_run_dir(spark, "test-interrupted")
    store = loads.media_store(spark, root)
    old, new = [(None, "m", "b", dt.datetime(2026, month, 5), None, None, 1) for month in (1, 2)]
    store.create(["reviews"])
    store.commit({"reviews": spark.createDataFrame([old, new], schemas.REVIEWS)}, partial=["reviews"])
    changed = (*new[:-1], 5)
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_replace_partitions", lambda self: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.commit({"reviews": spark.createDataFrame([changed], schemas.REVIEWS)}, partial=["reviews"], run=("w", 3))
    for _ in range(2):
        again = loads.media_store(spark, root)
        assert Counter(map(tuple, again.read("reviews").collect())) == Counter([old, changed])
        assert again.applied("w", 3) and not again.applied("w", 4) and not again.applied("v", 0)


def test_vendor_load_with_an_empty_feed(spark, small_dir):
    books = read_landed(spark, small_dir, "book_feed")
    reviews = read_landed(spark, small_dir, "review_feed")
    no_authors = empty_frame(spark, schemas.AUTHOR_FEED)
    store = loads.media_store(spark, new_run_dir(spark, "test-empty-feed"))
    loads.create_media_tables(store)
    log = loads.load_vendor_feeds(store, books, reviews, no_authors).collect()
    deliveries = {r[0] for r in books.select("delivered_at").union(reviews.select("delivered_at")).distinct().collect()}
    assert len(log) == 3 * len(deliveries)
    authors_rows = [r for r in log if r["table_name"] == "authors"]
    assert all(r["source_rows"] == 0 and r["rows_after"] == 0 for r in authors_rows)
    assert {r["status"] for r in authors_rows} <= {"loaded", "skipped"}
    assert store.read("authors").count() == 0
