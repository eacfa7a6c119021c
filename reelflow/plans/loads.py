"""Loads into the stored tables: full refresh, vendor upserts and replays.

Tables live in a ``TableStore`` (folders of Parquet files) under a shared
folder.  A refresh overwrites; a vendor load
upserts every pending delivery in order and commits the three vendor
tables and the load log together, so a rerun after a crash resumes after
the last committed delivery and never applies one twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions import utc_month_start
from reelflow.operators import TableStore, replay_upserts
from reelflow.operators.merge import ReplayOutcome, from_micros
from reelflow.operators.tables import empty_frame, materialize, rows_frame
from reelflow.plans.catalog import enrich_sessions, normalize_movies, quarantine_sessions
from reelflow.plans.vendor import conformed_authors, conformed_books, conformed_reviews
from reelflow.sources import read_csv, read_json, read_landed, schemas
from reelflow.workspace import new_run_dir

LOAD_LOG = schemas.LOAD_LOG
ACCEPTED_SESSIONS = schemas.VIEWING_SESSIONS
QUARANTINED_SESSIONS = schemas.QUARANTINED_SESSIONS

MEDIA_SCHEMAS = {
    **schemas.STORED,
    "load_log": LOAD_LOG,
    "audit_report": schemas.QUALITY_REPORT,
    "accepted_sessions": ACCEPTED_SESSIONS,
    "quarantined_sessions": QUARANTINED_SESSIONS,
    "uncorrected_sessions": schemas.VIEWING_SESSIONS,
}
VENDOR_ORDER = ["books", "reviews", "authors"]


def review_month() -> Column:
    """Layout of the stored reviews: the UTC month of creation.  New
    deliveries carry mostly recent reviews, so a load rewrites only the few
    months its rows fall in."""
    return F.coalesce(utc_month_start(F.col("created_at")).cast("string"), F.lit("none"))


MEDIA_LAYOUTS = {"reviews": review_month}


def media_store(spark: SparkSession, root: str) -> TableStore:
    """The media tables under ``root``; reviews are laid out by month."""
    return TableStore(spark, root, MEDIA_SCHEMAS, MEDIA_LAYOUTS)


def merge_pending(
    store: TableStore, name: str, source: DataFrame, keys, skipped=(), deliveries=()
) -> tuple[DataFrame, ReplayOutcome, bool]:
    """Replay ``source`` into table ``name`` over only the partitions its rows
    touch.  Returns the merged rows of those partitions, the outcomes (with
    row counts of the whole table) and whether the table has other rows."""
    layout = store.layouts.get(name)
    if layout is None or not store.exists(name):
        return *replay_upserts(_current(store, name), source, keys, skipped=skipped, deliveries=deliveries), False
    touched = {row[0] for row in source.select(layout().alias("_part")).distinct().collect()}
    result, outcome = replay_upserts(store.read(name, only=touched), source, keys, skipped=skipped, deliveries=deliveries)
    untouched_rows = store.read(name, without=touched).count()  # from the files' footers
    for delivery in outcome.rows_after:
        outcome.rows_after[delivery] += untouched_rows
    outcome.rows_before += untouched_rows
    return result, outcome, untouched_rows > 0


def create_media_tables(store: TableStore) -> None:
    """Create (or replace) the five stored tables, empty and typed, each
    with its description."""
    store.create(list(schemas.STORED), schemas.DESCRIPTIONS)


def refresh_movies_and_streams(store: TableStore, catalog: DataFrame, sessions: DataFrame) -> DataFrame:
    """Full refresh of first-party data: normalise the catalog, enrich the
    sessions, and replace both tables in one commit.  Returns the stored
    streams table.  A failed write leaves the previous contents readable;
    a rerun over the same inputs leaves the same contents."""
    movies = normalize_movies(catalog)
    streams = enrich_sessions(sessions, movies)
    store.commit({"movies": movies, "streams": streams})
    return store.read("streams")


def incremental_streams_store(spark: SparkSession, root: str) -> TableStore:
    """The streams table under ``root``, to which every run adds a partition,
    and the sessions of the last instant processed."""
    tables = {"streams": schemas.STREAMS, "last_landed": schemas.VIEWING_SESSIONS}
    return TableStore(spark, root, tables, {"streams": None})


def refresh_streams_incrementally(store: TableStore, catalog: DataFrame, sessions: DataFrame) -> DataFrame:
    """Enrich the sessions that no earlier run has processed and append them.
    Returns the streams table.

    Sessions land in the order of ``ingested_at``, in one growing file or in
    many.  The table's last version holds the last instant processed; more
    sessions may have landed at that instant since, so its rows are counted
    against those already taken.  Rows and progress are committed together,
    so an interrupted run can be repeated.
    """
    after = store.last_delivery("streams")
    sessions = sessions.select(schemas.VIEWING_SESSIONS.names)
    if after is None:
        fresh = materialize(sessions)
    else:
        taken = store.read("last_landed")
        at_last = sessions.where(F.col("ingested_at") == F.lit(after)).exceptAll(taken)
        fresh = materialize(sessions.where(F.col("ingested_at") > F.lit(after)).unionByName(at_last))
    latest = fresh.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    if latest is None:
        return _current(store, "streams")
    last = from_micros(latest)
    last_landed = fresh.where(F.col("ingested_at") == F.lit(last))
    store.commit(
        {
            "streams": enrich_sessions(fresh, normalize_movies(catalog)),
            "last_landed": last_landed.unionByName(taken) if last == after else last_landed,
        },
        last_delivery={"streams": last},
        partial=["streams"],
    )
    return store.read("streams")


def _current(store: TableStore, name: str) -> DataFrame:
    if store.exists(name):
        return store.read(name)
    return empty_frame(store.spark, store.schemas[name])


def _pending(source: DataFrame, after) -> DataFrame:
    return source if after is None else source.where(F.col("delivered_at") > F.lit(after))


def load_vendor_feeds(
    store: TableStore,
    book_feed: DataFrame,
    review_feed: DataFrame,
    author_feed: DataFrame,
) -> DataFrame:
    """Apply every delivery not yet loaded, in order: books, then reviews,
    then authors, each upserted on its natural key.

    A failed merge leaves its table unchanged and skips the delivery's later
    tables; the next delivery proceeds.  The three tables and the load log
    are committed together, recording the last delivery that each table
    holds, so a restart resumes after it and a feed may land later than the
    others.  Returns the whole load log.
    """
    after = {name: store.last_delivery(name) for name in VENDOR_ORDER}
    sources = {
        "books": _pending(conformed_books(book_feed), after["books"]),
        "reviews": _pending(conformed_reviews(review_feed), after["reviews"]),
        "authors": _pending(conformed_authors(author_feed), after["authors"]),
    }
    previous = _current(store, "load_log")
    # One row for each table and delivery: what earlier runs decided.
    logged = {
        (r["table_name"], from_micros(r["micros"])): r["status"]
        for r in previous.select("table_name", F.unix_micros("delivered_at").alias("micros"), "status").collect()
    } if any(after.values()) else {}
    results: dict[str, DataFrame] = {}
    outcomes: dict[str, ReplayOutcome] = {}
    partial = []
    not_applied: set = set()
    for name in VENDOR_ORDER:
        if name != VENDOR_ORDER[0]:
            earlier = VENDOR_ORDER[VENDOR_ORDER.index(name) - 1]
            not_applied |= {d for (table, d), status in logged.items() if table == earlier and status != "loaded"}
        result, outcome, others = merge_pending(store, name, sources[name], schemas.MERGE_KEYS[name], skipped=not_applied)
        partial += [name] * others
        results[name] = result
        outcomes[name] = outcome
        not_applied = not_applied | outcome.failed | {d for d in outcome.deliveries if outcome.status[d] == "skipped"}
    deliveries = sorted(set().union(*[o.deliveries for o in outcomes.values()]))
    if not deliveries:
        return _current(store, "load_log")
    log_rows = [
        row for row in _load_log_rows(outcomes, deliveries) if row[1] in outcomes[row[0]].status or row[:2] not in logged
    ]
    news = rows_frame(store.spark, log_rows, LOAD_LOG)
    if logged:
        previous = previous.join(news, ["table_name", "delivered_at"], "left_anti").select(*previous.columns)
    else:
        previous = previous.limit(0)
    log = previous.unionByName(news)
    store.commit(
        {**results, "load_log": log},
        last_delivery={name: max(o.deliveries, default=after[name]) for name, o in outcomes.items()},
        partial=partial,
    )
    return store.read("load_log")


def _load_log_rows(outcomes: dict[str, ReplayOutcome], deliveries: list) -> list[tuple]:
    """One log row per table and delivery of any feed.  A delivery without
    rows in a feed is an empty merge for that table (loaded, nothing
    offered), or skipped when an earlier table of that delivery failed."""
    rows = []
    blocked: set = set()
    for name in VENDOR_ORDER:
        outcome = outcomes[name]
        table_rows = outcome.rows_before
        for delivery in deliveries:
            if delivery in outcome.status:
                status = outcome.status[delivery]
                offered = outcome.source_rows[delivery]
                table_rows = outcome.rows_after[delivery]
            else:
                status = "skipped" if delivery in blocked else "loaded"
                offered = 0
            rows.append((name, delivery, status, offered, table_rows))
            if status != "loaded":
                blocked.add(delivery)
    return rows


def replay_deliveries(store: TableStore, name: str, source: DataFrame, keys=None) -> DataFrame:
    """Upsert every pending delivery of ``source`` into table ``name`` in
    delivery order and commit; a restart resumes after the last applied
    delivery.  Returns the stored table."""
    after = store.last_delivery(name)
    result, outcome, others = merge_pending(store, name, _pending(source, after), keys or schemas.MERGE_KEYS[name])
    if outcome.deliveries:
        store.commit({name: result}, last_delivery={name: outcome.deliveries[-1]}, partial=[name] * others)
    return store.read(name) if store.exists(name) else _current(store, name)


def split_sessions(store: TableStore, sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate landed sessions: accepted rows go to ``accepted_sessions``,
    rejected rows with their reason to ``quarantined_sessions``, in one
    commit.  Returns every row with its reason (NULL when accepted)."""
    tagged = quarantine_sessions(sessions, catalog).persist()
    store.commit(
        {
            "accepted_sessions": tagged.where(F.col("reason").isNull()).drop("reason"),
            "quarantined_sessions": tagged.where(F.col("reason").isNotNull()),
        }
    )
    tagged.unpersist()
    accepted = store.read("accepted_sessions").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(store.read("quarantined_sessions"))


def build_media_tables(
    spark: SparkSession, source_dir: str, root: str | None = None, refresh: bool = True, streams: bool = True
) -> TableStore:
    """Create the stored tables, run the full refresh (unless ``refresh`` is
    false) and the vendor load.  With ``streams`` false the refresh stores
    only the movies table, for callers that never read streams."""
    store = media_store(spark, root or new_run_dir(spark, "media"))
    create_media_tables(store)
    if refresh and streams:
        refresh_movies_and_streams(
            store,
            read_landed(spark, source_dir, "movie_catalog"),
            read_landed(spark, source_dir, "viewing_sessions"),
        )
    elif refresh:
        store.overwrite("movies", normalize_movies(read_landed(spark, source_dir, "movie_catalog")))
    load_vendor_feeds(
        store,
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
        read_landed(spark, source_dir, "author_feed"),
    )
    return store


# Jobs over the landed tables under ``source_dir``; each writes to a fresh
# folder under the session's shared checkpoint folder.


def refresh_movies_and_streams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "refresh"))
    create_media_tables(store)
    return refresh_movies_and_streams(
        store, read_landed(spark, source_dir, "movie_catalog"), read_landed(spark, source_dir, "viewing_sessions")
    )


def incremental_streams_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_streams_incrementally(
        incremental_streams_store(spark, new_run_dir(spark, "incremental-streams")),
        read_landed(spark, source_dir, "movie_catalog"),
        read_landed(spark, source_dir, "viewing_sessions"),
    )


def load_vendor_feeds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "vendor-load"))
    create_media_tables(store)
    return load_vendor_feeds(
        store,
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
        read_landed(spark, source_dir, "author_feed"),
    )


def replay_book_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "replay-books"))
    return replay_deliveries(store, "books", conformed_books(read_landed(spark, source_dir, "book_feed")))


def replay_review_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "replay-reviews"))
    return replay_deliveries(store, "reviews", conformed_reviews(read_landed(spark, source_dir, "review_feed")))


def replay_author_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "replay-authors"))
    return replay_deliveries(store, "authors", conformed_authors(read_landed(spark, source_dir, "author_feed")))


def replay_reviews_by_book_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "replay-reviews-book-key"))
    return replay_deliveries(
        store,
        "reviews",
        conformed_reviews(read_landed(spark, source_dir, "review_feed")),
        keys=["movie_title", "book_name", "created_at"],
    )


def quarantine_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = media_store(spark, new_run_dir(spark, "quarantine"))
    return split_sessions(
        store, read_landed(spark, source_dir, "viewing_sessions"), read_landed(spark, source_dir, "movie_catalog")
    )


def refresh_from_csv(store: TableStore, catalog_csv: str, sessions_csv: str) -> DataFrame:
    """Full refresh from CSV exports with a header line (files, folders or
    globs), read with the declared schemas: quoted commas, non-ASCII titles,
    empty fields as NULL and timestamps with offsets are read as such."""
    spark = store.spark
    return refresh_movies_and_streams(
        store,
        read_csv(spark, catalog_csv, schemas.MOVIE_CATALOG),
        read_csv(spark, sessions_csv, schemas.VIEWING_SESSIONS),
    )


def load_vendor_feeds_from_json(
    store: TableStore, books_json: str, reviews_json: str, authors_json: str, multi_line: bool = False
) -> DataFrame:
    """Vendor load from JSON documents read with the declared feed schemas:
    one record per line (``multi_line=False``, split across tasks) or one
    array of records per file."""
    spark = store.spark
    return load_vendor_feeds(
        store,
        read_json(spark, books_json, schemas.BOOK_FEED, multi_line),
        read_json(spark, reviews_json, schemas.REVIEW_FEED, multi_line),
        read_json(spark, authors_json, schemas.AUTHOR_FEED, multi_line),
    )
