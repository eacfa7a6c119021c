"""Streaming jobs over the review feed.

Landing: every review record is flattened as it arrives and appended to a
landing table.  Upsert: expanded reviews are merged into the stored
reviews table once per micro-batch, with the same MERGE rules as the batch
load, and each micro-batch is applied at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.operators import TableStore
from reelflow.operators.tables import empty_frame, rows_frame
from reelflow.plans.loads import LOAD_LOG, media_store, merge_pending
from reelflow.plans.vendor import conform_reviews, flatten_feed, normalize_reviews
from reelflow.sources import schemas, stream_landed
from reelflow.streaming.sessions import read_sink, start_parquet_sink
from reelflow.workspace import new_run_dir

FLAT_REVIEWS = schemas.FLAT_REVIEWS


def land_flat_reviews(
    spark: SparkSession, source_dir: str, landing: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the landing stream: flatten each review record, append it."""
    feed = stream_landed(spark, source_dir, "review_feed", max_files_per_trigger)
    return start_parquet_sink(flatten_feed(feed), landing, checkpoint, available_now)


def merge_review_batch(store: TableStore, batch: DataFrame, batch_id: int, query_id: str) -> None:
    """Merge one micro-batch of conformed reviews into the reviews table.

    Deliveries inside the batch are applied in order with the vendor key.
    The commit keeps the query's last batch id, so a micro-batch that is replayed after
    a failure is recognised and not applied twice.
    """
    store.refresh()
    if store.applied(query_id, batch_id):
        return
    result, outcome, others = merge_pending(store, "reviews", batch, schemas.MERGE_KEYS["reviews"])
    log_rows = outcome.rows("reviews")
    previous = store.read("load_log") if store.exists("load_log") else empty_frame(store.spark, LOAD_LOG)
    log = previous.unionByName(rows_frame(store.spark, log_rows, LOAD_LOG))
    last = max([*outcome.deliveries, *filter(None, [store.last_delivery("reviews")])], default=None)
    store.commit(
        {"reviews": result, "load_log": log},
        last_delivery={"reviews": last},
        partial=["reviews"] * others,
        run=(query_id, batch_id),
    )


def start_review_upsert(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the upsert stream: review records are flattened, expanded to
    movie x book rows, conformed, and merged into ``store`` per micro-batch."""
    feed = stream_landed(spark, source_dir, "review_feed", max_files_per_trigger)
    reviews = conform_reviews(normalize_reviews(flatten_feed(feed)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The id that the query keeps in its checkpoint, whatever the folder's name.
        query_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        merge_review_batch(store, batch, batch_id, query_id)

    writer = reviews.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_flatten_review_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-land-reviews")
    land_flat_reviews(spark, source_dir, f"{run}/landing", f"{run}/checkpoint").awaitTermination()
    return read_sink(spark, f"{run}/landing", FLAT_REVIEWS)


def stream_review_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-review-upsert")
    store = media_store(spark, f"{run}/tables")
    start_review_upsert(spark, source_dir, store, f"{run}/checkpoint").awaitTermination()
    return store.read("reviews") if store.exists("reviews") else empty_frame(spark, schemas.REVIEWS)
