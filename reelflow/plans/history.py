"""What the vendor's deliveries did over time: why review merges failed,
which months they touched, and how books changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import utc_month_start
from reelflow.operators import replay_upserts
from reelflow.operators.merge import to_micros
from reelflow.operators.tables import empty_frame
from reelflow.plans.vendor import CONFORMED_BOOKS_SQL, conformed_books, conformed_reviews
from reelflow.sources import read_landed, schemas


def replay_outcomes_per_key(reviews: DataFrame) -> DataFrame:
    """One row per merge key and delivery carrying it, when all deliveries of
    ``reviews`` are replayed into an empty table: the rows offered, the rows
    stored just before, whether the key blocked the merge and whether the
    delivery applied.

    A key is stored with as many rows as its first applied delivery offered,
    since later merges only update them.  A key with a NULL part never
    matches stored rows.
    """
    keys = schemas.MERGE_KEYS["reviews"]
    _, outcome = replay_upserts(empty_frame(reviews.sparkSession, schemas.STORED["reviews"]), reviews, keys)
    applied = [to_micros(delivery) for delivery in outcome.applied]
    per_key = (
        reviews.groupBy(*keys, "delivered_at").agg(F.count("*").alias("source_rows"))
        .withColumn("applied", F.unix_micros("delivered_at").isin(applied))
    )
    before = Window.partitionBy(*keys).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    first_applied = F.first(F.when(F.col("applied"), F.col("source_rows")), ignorenulls=True).over(before)
    complete = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    stored = F.when(complete, F.coalesce(first_applied, F.lit(0))).otherwise(0).cast("bigint")
    return per_key.withColumn("stored_rows", stored).select(
        *keys, "delivered_at", "source_rows", "stored_rows",
        ((F.col("source_rows") >= 2) & (F.col("stored_rows") >= 1)).alias("blocking"), "applied",
    )


def review_load_partitions(outcomes: DataFrame) -> DataFrame:
    """Per delivery and UTC month of creation (NULL for rows without one):
    rows offered, rows the month held just before, and whether the delivery
    applied.  ``outcomes`` are those of ``replay_outcomes_per_key``."""
    added = F.when(F.col("applied") & (F.col("stored_rows") == 0), F.col("source_rows")).otherwise(0)
    per_month = outcomes.groupBy("delivered_at", utc_month_start(F.col("created_at")).alias("month_start"), "applied").agg(
        F.sum("source_rows").alias("source_rows"), F.sum(added).alias("added")
    )
    before = Window.partitionBy("month_start").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_month.select(
        "delivered_at", "month_start", "source_rows",
        F.coalesce(F.sum("added").over(before), F.lit(0)).alias("stored_rows"), "applied",
    )


def book_history(books: DataFrame) -> DataFrame:
    """Periods in which successive deliveries gave a book (name, author) the
    same pages and publisher.

    If a delivery holds a book several times, the greatest pages and then the
    greatest publisher count (NULL lowest).  Deliveries without the book
    neither end nor split a period; the last one has no ``valid_to``.
    """
    book = ["name", "author"]
    states = (
        books.where(F.col("name").isNotNull() & F.col("author").isNotNull())
        .groupBy(*book, "delivered_at").agg(F.max(F.struct("pages", "publisher")).alias("state"))
    )
    order = Window.partitionBy(*book).orderBy("delivered_at")
    changed = F.when(F.lag("state").over(order).eqNullSafe(F.col("state")), 0).otherwise(1)
    periods = (
        states.withColumn("changed", changed).withColumn("period", F.sum("changed").over(order))
        .groupBy(*book, "period")
        .agg(F.first("state").alias("state"), F.min("delivered_at").alias("valid_from"), F.count("*").alias("deliveries"))
    )
    return periods.select(
        *book, "state.pages", "state.publisher", "valid_from",
        F.lead("valid_from").over(Window.partitionBy(*book).orderBy("valid_from")).alias("valid_to"), "deliveries",
    )


def replay_outcomes_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_outcomes_per_key(conformed_reviews(read_landed(spark, source_dir, "review_feed")))


def review_load_partitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_load_partitions(replay_outcomes_per_key_job(spark, source_dir))


def book_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return book_history(conformed_books(read_landed(spark, source_dir, "book_feed")))


# For DuckDB over the landed tables.

BOOK_HISTORY_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, author, delivered_at
                                 ORDER BY pages DESC NULLS LAST, publisher DESC NULLS LAST) AS place
    FROM ({CONFORMED_BOOKS_SQL}) WHERE name IS NOT NULL AND author IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name, author ORDER BY delivered_at)
            - row_number() OVER (PARTITION BY name, author, pages, publisher ORDER BY delivered_at) AS run
    FROM ranked WHERE place = 1
),
periods AS (
    SELECT name, author, pages, publisher, min(delivered_at) AS valid_from, count(*) AS deliveries
    FROM numbered GROUP BY name, author, pages, publisher, run
)
SELECT name, author, pages, publisher, valid_from,
       lead(valid_from) OVER (PARTITION BY name, author ORDER BY valid_from) AS valid_to, deliveries
FROM periods
"""
