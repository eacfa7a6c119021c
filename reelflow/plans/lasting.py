"""The five media tables at a lasting location: create, load and audit them,
each on its own and in any process, and read them by name in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import TableStore
from reelflow.plans.audit import audit_media_tables, orphan_key_samples
from reelflow.plans.loads import create_media_tables, load_vendor_feeds, media_store, refresh_movies_and_streams
from reelflow.sources import read_exported, schemas
from reelflow.workspace import new_run_dir


def name_tables(store: TableStore) -> None:
    """Make the latest version of every table readable by name in SQL, for
    this session.  Call it again after another process has loaded."""
    for name in schemas.STORED:
        store.read(name).createOrReplaceTempView(name)


def create(spark: SparkSession, root: str) -> None:
    """Create the tables under ``root``, or empty those that are there."""
    store = media_store(spark, root)
    create_media_tables(store)
    name_tables(store)


def load(spark: SparkSession, root: str, source_dir: str) -> DataFrame:
    """Refresh movies and streams, and apply the vendor deliveries that the
    tables don't hold yet.  The landed tables may be Parquet, CSV or JSON.
    Returns the vendor load's log."""
    store = media_store(spark, root)
    landed = {name: read_exported(spark, source_dir, name) for name in schemas.LANDED}
    refresh_movies_and_streams(store, landed["movie_catalog"], landed["viewing_sessions"])
    log = load_vendor_feeds(store, landed["book_feed"], landed["review_feed"], landed["author_feed"])
    name_tables(store)
    return log


def audit(spark: SparkSession, root: str) -> DataFrame:
    """Run all checks and keep their report beside the tables.  Failed
    checks are rows of the report, never errors."""
    store = media_store(spark, root)
    name_tables(store)
    tables = [store.read(name) for name in ("movies", "books", "reviews", "authors")]
    store.overwrite("audit_report", audit_media_tables(*tables))
    return store.read("audit_report")


def samples(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 keys that fail each referential check."""
    store = media_store(spark, root)
    return orphan_key_samples(*[store.read(name) for name in ("movies", "books", "reviews", "authors")])


def describe(spark: SparkSession, root: str) -> DataFrame:
    """One row per table and column: position, type, the table's description
    and row count, and the column's NULLs."""
    store = media_store(spark, root)

    def columns_of(name: str) -> DataFrame:
        fields = schemas.STORED[name].fields
        counts = store.read(name).agg(
            F.count("*").alias("rows"), *[F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}") for i, field in enumerate(fields)]
        )
        return counts.select(F.inline(F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(i + 1).alias("column_position"), F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"), F.lit(store.description(name)).alias("description"),
                F.col("rows").alias("row_count"), F.col(f"nulls_{i}").alias("null_count"),
            )
            for i, field in enumerate(fields)
        ])))

    return reduce(DataFrame.unionByName, [columns_of(name) for name in schemas.STORED])


def rebuild_media_tables(spark: SparkSession, root: str, source_dir: str) -> DataFrame:
    """Create, load and audit the tables under ``root``; returns their
    description."""
    create(spark, root)
    load(spark, root, source_dir)
    audit(spark, root)
    return describe(spark, root)


def rebuild_media_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild_media_tables(spark, new_run_dir(spark, "media-tables"), source_dir)
