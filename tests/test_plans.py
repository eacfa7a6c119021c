"""Physical-plan properties the jobs are built to keep."""

import re

from reelflow.operators import not_null_checks
from reelflow.plans import catalog, vendor
from reelflow.sources import read_landed


def plan_of(df):
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_enrichment_is_one_join_without_python(spark, medium_dir):
    spark.catalog.clearCache()
    plan = plan_of(catalog.enrich_sessions_job(spark, medium_dir))
    assert len(re.findall(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", plan)) == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    # Only the columns used are read from the session table.
    assert "ReadSchema: struct<movie_title:string,user_email:string,size_mb:double,start_at:timestamp,end_at:timestamp>" in plan
    assert "IsNotNull(movie_title)" in plan


def test_review_expansion_has_no_shuffle(spark, medium_dir):
    plan = plan_of(vendor.normalize_reviews_job(spark, medium_dir))
    assert "Exchange" not in plan
    # Only the title fields of the movie elements are read.
    assert "movies:array<struct<title:string>>" in plan


def test_not_null_checks_of_a_table_share_one_scan(spark, medium_dir):
    books = vendor.conformed_books(read_landed(spark, medium_dir, "book_feed"))
    plan = plan_of(not_null_checks(books, "books", ["name", "author", "pages", "publisher"]))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("HashAggregate(keys=[]") >= 1


def test_replay_brings_only_outcomes_to_the_driver(spark, medium_dir, monkeypatch):
    from reelflow.operators import replay_upserts
    from reelflow.operators.tables import empty_frame
    from reelflow.sources import schemas

    source = vendor.conformed_reviews(read_landed(spark, medium_dir, "review_feed"))
    frame_class = type(source)
    collected = []
    original = frame_class.collect

    def counting(self):
        rows = original(self)
        collected.append(len(rows))
        return rows

    deliveries = source.select("delivered_at").distinct().count()
    monkeypatch.setattr(frame_class, "collect", counting)
    table, outcome = replay_upserts(empty_frame(spark, schemas.REVIEWS), source, ["movie_title", "created_at"])
    monkeypatch.setattr(frame_class, "collect", original)
    # Two small actions: offered rows and conflict edges, then table growth.
    assert len(collected) == 2
    assert max(collected) <= deliveries * (deliveries + 2)
    assert len(outcome.deliveries) == deliveries


def test_store_writes_each_table_once_per_load(spark, small_dir, monkeypatch):
    from reelflow.operators.tables import TableStore
    from reelflow.plans import loads
    from reelflow.workspace import new_run_dir

    staged = []
    original = TableStore.prepare

    def counting(self, name, df):
        staged.append(name)
        return original(self, name, df)

    monkeypatch.setattr(TableStore, "prepare", counting)
    store = loads.media_store(spark, new_run_dir(spark, "test-plan-writes"))
    loads.create_media_tables(store)
    staged.clear()
    loads.load_vendor_feeds(
        store,
        read_landed(spark, small_dir, "book_feed"),
        read_landed(spark, small_dir, "review_feed"),
        read_landed(spark, small_dir, "author_feed"),
    )
    assert sorted(staged) == ["authors", "books", "load_log", "reviews"]
