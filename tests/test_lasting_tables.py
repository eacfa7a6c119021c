"""Tables at a lasting location: repeated runs, names in SQL, failing rows,
and sessions appended from a table that grows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.plans import audit, catalog, lasting, loads
from reelflow.sources import read_landed, schemas
from reelflow.workspace import new_run_dir
from tests.comparison import multiset


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def test_rebuild_twice_and_read_by_name(spark, source):
    root = new_run_dir(spark, "test-lasting")
    first = lasting.rebuild_media_tables(spark, root, source).collect()
    rows = {row.table_name: row.row_count for row in first}
    assert all(spark.sql(f"SELECT * FROM {name}").count() == rows[name] > 0 for name in schemas.STORED)
    lasting.create(spark, root)
    assert {row.row_count for row in lasting.describe(spark, root).collect()} == {0}
    lasting.load(spark, root, source)
    assert lasting.audit(spark, root).count() == 16
    assert Counter(lasting.describe(spark, root).collect()) == Counter(first)


def test_failing_rows_explain_the_audit(spark, source):
    store = loads.build_media_tables(spark, source, streams=False)
    tables = [store.read(name) for name in ("movies", "books", "reviews", "authors")]
    named = audit.audit_failing_rows(*tables).select("table_name", F.explode("failed_checks").alias("check")).collect()
    found = Counter((row.table_name, row.check) for row in named)
    report = audit.audit_media_tables(*tables).collect()
    assert found == Counter({(r.table_name, f"{r.check_name}:{r.column_name}"): r.violations for r in report if r.violations})


def test_growing_session_table_is_appended_once(spark, source):
    movies = read_landed(spark, source, "movie_catalog")
    sessions = read_landed(spark, source, "viewing_sessions").orderBy("ingested_at").toPandas()
    # The second cut falls between sessions that land at one instant.
    middle = len(sessions) // 2
    sessions.loc[middle - 2 : middle + 2, "ingested_at"] = sessions["ingested_at"][middle]
    root, landing = new_run_dir(spark, "test-growing"), new_run_dir(spark, "test-growing-landing")
    for run, rows in enumerate([0, middle // 2, middle, middle + 1, len(sessions), len(sessions)]):
        path = f"{landing}/{run}"
        spark.createDataFrame(sessions.head(rows), schemas.VIEWING_SESSIONS).coalesce(1).write.parquet(path)
        landed = spark.read.schema(schemas.VIEWING_SESSIONS).parquet(path)
        store = loads.incremental_streams_store(spark, root)
        streams = loads.refresh_streams_incrementally(store, movies, landed)
        expected = catalog.enrich_sessions(landed, catalog.normalize_movies(movies))
        assert multiset(map(tuple, streams.collect())) == multiset(map(tuple, expected.collect()))


def test_tables_load_from_csv_and_json_as_from_parquet(spark, data_root):
    source = os.path.join(data_root, "odd")
    texts, roots = new_run_dir(spark, "test-texts"), [new_run_dir(spark, "test-text-load") for _ in range(2)]
    for name in ("movie_catalog", "viewing_sessions"):
        blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        read_landed(spark, source, name).write.options(header=True, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **blanks).csv(f"{texts}/{name}.csv")
    for name in ("book_feed", "review_feed", "author_feed"):
        read_landed(spark, source, name).write.option("ignoreNullFields", False).json(f"{texts}/{name}.jsonl")
    logs = [lasting.load(spark, root, folder) for root, folder in zip(roots, (source, texts))]
    assert multiset(logs[0].collect()) == multiset(logs[1].collect())
    stores = [loads.media_store(spark, root) for root in roots]
    for name in schemas.STORED:
        assert multiset(stores[0].read(name).collect()) == multiset(stores[1].read(name).collect())
    assert multiset(lasting.samples(spark, roots[0]).collect()) == multiset(audit.orphan_key_samples_job(spark, source).collect())
    with pytest.raises(FileNotFoundError):
        lasting.load(spark, roots[0], f"{texts}/nowhere")
