"""Quality checks as report rows: counts, NULL handling and samples."""

from collections import Counter

from reelflow.plans import audit
from reelflow.sources import schemas
from reelflow.operators.tables import empty_frame


def _rows(df):
    return {(r["table_name"], r["check_name"], r["column_name"]): (r["violations"], r["passed"]) for r in df.collect()}


def test_empty_tables_pass_with_zero(spark):
    report = audit.audit_media_tables(*(empty_frame(spark, schemas.STORED[n]) for n in ["movies", "books", "reviews", "authors"]))
    rows = _rows(report)
    assert len(rows) == 16
    assert all(v == (0, True) for v in rows.values())


def test_null_foreign_key_is_counted_twice_and_empty_parent_orphans_all(spark):
    books = spark.createDataFrame(
        [("ann", "b1", 10, "p"), (None, "b2", None, "p"), ("zed", "b3", 5, None), ("ann", "b4", 1, "p")], schemas.BOOKS
    )
    authors = spark.createDataFrame([("ann", None, None, "")], schemas.AUTHORS)
    rows = _rows(audit.audit_books(books, authors))
    assert rows[("books", "not_null", "author")] == (1, False)
    assert rows[("books", "not_null", "pages")] == (1, False)
    assert rows[("books", "not_null", "publisher")] == (1, False)
    assert rows[("books", "not_null", "name")] == (0, True)
    assert rows[("books", "foreign_key", "author")] == (2, False)
    orphans = Counter(map(tuple, audit.orphan_book_authors(books, authors).collect()))
    assert orphans == Counter([(None, 1), ("zed", 1)])
    no_parents = _rows(audit.audit_books(books, empty_frame(spark, schemas.AUTHORS)))
    assert no_parents[("books", "foreign_key", "author")] == (4, False)


def test_samples_are_first_twenty_by_code_point_with_null_first(spark):
    # Made-up review rows naming 30 unknown books plus a NULL book.
    reviews = spark.createDataFrame(
        [("t", "m", name, None, None, "x", 1) for name in [f"book {i:02d}" for i in range(30)] + [None, "Zeta", "alpha"]],
        schemas.REVIEWS,
    )
    books = spark.createDataFrame([("a", "book 03", 1, "p")], schemas.BOOKS)
    movies = spark.createDataFrame([("m", 90, "English", 1)], schemas.MOVIES)
    authors = empty_frame(spark, schemas.AUTHORS)
    samples = audit.orphan_key_samples(movies, books, reviews, authors).collect()
    book_samples = sorted((r["sample_position"], r["key_value"]) for r in samples if r["column_name"] == "book_name")
    assert len(book_samples) == 20
    assert book_samples[0] == (1, None)
    assert book_samples[1] == (2, "Zeta")
    assert book_samples[2] == (3, "alpha")
    assert "book 03" not in [v for _, v in book_samples]
    assert not [r for r in samples if r["column_name"] == "movie_title"]


def test_expansion_candidates_rank_by_rows_then_title_with_null_last(spark):
    reviews = spark.createDataFrame(
        [("x", t, "b", None, None, "l", 1) for t in ["b", "b", "a", "a", None, None, "c", "known"]]
        + [("y", "a", "b", None, None, "l", 1)],
        schemas.REVIEWS,
    )
    movies = spark.createDataFrame([("known", 90, "English", 1)], schemas.MOVIES)
    ranked = [tuple(r) for r in audit.catalog_expansion_candidates(reviews, movies).orderBy("candidate_rank").collect()]
    assert ranked == [("a", 3, 2, 1), ("b", 2, 1, 2), (None, 2, 1, 3), ("c", 1, 1, 4)]


def test_not_empty_check(spark):
    report = audit.check_tables_not_empty(
        {"movies": empty_frame(spark, schemas.MOVIES), "books": spark.createDataFrame([("a", "b", 1, "p")], schemas.BOOKS)}
    )
    assert {tuple(r) for r in report.collect()} == {("movies", 0, False), ("books", 1, True)}


def test_audit_job_matches_checks_over_stored_tables(spark, small_dir):
    from reelflow.plans.loads import build_media_tables

    store = build_media_tables(spark, small_dir)
    report = _rows(audit.audit_media_tables(store.read("movies"), store.read("books"), store.read("reviews"), store.read("authors")))
    assert len(report) == 16
    books = store.read("books").collect()
    author_names = {r["name"] for r in store.read("authors").collect()}
    expected_orphans = sum(1 for r in books if r["author"] is None or r["author"] not in author_names)
    assert report[("books", "foreign_key", "author")][0] == expected_orphans
    assert report[("authors", "not_null", "nationalities")] == (0, True)
    reviews = store.read("reviews").collect()
    assert report[("reviews", "not_null", "rate")][0] == sum(1 for r in reviews if r["rate"] is None)
