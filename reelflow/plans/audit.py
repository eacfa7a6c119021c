"""Quality audit of the stored media tables.

Thirteen not-null checks and three referential checks, reported as rows
and never failing a run, plus the offending values behind each referential
check: orphan books per missing author, orphan reviews per missing book,
and reviewed movies missing from the catalog as licensing candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import (
    failing_rows,
    foreign_key_check,
    not_empty_check,
    not_null_checks,
    orphan_sample,
    orphan_values,
    union_reports,
)
from reelflow.operators.ranking import global_rank
from reelflow.plans.loads import build_media_tables

BOOK_COLUMNS = ["name", "author", "pages", "publisher"]
AUTHOR_COLUMNS = ["name", "birth_date", "nationalities"]
REVIEW_COLUMNS = ["movie_title", "book_name", "created_at", "updated_at", "label", "rate"]
STORED_TABLES = ["movies", "streams", "books", "reviews", "authors"]


def audit_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Not-null on name, author, pages, publisher; books.author must name an author."""
    return union_reports(
        [
            not_null_checks(books, "books", BOOK_COLUMNS),
            foreign_key_check(books, "books", "author", authors, "name"),
        ]
    )


def audit_authors(authors: DataFrame) -> DataFrame:
    """Not-null on name, birth_date and nationalities."""
    return not_null_checks(authors, "authors", AUTHOR_COLUMNS)


def audit_reviews(reviews: DataFrame, books: DataFrame, movies: DataFrame) -> DataFrame:
    """Six not-null checks; book_name must name a book, movie_title a movie."""
    return union_reports(
        [
            not_null_checks(reviews, "reviews", REVIEW_COLUMNS),
            foreign_key_check(reviews, "reviews", "book_name", books, "name"),
            foreign_key_check(reviews, "reviews", "movie_title", movies, "title"),
        ]
    )


def audit_media_tables(movies: DataFrame, books: DataFrame, reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """All sixteen checks, one report row each."""
    return union_reports(
        [audit_books(books, authors), audit_authors(authors), audit_reviews(reviews, books, movies)]
    )


def audit_failing_rows(movies: DataFrame, books: DataFrame, reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """The stored rows that break a check, repeats kept, with the checks that
    each breaks (``not_null:pages``, ``foreign_key:author``).  Columns that a
    row's table doesn't have are NULL."""
    reports = [
        failing_rows(books, "books", BOOK_COLUMNS, {"author": (authors, "name")}),
        failing_rows(authors, "authors", AUTHOR_COLUMNS, {}),
        failing_rows(reviews, "reviews", REVIEW_COLUMNS, {"book_name": (books, "name"), "movie_title": (movies, "title")}),
    ]
    columns = [
        "table_name", "failed_checks", "name", "author", "pages", "publisher", "birth_date", "died_at", "nationalities",
        "text", "movie_title", "book_name", "created_at", "updated_at", "label", "rate",
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports).select(columns)


def check_tables_not_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row_count and passed = row_count > 0."""
    return union_reports([not_empty_check(df, name) for name, df in tables.items()])


def orphan_book_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Per author value with no author record (NULL included): book rows."""
    return orphan_values(books, "author", authors, "name").select(
        F.col("value").alias("author"), F.col("rows").alias("book_rows")
    )


def orphan_review_books(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per book name with no book record (NULL included): review rows."""
    return orphan_values(reviews, "book_name", books, "name").select(
        F.col("value").alias("book_name"), F.col("rows").alias("review_rows")
    )


def catalog_expansion_candidates(reviews: DataFrame, movies: DataFrame) -> DataFrame:
    """Reviewed movies missing from the catalog, ranked by review rows (then
    title, NULL last), with the number of distinct review texts.

    Reviews are aggregated per title before the anti-join, and the rank is
    computed with range partitioning rather than one global window.
    """
    per_title = reviews.groupBy("movie_title").agg(
        F.count(F.lit(1)).alias("review_rows"), F.countDistinct("text").alias("distinct_texts")
    )
    titles = movies.select(F.col("title").alias("_title")).where(F.col("_title").isNotNull()).distinct()
    orphans = per_title.join(titles, per_title["movie_title"] == titles["_title"], "left_anti")
    ranked = global_rank(
        orphans, [F.col("review_rows").desc(), F.col("movie_title").asc_nulls_last()], "candidate_rank"
    )
    return ranked.select("movie_title", "review_rows", "distinct_texts", "candidate_rank")


def orphan_key_samples(
    movies: DataFrame, books: DataFrame, reviews: DataFrame, authors: DataFrame, size: int = 20
) -> DataFrame:
    """The first ``size`` distinct offending values of each referential check."""
    return union_reports(
        [
            orphan_sample(books, "books", "author", authors, "name", size),
            orphan_sample(reviews, "reviews", "book_name", books, "name", size),
            orphan_sample(reviews, "reviews", "movie_title", movies, "title", size),
        ]
    )


# Jobs: build the stored tables from the landed tables under ``source_dir``
# (full refresh and vendor load, in a fresh folder), then audit them.


def audit_media_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, streams=False)
    return audit_media_tables(store.read("movies"), store.read("books"), store.read("reviews"), store.read("authors"))


def audit_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, refresh=False)
    return audit_books(store.read("books"), store.read("authors"))


def audit_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, refresh=False)
    return audit_authors(store.read("authors"))


def audit_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, streams=False)
    return audit_reviews(store.read("reviews"), store.read("books"), store.read("movies"))


def audit_failing_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, streams=False)
    return audit_failing_rows(store.read("movies"), store.read("books"), store.read("reviews"), store.read("authors"))


def check_tables_not_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir)
    return check_tables_not_empty({name: store.read(name) for name in STORED_TABLES})


def orphan_book_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, refresh=False)
    return orphan_book_authors(store.read("books"), store.read("authors"))


def orphan_review_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, refresh=False)
    return orphan_review_books(store.read("reviews"), store.read("books"))


def catalog_expansion_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, streams=False)
    return catalog_expansion_candidates(store.read("reviews"), store.read("movies"))


def orphan_key_samples_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_media_tables(spark, source_dir, streams=False)
    return orphan_key_samples(store.read("movies"), store.read("books"), store.read("reviews"), store.read("authors"))


# SQL statements of the same results, for DuckDB over the stored tables
# (movies, streams, books, reviews, authors) registered as views.


def _not_null_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS violations FROM {table}"
    )


def _foreign_key_sql(table: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'foreign_key' AS check_name, '{column}' AS column_name, count(*) AS violations "
        f"FROM {table} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})"
    )


AUDIT_MEDIA_TABLES_SQL = "SELECT *, violations = 0 AS passed FROM (" + " UNION ALL ".join(
    [_not_null_sql("books", c) for c in BOOK_COLUMNS]
    + [_foreign_key_sql("books", "author", "authors", "name")]
    + [_not_null_sql("authors", c) for c in AUTHOR_COLUMNS]
    + [_not_null_sql("reviews", c) for c in REVIEW_COLUMNS]
    + [
        _foreign_key_sql("reviews", "book_name", "books", "name"),
        _foreign_key_sql("reviews", "movie_title", "movies", "title"),
    ]
) + ")"

TABLES_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {name}" for name in STORED_TABLES
)

ORPHAN_BOOK_AUTHORS_SQL = """
SELECT author, count(*) AS book_rows FROM books b
WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.name = b.author) GROUP BY author
"""

ORPHAN_REVIEW_BOOKS_SQL = """
SELECT book_name, count(*) AS review_rows FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.name = r.book_name) GROUP BY book_name
"""

CATALOG_EXPANSION_CANDIDATES_SQL = """
WITH orphans AS (
    SELECT movie_title, count(*) AS review_rows, count(DISTINCT text) AS distinct_texts FROM reviews r
    WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.title = r.movie_title) GROUP BY movie_title
)
SELECT movie_title, review_rows, distinct_texts,
       CAST(row_number() OVER (ORDER BY review_rows DESC, movie_title ASC NULLS LAST) AS INTEGER) AS candidate_rank
FROM orphans
"""


def _sample_sql(table: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(sample_position AS INTEGER) AS sample_position,
       CAST(value AS VARCHAR) AS key_value
FROM (
    SELECT value, row_number() OVER (ORDER BY value ASC NULLS FIRST) AS sample_position
    FROM (SELECT DISTINCT {column} AS value FROM {table} c
          WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column}))
) WHERE sample_position <= 20"""


ORPHAN_KEY_SAMPLES_SQL = " UNION ALL ".join(
    [
        _sample_sql("books", "author", "authors", "name"),
        _sample_sql("reviews", "book_name", "books", "name"),
        _sample_sql("reviews", "movie_title", "movies", "title"),
    ]
)
