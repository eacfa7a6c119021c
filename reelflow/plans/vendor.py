"""Vendor feeds: authors, books and reviews delivered weekly as nested records.

Each feed is flattened (one column per struct leaf), normalised (keys
lower-cased, arrays expanded or collapsed) and conformed to its stored
table's types.  Feed checks report conformance rejects, re-sent records,
key conflicts that would fail a merge, and stale re-deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.functions import INSTANT_PATTERN, parse_instant, parse_whole_number
from reelflow.operators import explode_pairs, flatten_structs, join_array_field, lowercase_columns, null_profile
from reelflow.plans.sql_text import utc_wall_clock
from reelflow.sources import read_landed

REVIEW_KEY = ["movie_title", "book_name", "created_at"]


# Flatten.


def flatten_feed(feed: DataFrame) -> DataFrame:
    """One column per struct leaf, leaf names only; arrays stay whole."""
    return flatten_structs(feed)


# Normalise.


def normalize_books(flat_books: DataFrame) -> DataFrame:
    """Lower-case title, author and publisher; pages stays text."""
    return lowercase_columns(flat_books, ["name", "author", "publisher"]).select(
        "author", "name", "pages", "publisher", "delivered_at"
    )


def normalize_reviews(flat_reviews: DataFrame) -> DataFrame:
    """Expand each review into (movie, book) rows with lower-cased titles.

    Movie elements titled NULL or exactly ``'end'`` (case-sensitive) are
    dropped before the book explode; every book element is kept.  Only the
    title fields of the arrays are read.
    """
    pairs = explode_pairs(
        flat_reviews.withColumnsRenamed({"created": "created_at", "updated": "updated_at"}),
        first=F.col("movies").getField("title"),
        second=F.col("books").getField("metadata").getField("title"),
        first_name="movie_title",
        second_name="book_name",
        keep=["created_at", "updated_at", "rate", "label", "text", "delivered_at"],
        first_filter=lambda title: title != F.lit("end"),
    )
    return pairs.select(
        "created_at",
        F.lower("book_name").alias("book_name"),
        F.lower("movie_title").alias("movie_title"),
        "updated_at",
        "rate",
        "label",
        "text",
        "delivered_at",
    )


def normalize_authors(flat_authors: DataFrame) -> DataFrame:
    """Collapse nationalities to comma-joined slugs; lower-case the name."""
    return flat_authors.select(
        "birth_date",
        "died_at",
        F.lower("name").alias("name"),
        join_array_field(F.col("nationalities"), "slug").alias("nationalities"),
        "delivered_at",
    )


# Conform to stored types.


def conform_books(books: DataFrame) -> DataFrame:
    """Stored book columns, with pages parsed to BIGINT."""
    return books.select(
        "author", "name", parse_whole_number(F.col("pages"), "bigint").alias("pages"), "publisher", "delivered_at"
    )


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Stored review columns, with times parsed to instants and rate to INT."""
    return reviews.select(
        "text",
        "movie_title",
        "book_name",
        parse_instant(F.col("created_at")).alias("created_at"),
        parse_instant(F.col("updated_at")).alias("updated_at"),
        "label",
        parse_whole_number(F.col("rate"), "int").alias("rate"),
        "delivered_at",
    )


def conform_authors(authors: DataFrame) -> DataFrame:
    """Stored author columns, with birth and death dates parsed to instants."""
    return authors.select(
        "name",
        parse_instant(F.col("birth_date")).alias("birth_date"),
        parse_instant(F.col("died_at")).alias("died_at"),
        "nationalities",
        "delivered_at",
    )


def conformed_books(feed: DataFrame) -> DataFrame:
    return conform_books(normalize_books(flatten_feed(feed)))


def conformed_reviews(feed: DataFrame) -> DataFrame:
    return conform_reviews(normalize_reviews(flatten_feed(feed)))


def conformed_authors(feed: DataFrame) -> DataFrame:
    return conform_authors(normalize_authors(flatten_feed(feed)))


# Feed checks.


def _reject_counts(flat: DataFrame, table_name: str, fields: list[tuple[str, str, object]]) -> DataFrame:
    aggregates = []
    for i, (_, source, parser) in enumerate(fields):
        text = F.col(source)
        rejected = text.isNotNull() & parser(text).isNull()
        aggregates += [
            F.count(text).alias(f"v{i}"),
            F.count_if(rejected).alias(f"r{i}"),
            F.min(F.when(rejected, text)).alias(f"f{i}"),
        ]
    counts = flat.agg(*aggregates)
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table_name).alias("table_name"),
                        F.lit(column).alias("column_name"),
                        F.col(f"v{i}").alias("non_null_values"),
                        F.col(f"r{i}").alias("rejected"),
                        F.col(f"f{i}").alias("first_rejected"),
                    )
                    for i, (column, _, _) in enumerate(fields)
                ]
            )
        )
    )


def feed_conformance_rejects(book_feed: DataFrame, review_feed: DataFrame, author_feed: DataFrame) -> DataFrame:
    """Per vendor field: non-NULL texts, how many conformance turns into NULL,
    and the smallest such text.  Counted per flattened record, one aggregate
    per feed."""
    books = _reject_counts(
        flatten_feed(book_feed), "books", [("pages", "pages", lambda c: parse_whole_number(c, "bigint"))]
    )
    reviews = _reject_counts(
        flatten_feed(review_feed),
        "reviews",
        [
            ("created_at", "created", parse_instant),
            ("updated_at", "updated", parse_instant),
            ("rate", "rate", lambda c: parse_whole_number(c, "int")),
        ],
    )
    authors = _reject_counts(
        flatten_feed(author_feed),
        "authors",
        [("birth_date", "birth_date", parse_instant), ("died_at", "died_at", parse_instant)],
    )
    return books.unionByName(reviews).unionByName(authors)


def exact_repeats_per_delivery(rows: DataFrame) -> DataFrame:
    """Per delivery: records minus distinct records, computed exactly while
    shuffling whole rows only where they may repeat.

    Identical rows have identical hashes, so a row whose 64-bit hash occurs
    once in its delivery is certainly distinct.  Only (delivery, hash) pairs
    are shuffled for everything; full rows are compared only for hashes that
    occur twice or more, a small set that Spark may broadcast.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    repeated = (
        hashed.groupBy("delivered_at", "_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("delivered_at", "_hash")
    )
    suspects = hashed.join(repeated, ["delivered_at", "_hash"], "left_semi").drop("_hash")
    copies = suspects.groupBy("delivered_at").agg(F.count(F.lit(1)).alias("_rows"))
    distinct = suspects.distinct().groupBy("delivered_at").agg(F.count(F.lit(1)).alias("_distinct"))
    return copies.join(distinct, "delivered_at").select(
        "delivered_at", (F.col("_rows") - F.col("_distinct")).alias("exact_repeats")
    )


def _delivery_counts(feed_name: str, rows: DataFrame, key_columns: list) -> DataFrame:
    keyed = rows.select(*[c.alias(f"k{i}") for i, c in enumerate(key_columns)], "delivered_at")
    key_names = [f"k{i}" for i in range(len(key_columns))]
    complete = keyed.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_names]))
    per_key = complete.groupBy(*key_names, "delivered_at").agg(F.count(F.lit(1)).alias("n"))
    first_seen = per_key.groupBy(*key_names).agg(F.min("delivered_at").alias("first_delivery"))
    resent = (
        per_key.join(first_seen, key_names)
        .where(F.col("delivered_at") > F.col("first_delivery"))
        .groupBy("delivered_at")
        .agg(F.sum("n").alias("resent"))
    )
    records = rows.groupBy("delivered_at").agg(F.count(F.lit(1)).alias("records"))
    return (
        records.join(resent, "delivered_at", "left")
        .join(exact_repeats_per_delivery(rows), "delivered_at", "left")
        .select(
            F.lit(feed_name).alias("feed"),
            "delivered_at",
            "records",
            F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
            F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        )
    )


def delivery_profile(author_feed: DataFrame, book_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Per feed and delivery: records, records whose key was already sent in
    an earlier delivery, and exact repeats within the delivery.

    Keys are counted per (key, delivery) first, so the first-delivery lookup
    joins one row per key and delivery, never raw rows.
    """
    authors = _delivery_counts("authors", author_feed, [F.lower("name")])
    books = _delivery_counts("books", book_feed, [F.lower("name"), F.lower("author")])
    reviews = _delivery_counts("reviews", review_feed, [parse_instant(F.col("created")), F.col("movies")])
    return authors.unionByName(books).unionByName(reviews)


def review_key_conflicts(reviews: DataFrame) -> DataFrame:
    """Review keys (movie_title, created_at) repeated within one delivery,
    with the distinct books among them and how many earlier deliveries also
    carry the key -- the rows that make a review merge fail."""
    per_delivery = (
        reviews.where(F.col("movie_title").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("movie_title", "created_at", "delivered_at")
        .agg(F.count(F.lit(1)).alias("source_rows"), F.countDistinct("book_name").alias("books"))
    )
    order = Window.partitionBy("movie_title", "created_at").orderBy("delivered_at")
    return (
        per_delivery.withColumn("earlier_deliveries", (F.row_number().over(order) - 1).cast("bigint"))
        .where(F.col("source_rows") >= 2)
        .select("delivered_at", "movie_title", "created_at", "source_rows", "books", "earlier_deliveries")
    )


def stale_review_updates(reviews: DataFrame) -> DataFrame:
    """Re-deliveries whose latest update time is older than one delivered
    earlier for the same review row; the merge would still apply them.

    Aggregated per key and delivery first; the window then runs over at
    most one row per delivery of each key.
    """
    per_delivery = (
        reviews.where(
            F.col("movie_title").isNotNull() & F.col("created_at").isNotNull() & F.col("updated_at").isNotNull()
        )
        .groupBy(*REVIEW_KEY, "delivered_at")
        .agg(F.max("updated_at").alias("updated_at"))
    )
    before = (
        Window.partitionBy(*REVIEW_KEY)
        .orderBy("delivered_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_delivery.withColumn("previous_updated_at", F.max("updated_at").over(before))
        .where(F.col("updated_at") < F.col("previous_updated_at"))
        .select(*REVIEW_KEY, "delivered_at", "updated_at", "previous_updated_at")
    )


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """Current reviews: per (movie_title, book_name, created_at) the row of
    the latest delivery, then greatest updated_at, rate, label, text (NULL
    lowest), with the number of deliveries carrying the key.

    ``max`` over a struct picks the row; a first aggregation per key and
    delivery combines re-sent copies on the map side, and the second counts
    the deliveries of each key without a distinct aggregate.
    """
    row = F.struct("delivered_at", "updated_at", "rate", "label", "text")
    per_delivery = (
        reviews.where(F.col("movie_title").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(*REVIEW_KEY, "delivered_at")
        .agg(F.max(row).alias("_row"))
    )
    latest = per_delivery.groupBy(*REVIEW_KEY).agg(
        F.max("_row").alias("_row"), F.count(F.lit(1)).alias("versions")
    )
    return latest.select(
        *REVIEW_KEY,
        F.col("_row.text").alias("text"),
        F.col("_row.updated_at").alias("updated_at"),
        F.col("_row.label").alias("label"),
        F.col("_row.rate").alias("rate"),
        F.col("_row.delivered_at").alias("delivered_at"),
        "versions",
    )


def vendor_movie_id_conflicts(review_feed: DataFrame) -> DataFrame:
    """Movie titles seen under several vendor ids, and ids used for several
    titles, over every movie element of every review record."""
    elements = (
        review_feed.select(F.explode("movies").alias("m"))
        .select(F.col("m.id").alias("movie_id"), F.col("m.title").alias("raw_title"))
        .where(
            F.col("movie_id").isNotNull()
            & F.col("raw_title").isNotNull()
            & ~F.col("raw_title").isin("end", "END")
        )
        .select("movie_id", F.lower("raw_title").alias("movie_title"))
    )
    by_title = (
        elements.groupBy("movie_title")
        .agg(F.countDistinct("movie_id").alias("distinct_values"), F.count(F.lit(1)).alias("elements"))
        .where(F.col("distinct_values") >= 2)
        .select(F.lit("title").alias("kind"), "movie_title", F.lit(None).cast("bigint").alias("movie_id"),
                "distinct_values", "elements")
    )
    by_id = (
        elements.groupBy("movie_id")
        .agg(F.countDistinct("movie_title").alias("distinct_values"), F.count(F.lit(1)).alias("elements"))
        .where(F.col("distinct_values") >= 2)
        .select(F.lit("id").alias("kind"), F.lit(None).cast("string").alias("movie_title"), "movie_id",
                "distinct_values", "elements")
    )
    return by_title.unionByName(by_id)


# Jobs over the landed tables under ``source_dir``.


def flatten_author_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_feed(read_landed(spark, source_dir, "author_feed"))


def flatten_book_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_feed(read_landed(spark, source_dir, "book_feed"))


def flatten_review_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_feed(read_landed(spark, source_dir, "review_feed"))


def normalize_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_books(flatten_feed(read_landed(spark, source_dir, "book_feed")))


def normalize_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_reviews(flatten_feed(read_landed(spark, source_dir, "review_feed")))


def normalize_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_authors(flatten_feed(read_landed(spark, source_dir, "author_feed")))


def conform_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed_books(read_landed(spark, source_dir, "book_feed"))


def conform_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed_reviews(read_landed(spark, source_dir, "review_feed"))


def conform_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conformed_authors(read_landed(spark, source_dir, "author_feed"))


def feed_conformance_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_conformance_rejects(
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
        read_landed(spark, source_dir, "author_feed"),
    )


def delivery_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_profile(
        read_landed(spark, source_dir, "author_feed"),
        read_landed(spark, source_dir, "book_feed"),
        read_landed(spark, source_dir, "review_feed"),
    )


def review_key_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_key_conflicts(conformed_reviews(read_landed(spark, source_dir, "review_feed")))


def stale_review_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stale_review_updates(conformed_reviews(read_landed(spark, source_dir, "review_feed")))


def latest_review_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_review_versions(conformed_reviews(read_landed(spark, source_dir, "review_feed")))


def vendor_movie_id_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor_movie_id_conflicts(read_landed(spark, source_dir, "review_feed"))


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values of every column and struct leaf of each landed table,
    one aggregate per table."""
    frames = [null_profile(df, name) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["movie_catalog", "viewing_sessions", "author_feed", "book_feed", "review_feed"]
    return raw_null_profile({name: read_landed(spark, source_dir, name) for name in names})


# SQL statements of the same results, for DuckDB over the landed tables.


def instant_sql(column: str) -> str:
    """DuckDB expression reading time text by the rule of ``parse_instant``."""
    pattern = INSTANT_PATTERN
    text = f"trim({column})"

    def group(i: int) -> str:
        return f"regexp_extract({text}, '{pattern}', {i})"

    def part(i: int, default: str) -> str:
        return f"coalesce(nullif({group(i)}, ''), '{default}')"

    zone = group(8)
    zone_hours = f"TRY_CAST(substr({zone}, 2, 2) AS INTEGER)"
    zone_minutes = f"TRY_CAST(substr({zone}, 5, 2) AS INTEGER)"
    local = (
        f"TRY_CAST({group(1)} || '-' || {part(2, '01')} || '-' || {part(3, '01')} || ' ' || {part(4, '00')}"
        f" || ':' || {part(5, '00')} || ':' || {part(6, '00')} || '.' || rpad(left({group(7)}, 6), 6, '0') AS TIMESTAMP)"
    )
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END)"
        f" * ({zone_hours} * 60 + {zone_minutes}) END"
    )
    zone_ok = (
        f"({zone} IN ('', 'Z') OR (({zone_hours} < 18 OR ({zone_hours} = 18 AND {zone_minutes} = 0))"
        f" AND {zone_minutes} < 60))"
    )
    return (
        f"(CASE WHEN regexp_matches({text}, '{pattern}') AND {zone_ok}"
        f" THEN timezone('UTC', {local} - to_minutes({offset})) END)"
    )


def whole_number_sql(column: str, data_type: str) -> str:
    """DuckDB expression reading text as a number truncated toward zero."""
    return f"TRY_CAST(trunc(TRY_CAST(trim({column}) AS DECIMAL(38,10))) AS {data_type})"


FLAT_AUTHOR_FEED_SQL = utc_wall_clock(
    """
SELECT name, life.birth_date AS birth_date, life.died_at AS died_at, nationalities, delivered_at FROM author_feed
""",
    ['delivered_at'],
)

FLAT_BOOK_FEED_SQL = utc_wall_clock(
    """
SELECT name, author, edition.pages AS pages, edition.publisher AS publisher, delivered_at FROM book_feed
""",
    ['delivered_at'],
)

FLAT_REVIEW_FEED_SQL = utc_wall_clock(
    """
SELECT created, updated, score.rate AS rate, score.label AS label, text, movies, books, delivered_at FROM review_feed
""",
    ['delivered_at'],
)

NORMALIZED_BOOKS_SQL = utc_wall_clock(
    """
SELECT lower(author) AS author, lower(name) AS name, edition.pages AS pages,
       lower(edition.publisher) AS publisher, delivered_at
FROM book_feed
""",
    ['delivered_at'],
)

NORMALIZED_REVIEWS_SQL = utc_wall_clock(
    """
WITH movie_rows AS (
    SELECT created, updated, score, text, books, delivered_at, unnest(movies) AS movie FROM review_feed
), kept AS (
    SELECT * FROM movie_rows WHERE movie.title IS NOT NULL AND movie.title <> 'end'
), pairs AS (
    SELECT kept.*, unnest(books) AS book FROM kept
)
SELECT created AS created_at, lower(book.metadata.title) AS book_name, lower(movie.title) AS movie_title,
       updated AS updated_at, score.rate AS rate, score.label AS label, text, delivered_at
FROM pairs
""",
    ['delivered_at'],
)

NORMALIZED_AUTHORS_SQL = utc_wall_clock(
    """
SELECT life.birth_date AS birth_date, life.died_at AS died_at, lower(name) AS name,
       coalesce(array_to_string(list_transform(nationalities, lambda x: x.slug), ','), '') AS nationalities,
       delivered_at
FROM author_feed
""",
    ['delivered_at'],
)

CONFORMED_BOOKS_SQL = f"""
SELECT author, name, {whole_number_sql("pages", "BIGINT")} AS pages, publisher, delivered_at
FROM ({NORMALIZED_BOOKS_SQL})
"""

CONFORMED_REVIEWS_SQL = utc_wall_clock(
    f"""
SELECT text, movie_title, book_name, {instant_sql("created_at")} AS created_at,
       {instant_sql("updated_at")} AS updated_at, label, {whole_number_sql("rate", "INTEGER")} AS rate, delivered_at
FROM ({NORMALIZED_REVIEWS_SQL})
""",
    ['created_at', 'updated_at'],
)

CONFORMED_AUTHORS_SQL = utc_wall_clock(
    f"""
SELECT name, {instant_sql("birth_date")} AS birth_date, {instant_sql("died_at")} AS died_at, nationalities, delivered_at
FROM ({NORMALIZED_AUTHORS_SQL})
""",
    ['birth_date', 'died_at'],
)


def _rejects_sql(table: str, column: str, source: str, relation: str, parsed: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count({source}) AS non_null_values,
       count(*) FILTER (WHERE {source} IS NOT NULL AND {parsed} IS NULL) AS rejected,
       min({source}) FILTER (WHERE {source} IS NOT NULL AND {parsed} IS NULL) AS first_rejected
FROM ({relation})"""


FEED_CONFORMANCE_REJECTS_SQL = " UNION ALL ".join(
    [
        _rejects_sql("books", "pages", "pages", FLAT_BOOK_FEED_SQL, whole_number_sql("pages", "BIGINT")),
        _rejects_sql("reviews", "created_at", "created", FLAT_REVIEW_FEED_SQL, instant_sql("created")),
        _rejects_sql("reviews", "updated_at", "updated", FLAT_REVIEW_FEED_SQL, instant_sql("updated")),
        _rejects_sql("reviews", "rate", "rate", FLAT_REVIEW_FEED_SQL, whole_number_sql("rate", "INTEGER")),
        _rejects_sql("authors", "birth_date", "birth_date", FLAT_AUTHOR_FEED_SQL, instant_sql("birth_date")),
        _rejects_sql("authors", "died_at", "died_at", FLAT_AUTHOR_FEED_SQL, instant_sql("died_at")),
    ]
)


def _delivery_sql(feed: str, table: str, keys: list[str]) -> str:
    complete = " AND ".join(f"k{i} IS NOT NULL" for i in range(len(keys)))
    key_list = ", ".join(f"{k} AS k{i}" for i, k in enumerate(keys))
    partition = ", ".join(f"k{i}" for i in range(len(keys)))
    return f"""
SELECT '{feed}' AS feed, r.delivered_at, r.records, coalesce(s.resent, 0) AS resent,
       r.records - d.distinct_rows AS exact_repeats
FROM (SELECT delivered_at, count(*) AS records FROM {table} GROUP BY delivered_at) r
JOIN (SELECT delivered_at, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY delivered_at) d
  ON r.delivered_at = d.delivered_at
LEFT JOIN (
    SELECT delivered_at, count(*) AS resent FROM (
        SELECT delivered_at, min(delivered_at) OVER (PARTITION BY {partition}) AS first_delivery
        FROM (SELECT {key_list}, delivered_at FROM {table}) WHERE {complete}
    ) WHERE delivered_at > first_delivery GROUP BY delivered_at
) s ON r.delivered_at = s.delivered_at"""


DELIVERY_PROFILE_SQL = utc_wall_clock(" UNION ALL ".join(
    [
        _delivery_sql("authors", "author_feed", ["lower(name)"]),
        _delivery_sql("books", "book_feed", ["lower(name)", "lower(author)"]),
        _delivery_sql("reviews", "review_feed", [instant_sql("created"), "movies"]),
    ]
), ["delivered_at"])

REVIEW_KEY_CONFLICTS_SQL = f"""
WITH grouped AS (
    SELECT delivered_at, movie_title, created_at, count(*) AS source_rows, count(DISTINCT book_name) AS books
    FROM ({CONFORMED_REVIEWS_SQL}) WHERE movie_title IS NOT NULL AND created_at IS NOT NULL
    GROUP BY delivered_at, movie_title, created_at
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_title, created_at ORDER BY delivered_at) - 1 AS earlier_deliveries
    FROM grouped
)
SELECT delivered_at, movie_title, created_at, source_rows, books, earlier_deliveries FROM ranked WHERE source_rows >= 2
"""

STALE_REVIEW_UPDATES_SQL = f"""
WITH grouped AS (
    SELECT movie_title, book_name, created_at, delivered_at, max(updated_at) AS updated_at
    FROM ({CONFORMED_REVIEWS_SQL})
    WHERE movie_title IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY movie_title, book_name, created_at, delivered_at
), previous AS (
    SELECT *, max(updated_at) OVER (PARTITION BY movie_title, book_name, created_at ORDER BY delivered_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_updated_at
    FROM grouped
)
SELECT movie_title, book_name, created_at, delivered_at, updated_at, previous_updated_at
FROM previous WHERE updated_at < previous_updated_at
"""

LATEST_REVIEW_VERSIONS_SQL = f"""
WITH rows AS (
    SELECT * FROM ({CONFORMED_REVIEWS_SQL}) WHERE movie_title IS NOT NULL AND created_at IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_title, book_name, created_at
        ORDER BY delivered_at DESC, updated_at DESC NULLS LAST, rate DESC NULLS LAST,
                 label DESC NULLS LAST, text DESC NULLS LAST) AS pick
    FROM rows
), versions AS (
    SELECT movie_title, book_name, created_at, count(DISTINCT delivered_at) AS versions
    FROM rows GROUP BY movie_title, book_name, created_at
)
SELECT r.movie_title, r.book_name, r.created_at, r.text, r.updated_at, r.label, r.rate, r.delivered_at, v.versions
FROM ranked r JOIN versions v
  ON r.movie_title = v.movie_title AND r.book_name IS NOT DISTINCT FROM v.book_name AND r.created_at = v.created_at
WHERE r.pick = 1
"""

VENDOR_MOVIE_ID_CONFLICTS_SQL = """
WITH elements AS (
    SELECT movie.id AS movie_id, lower(movie.title) AS movie_title
    FROM (SELECT unnest(movies) AS movie FROM review_feed)
    WHERE movie.id IS NOT NULL AND movie.title IS NOT NULL AND movie.title NOT IN ('end', 'END')
)
SELECT 'title' AS kind, movie_title, CAST(NULL AS BIGINT) AS movie_id, count(DISTINCT movie_id) AS distinct_values,
       count(*) AS elements
FROM elements GROUP BY movie_title HAVING count(DISTINCT movie_id) >= 2
UNION ALL
SELECT 'id' AS kind, CAST(NULL AS VARCHAR) AS movie_title, movie_id, count(DISTINCT movie_title) AS distinct_values,
       count(*) AS elements
FROM elements GROUP BY movie_id HAVING count(DISTINCT movie_title) >= 2
"""


def _null_profile_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(count(*), 0) AS null_share FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


RAW_NULL_PROFILE_SQL = " UNION ALL ".join(
    [
        _null_profile_sql("movie_catalog", ["title", "duration_mins", "original_language", "size_mb"]),
        _null_profile_sql(
            "viewing_sessions", ["movie_title", "user_email", "size_mb", "start_at", "end_at", "ingested_at"]
        ),
        _null_profile_sql(
            "author_feed", ["name", "life", "life.birth_date", "life.died_at", "nationalities", "delivered_at"]
        ),
        _null_profile_sql(
            "book_feed", ["name", "author", "edition", "edition.pages", "edition.publisher", "delivered_at"]
        ),
        _null_profile_sql(
            "review_feed",
            ["created", "updated", "score", "score.rate", "score.label", "text", "movies", "books", "delivered_at"],
        ),
    ]
)
