"""Declared schemas: the five landed inputs and the five stored tables.

Landed inputs are read with these schemas rather than inferred ones, which
saves an inference pass over the files and keeps types stable when a file
happens to hold only NULLs in some column.  Stored-table column order is part
of each table's definition.  Schemas are built from type objects, so they
exist before any Spark session does.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A struct of nullable fields, in the order given."""
    return StructType([StructField(name, data_type, True) for name, data_type in fields])


def extend(schema: StructType, *fields: tuple[str, DataType]) -> StructType:
    """``schema`` with further nullable fields appended."""
    return StructType(list(schema.fields) + list(struct(*fields).fields))


# Landed inputs, as they arrive.
MOVIE_CATALOG = struct(("title", STRING), ("duration_mins", INT), ("original_language", STRING), ("size_mb", INT))
VIEWING_SESSIONS = struct(
    ("movie_title", STRING),
    ("user_email", STRING),
    ("size_mb", DOUBLE),
    ("start_at", TIMESTAMP),
    ("end_at", TIMESTAMP),
    ("ingested_at", TIMESTAMP),
)
NATIONALITY = struct(("id", STRING), ("label", STRING), ("slug", STRING))
AUTHOR_FEED = struct(
    ("name", STRING),
    ("life", struct(("birth_date", STRING), ("died_at", STRING))),
    ("nationalities", ArrayType(NATIONALITY, True)),
    ("delivered_at", TIMESTAMP),
)
BOOK_FEED = struct(
    ("name", STRING),
    ("author", STRING),
    ("edition", struct(("pages", STRING), ("publisher", STRING))),
    ("delivered_at", TIMESTAMP),
)
REVIEWED_MOVIE = struct(("id", BIGINT), ("title", STRING))
REVIEWED_BOOK = struct(("id", STRING), ("metadata", struct(("pages", STRING), ("title", STRING))))
REVIEW_FEED = struct(
    ("created", STRING),
    ("updated", STRING),
    ("score", struct(("rate", STRING), ("label", STRING))),
    ("text", STRING),
    ("movies", ArrayType(REVIEWED_MOVIE, True)),
    ("books", ArrayType(REVIEWED_BOOK, True)),
    ("delivered_at", TIMESTAMP),
)

LANDED = {
    "movie_catalog": MOVIE_CATALOG,
    "viewing_sessions": VIEWING_SESSIONS,
    "author_feed": AUTHOR_FEED,
    "book_feed": BOOK_FEED,
    "review_feed": REVIEW_FEED,
}

# Flattened review records: struct leaves of the feed, arrays whole.
FLAT_REVIEWS = struct(
    ("created", STRING),
    ("updated", STRING),
    ("rate", STRING),
    ("label", STRING),
    ("text", STRING),
    ("movies", ArrayType(REVIEWED_MOVIE, True)),
    ("books", ArrayType(REVIEWED_BOOK, True)),
    ("delivered_at", TIMESTAMP),
)

# Stored tables, in declared column order.
MOVIES = struct(("title", STRING), ("duration_mins", INT), ("original_language", STRING), ("size_mb", INT))
STREAMS = struct(
    ("movie_title", STRING),
    ("user_email", STRING),
    ("size_mb", DOUBLE),
    ("start_at", TIMESTAMP),
    ("end_at", TIMESTAMP),
    ("watch_duration_mins", INT),
    ("movie_duration_mins", INT),
    ("perc_watch_stream", DOUBLE),
)
BOOKS = struct(("author", STRING), ("name", STRING), ("pages", BIGINT), ("publisher", STRING))
REVIEWS = struct(
    ("text", STRING),
    ("movie_title", STRING),
    ("book_name", STRING),
    ("created_at", TIMESTAMP),
    ("updated_at", TIMESTAMP),
    ("label", STRING),
    ("rate", INT),
)
AUTHORS = struct(("name", STRING), ("birth_date", TIMESTAMP), ("died_at", TIMESTAMP), ("nationalities", STRING))

STORED = {
    "movies": MOVIES,
    "streams": STREAMS,
    "books": BOOKS,
    "reviews": REVIEWS,
    "authors": AUTHORS,
}

# One-line descriptions kept with each stored table.
DESCRIPTIONS = {name: f"table with {name}" for name in STORED}

# Natural keys used by the vendor merges.
MERGE_KEYS = {
    "books": ["name", "author"],
    "reviews": ["movie_title", "created_at"],
    "authors": ["name"],
}

# Reports and logs.
QUALITY_REPORT = struct(
    ("table_name", STRING), ("check_name", STRING), ("column_name", STRING), ("violations", BIGINT), ("passed", BOOLEAN)
)
KEY_SAMPLE = struct(("table_name", STRING), ("column_name", STRING), ("sample_position", INT), ("key_value", STRING))
LOAD_LOG = struct(
    ("table_name", STRING), ("delivered_at", TIMESTAMP), ("status", STRING), ("source_rows", BIGINT), ("rows_after", BIGINT)
)
QUARANTINED_SESSIONS = extend(VIEWING_SESSIONS, ("reason", STRING))
HOURLY_VIEWING = struct(("window_start", TIMESTAMP), ("sessions", BIGINT), ("watch_minutes", BIGINT), ("viewers", BIGINT))
