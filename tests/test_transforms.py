"""Golden values and edge cases of the column functions and transforms."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelflow.functions import parse_instant, parse_whole_number, whole_minutes_between
from reelflow.operators import LeafNameCollision, flatten_structs
from reelflow.plans import catalog, vendor
from reelflow.sources import read_csv, read_json, read_landed, schemas

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def test_enrich_golden_session(spark):
    movies = spark.createDataFrame([("The Great Escape", 113, "Korean", 876), ("Other", 90, "English", 1)], schemas.MOVIE_CATALOG)
    sessions = spark.createDataFrame(
        [
            ("The Great Escape", "a@example.com", 1.5, ts(2021, 12, 12, 10, 31, 4), ts(2021, 12, 12, 14, 41, 33), ts(2021, 12, 13)),
            ("Not in catalog", "b@example.com", 2.0, ts(2021, 12, 12, 10, 0), ts(2021, 12, 12, 11, 0), ts(2021, 12, 13)),
        ],
        schemas.VIEWING_SESSIONS,
    )
    rows = catalog.enrich_sessions(sessions, catalog.normalize_movies(movies)).collect()
    assert len(rows) == 1
    assert rows[0]["movie_title"] == "the great escape"
    assert rows[0]["watch_duration_mins"] == 250
    assert rows[0]["perc_watch_stream"] == 2.2123893805309733


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        (ts(2026, 1, 1, 0, 0, 0), ts(2026, 1, 1, 0, 0, 59), 0),
        (ts(2026, 1, 1, 0, 0, 0), ts(2026, 1, 1, 0, 1, 59), 1),
        (ts(2026, 1, 1, 0, 1, 30), ts(2026, 1, 1, 0, 0, 0), -1),
        (dt.datetime(2026, 1, 1, 0, 0, 0, 900000, tzinfo=UTC), dt.datetime(2026, 1, 1, 0, 1, 0, 100000, tzinfo=UTC), 1),
        (ts(2026, 1, 1), None, None),
    ],
)
def test_whole_minutes(spark, start, end, minutes):
    df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
    assert df.select(whole_minutes_between(F.col("s"), F.col("e"))).first()[0] == minutes


def test_catalog_duplicates_multiply_and_zero_runtime_gives_null_ratio(spark):
    movies = spark.createDataFrame([("Up", 90, "English", 1), ("UP", 0, "English", 1), ("Up ", 80, "x", 1)], schemas.MOVIE_CATALOG)
    sessions = spark.createDataFrame(
        [("uP", "a", 1.0, ts(2026, 1, 1), ts(2026, 1, 1, 1), ts(2026, 1, 2)), (None, "a", 1.0, ts(2026, 1, 1), None, ts(2026, 1, 2))],
        schemas.VIEWING_SESSIONS,
    )
    rows = sorted(catalog.enrich_sessions(sessions, catalog.normalize_movies(movies)).collect(), key=lambda r: r["movie_duration_mins"])
    assert [(r["movie_duration_mins"], r["perc_watch_stream"]) for r in rows] == [(0, None), (90, 60 / 90)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-02-05T13:51:48.759+05:30", ts(2026, 2, 5, 8, 21, 48, 759000)),
        ("2026-07-12T16:37:26Z", ts(2026, 7, 12, 16, 37, 26)),
        ("2026-01-09 00:54:34", ts(2026, 1, 9, 0, 54, 34)),
        (" 1948-03-02 ", ts(1948, 3, 2)),
        ("1948", ts(1948, 1, 1)),
        ("2026-03", ts(2026, 3, 1)),
        ("1984-01-24T00:00:00.000Z", ts(1984, 1, 24)),
        ("2026-02-28T25:61:00", None),
        ("22/01/2026 16:28", None),
        ("02.03.1948", None),
        ("1975-13-09", None),
        ("2026-02-30", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_instant(F.col("t"))).first()[0] == (expected.replace(tzinfo=None) if expected else None)


@pytest.mark.parametrize(
    "text,expected",
    [("231.5", 231), (" 250 ", 250), ("-3.7", -3), ("unknown", None), ("five", None), ("", None), (None, None), ("99999999999999999999", None)],
)
def test_parse_whole_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_whole_number(F.col("t"), "bigint")).first()[0] == expected


def test_nationalities_join_skips_null_keeps_empty(spark):
    feed = spark.createDataFrame(
        [
            ("Ann", Row(birth_date=None, died_at=None), [Row(id="1", label="x", slug="a"), Row(id="2", label="y", slug=None),
                                                         Row(id="3", label="z", slug=""), Row(id="4", label="w", slug="a")], ts(2026, 1, 5)),
            ("Bob", None, None, ts(2026, 1, 5)),
            ("Cy", None, [], ts(2026, 1, 5)),
            ("Di", None, [Row(id="1", label="x", slug=None)], ts(2026, 1, 5)),
        ],
        schemas.AUTHOR_FEED,
    )
    rows = {r["name"]: r["nationalities"] for r in vendor.normalize_authors(vendor.flatten_feed(feed)).collect()}
    assert rows == {"ann": "a,,a", "bob": "", "cy": "", "di": ""}


def test_review_expansion_rules(spark):
    movies = [Row(id=1, title="First"), Row(id=None, title="end"), Row(id=2, title="After"), Row(id=3, title="END"), Row(id=4, title=None)]
    books = [Row(id="b1", metadata=Row(pages="1", title="Book ONE")), Row(id="b2", metadata=Row(pages=None, title=None)), None]
    feed = spark.createDataFrame(
        [
            ("2026-01-01", None, Row(rate="1", label="ONE"), "txt", movies, books, ts(2026, 1, 5)),
            ("2026-01-02", None, None, "none", None, books, ts(2026, 1, 5)),
            ("2026-01-03", None, None, "empty", movies, [], ts(2026, 1, 5)),
        ],
        schemas.REVIEW_FEED,
    )
    rows = vendor.normalize_reviews(vendor.flatten_feed(feed)).collect()
    assert len(rows) == 9
    assert {r["movie_title"] for r in rows} == {"first", "after", "end"}
    assert {r["book_name"] for r in rows} == {"book one", None}
    assert {(r["label"], r["rate"]) for r in rows} == {("ONE", "1")}


def test_flatten_collisions_and_dotted_names(spark):
    clash = spark.createDataFrame([(Row(x=1), Row(x=2))], "a struct<x: int>, b struct<x: int>")
    with pytest.raises(LeafNameCollision):
        flatten_structs(clash)
    dotted = spark.createDataFrame([(Row(**{"c.d": 1}), 2)], "`a.b` struct<`c.d`: int>, e int")
    assert flatten_structs(dotted).columns == ["c.d", "e"]
    assert tuple(flatten_structs(dotted).first()) == (1, 2)
    deep = spark.createDataFrame([(Row(b=Row(c=Row(d=7))), [Row(z=1)])], "a struct<b: struct<c: struct<d: int>>>, arr array<struct<z: int>>")
    assert flatten_structs(deep).columns == ["d", "arr"]


def test_feeds_read_from_json_text_give_the_same_rows(spark, small_dir, tmp_path):
    for name in ["author_feed", "book_feed", "review_feed"]:
        landed = read_landed(spark, small_dir, name)
        lines = landed.toJSON().collect()
        as_array = tmp_path / f"{name}.json"
        as_array.write_text("[" + ",\n".join(lines) + "]")
        as_lines = tmp_path / f"{name}.jsonl"
        as_lines.write_text("\n".join(lines))
        expected = sorted(map(repr, vendor.flatten_feed(landed).collect()))
        for path, multi_line in [(as_array, True), (as_lines, False)]:
            read = read_json(spark, str(path), schema=schemas.LANDED[name], multi_line=multi_line)
            assert sorted(map(repr, vendor.flatten_feed(read).collect())) == expected


def test_csv_exports_read_with_schema(spark, tmp_path):
    # Made-up catalog export with a quoted comma, non-ASCII letters and an empty field.
    movies = tmp_path / "movies.csv"
    movies.write_text('title,duration_mins,original_language,size_mb\n"Paris, je t\'aime",120,French,900\nAmélie · Part–2,,Français,\n', encoding="utf-8")
    sessions = tmp_path / "streams.csv"
    sessions.write_text(
        "movie_title,user_email,size_mb,start_at,end_at,ingested_at\n"
        "PARIS, JE T'AIME,a@example.com,1.5,2021-12-12T10:31:04.000+0100,2021-12-12T14:41:33.000+0100,2021-12-13T00:00:00.000+0000"
    )
    read_movies = read_csv(spark, str(movies), schemas.MOVIE_CATALOG).collect()
    assert [tuple(r) for r in read_movies] == [("Paris, je t'aime", 120, "French", 900), ("Amélie · Part–2", None, "Français", None)]
    sessions.write_text(
        "movie_title,user_email,size_mb,start_at,end_at,ingested_at\n"
        "\"PARIS, JE T'AIME\",a@example.com,1.5,2021-12-12T10:31:04.000+0100,2021-12-12T14:41:33.000+0100,2021-12-13T00:00:00.000+0000\n"
    )
    read_sessions = read_csv(spark, str(sessions), schemas.VIEWING_SESSIONS)
    enriched = catalog.enrich_sessions(read_sessions, catalog.normalize_movies(read_csv(spark, str(movies), schemas.MOVIE_CATALOG))).collect()
    assert len(enriched) == 1
    assert enriched[0]["start_at"] == dt.datetime(2021, 12, 12, 9, 31, 4)
    assert enriched[0]["watch_duration_mins"] == 250


def test_normalize_is_idempotent(spark, small_dir):
    once = catalog.normalize_movies(read_landed(spark, small_dir, "movie_catalog"))
    assert sorted(map(repr, catalog.normalize_movies(once).collect())) == sorted(map(repr, once.collect()))


def test_shuffle_partitions_grow_with_input():
    from reelflow import settings

    assert settings.shuffle_partitions_for(1) == 200
    assert settings.shuffle_partitions_for(100 * 1024**4) == 100 * 1024**4 // settings.PARTITION_BYTES
