"""Inputs that land late, repeat or are written in unusual ways."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.functions.parsing import parse_instant, parse_whole_number
from reelflow.operators.merge import replay_upserts
from reelflow.operators.nested import LeafNameCollision, flatten_structs
from reelflow.operators.ranking import global_rank
from reelflow.plans.loads import create_media_tables, load_vendor_feeds, media_store
from reelflow.sources import read_csv, read_landed

TABLES = ("books", "reviews", "authors")


def feeds(spark, folder):
    return [read_landed(spark, folder, f"{name}_feed") for name in ("book", "review", "author")]


def contents(store):
    store.refresh()
    log = [tuple(r)[:4] for r in store.read("load_log").select("table_name", F.unix_micros("delivered_at"), "status", "source_rows").collect()]
    return {name: store.read(name).count() for name in TABLES}, sorted(log)


def test_feeds_that_land_later_are_loaded_in_full(spark, small_dir, tmp_path):
    books, reviews, authors = feeds(spark, small_dir)
    together = media_store(spark, f"{tmp_path}/together")
    load_vendor_feeds(together, books, reviews, authors)
    apart = media_store(spark, f"{tmp_path}/apart")
    load_vendor_feeds(apart, books, reviews.limit(0), authors.limit(0))
    load_vendor_feeds(apart, books, reviews, authors)
    expected = contents(together)
    assert contents(apart) == expected
    create_media_tables(apart)
    load_vendor_feeds(apart, books, reviews, authors)
    assert contents(apart) == expected


def test_deliveries_an_hour_apart_stay_apart_when_clocks_go_back(spark):
    first = dt.datetime(2026, 11, 1, 5, 30, tzinfo=dt.timezone.utc)
    hours = [first, first + dt.timedelta(hours=1)]
    rows = spark.createDataFrame([(1, "a", hours[0]), (2, "b", hours[1])], "id int, name string, delivered_at timestamp")
    result, outcome = replay_upserts(rows.drop("delivered_at").limit(0), rows, ["id"])
    assert outcome.deliveries == hours
    assert result.count() == 2


def test_doubled_quotes_in_csv(spark, tmp_path):
    (tmp_path / "x.csv").write_text('title,size\n"Say ""Hi"", now",3\nplain,4\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "x.csv")).collect()] == [('Say "Hi", now', 3), ("plain", 4)]


@pytest.mark.parametrize("text, number", [("4.99999999999", 4), ("-0.99999999999", 0), (".5", 0), ("7.", 7), (".", None), ("-3.7", -3), ("1e2", 100)])
def test_long_fractions_are_cut_not_rounded(spark, text, number):
    assert spark.range(1).select(parse_whole_number(F.lit(text))).first()[0] == number


def test_times_with_more_digits_than_microseconds(spark):
    micros = F.unix_micros(parse_instant(F.lit("2026-01-01T00:00:01.12345678901Z")))
    assert spark.range(1).select(micros % 10_000_000).first()[0] == 1_123_456


def test_leaves_that_differ_in_case_collide(spark):
    rows = spark.sql("SELECT named_struct('id', 1) AS a, named_struct('ID', 2) AS b")
    with pytest.raises(LeafNameCollision):
        flatten_structs(rows)


def test_ranks_of_many_rows_are_consecutive(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("t"), F.xxhash64("id")).alias("title"), F.col("id").alias("uses"))
    ranked = global_rank(rows, [F.desc("uses"), F.col("title")], "position")
    assert ranked.where(F.col("position") != 200_000 - F.col("uses")).count() == 0
