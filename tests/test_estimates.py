"""Approximate metrics within their error bounds, and the rating model's
held-out quality."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reelflow.plans import approx, catalog, imputation, vendor
from reelflow.sources import read_landed


@pytest.fixture(scope="module")
def streams(spark, medium_dir):
    return catalog.enrich_sessions_job(spark, medium_dir).cache()


def _within(rows, bound_share, bound_all, share=0.95):
    errors = [abs(est - exact) / exact if exact else abs(est) for est, exact in rows]
    assert max(errors) <= bound_all
    assert sum(e <= bound_share for e in errors) >= share * len(errors)


def test_distinct_viewers_per_movie(streams):
    est = approx.approx_distinct_viewers(streams)
    exact = streams.groupBy("movie_title").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_email").alias("viewers"))
    rows = est.join(exact, "movie_title").collect()
    assert all(r["sessions"] == r["n"] for r in rows)
    _within([(r["approx_viewers"], r["viewers"]) for r in rows], 0.10, 0.25)


def test_distinct_viewers_per_day_and_rollup(spark, medium_dir):
    sessions = read_landed(spark, medium_dir, "viewing_sessions")
    est = approx.approx_daily_distinct_viewers(sessions)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("start_at") / 86400).cast("int"))
    exact = sessions.groupBy(day.alias("view_date")).agg(F.countDistinct("user_email").alias("viewers"))
    rows = est.join(exact, "view_date").collect()
    assert len(rows) == exact.count()
    _within([(r["approx_viewers"], r["viewers"]) for r in rows], 0.05, 0.15)
    monthly = approx.approx_monthly_distinct_viewers(sessions)
    exact_month = sessions.groupBy(F.trunc(day, "month").alias("month_start")).agg(
        F.countDistinct("user_email").alias("viewers"), F.count(F.lit(1)).alias("n")
    )
    rows = monthly.join(exact_month, "month_start").collect()
    assert len(rows) == exact_month.count()
    assert all(r["sessions"] == r["n"] for r in rows)
    _within([(r["approx_viewers"], r["viewers"]) for r in rows], 0.05, 0.15)


def test_watch_ratio_quantiles_rank_error(streams):
    est = {r["movie_title"]: r for r in approx.approx_watch_ratio_quantiles(streams).collect()}
    ratios = {}
    for r in streams.where(F.col("perc_watch_stream").isNotNull()).select("movie_title", "perc_watch_stream").collect():
        ratios.setdefault(r[0], []).append(r[1])
    assert set(est) == set(ratios)
    for title, values in ratios.items():
        values.sort()
        n = len(values)
        assert est[title]["ratios"] == n
        for q, column in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            value = est[title][column]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_rating_model_quality_on_held_out_rows(spark, medium_dir):
    latest = vendor.latest_review_versions(vendor.conformed_reviews(read_landed(spark, medium_dir, "review_feed")))
    predicted = imputation.impute_review_rate(latest).cache()
    assert predicted.count() == latest.count()
    assert predicted.where(F.col("predicted_rate").isNull() | ~F.col("predicted_rate").between(1, 5)).count() == 0
    held = predicted.where(F.col("held_out") & F.col("rate").between(1, 5))
    quality = held.agg(
        F.avg((F.col("rate") == F.col("predicted_rate")).cast("double")).alias("hit"),
        F.avg(F.abs(F.col("rate") - F.col("predicted_rate"))).alias("mae"),
    ).first()
    assert quality["hit"] >= 0.60
    assert quality["mae"] <= 0.6
    # Changing the rates of held-out rows must not change the model.
    scrambled = latest.withColumn(
        "rate", F.when(imputation.held_out(F.col("created_at")), F.lit(1)).otherwise(F.col("rate"))
    )
    again = imputation.impute_review_rate(scrambled)
    key = ["movie_title", "book_name", "created_at"]
    left = {tuple(r[k] for k in key): r["predicted_rate"] for r in predicted.collect()}
    right = {tuple(r[k] for k in key): r["predicted_rate"] for r in again.collect()}
    assert left == right


def test_saved_rating_model_gives_the_same_predictions(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel

    latest = vendor.latest_review_versions(vendor.conformed_reviews(read_landed(spark, small_dir, "review_feed")))
    rows = latest.select(
        "rate", imputation.held_out(F.col("created_at")).alias("held_out"),
        imputation.review_tokens(F.col("text"), F.col("label")).alias("tokens"),
    )
    model = imputation.fit_rate_model(rows.where(~F.col("held_out") & F.col("rate").between(1, 5)))
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    first = sorted(map(tuple, imputation.impute_review_rate(latest, model).collect()), key=repr)
    second = sorted(map(tuple, imputation.impute_review_rate(latest, loaded).collect()), key=repr)
    assert first == second


def _check_weekly_titles(sessions, found):
    """Estimates within 0.1 % of the week; all titles of 1 %, none under 0.8 %."""
    week = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("start_at") / 86400).cast("int")), "week")
    exact = sessions.where("movie_title IS NOT NULL").groupBy(week.alias("week_start"), F.lower("movie_title").alias("movie_title")).count().collect()
    totals = {}
    for start, _, count in exact:
        totals[start] = totals.get(start, 0) + count
    exact = {(start, title): count for start, title, count in exact}
    listed = {(r["week_start"], r["movie_title"]): r for r in found.collect()}
    assert {key for key, count in exact.items() if count >= 0.01 * totals[key[0]]} <= set(listed)
    for key, row in listed.items():
        assert row["week_sessions"] == totals[key[0]] and exact[key] >= 0.008 * totals[key[0]]
        assert abs(row["approx_sessions"] - exact[key]) <= 0.001 * totals[key[0]]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_weekly_top_titles_of_the_landed_tables(spark, data_root, tables):
    source_dir = os.path.join(data_root, tables)
    _check_weekly_titles(read_landed(spark, source_dir, "viewing_sessions"), approx.approx_weekly_top_titles_job(spark, source_dir))


def test_weekly_top_titles_among_more_titles_than_a_sketch_tracks(spark):
    """Made-up sessions: titles in steps around 1 %, among 400,000 others."""
    title = F.when(F.col("id") % 5 < 2, F.concat(F.lit("Hit "), F.floor(F.sqrt(F.col("id") % 1_600)))).otherwise(F.concat(F.lit("film "), "id"))
    sessions = spark.range(700_000).select(title.alias("movie_title"), F.timestamp_seconds(F.lit(1_767_600_000) + F.col("id") % 900_000).alias("start_at"))
    _check_weekly_titles(sessions, approx.approx_weekly_top_titles(approx.daily_title_sketches(sessions)))
