"""Bouts, abandonment and discovery order on small, made-up histories."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

from reelflow.plans.habits import abandonment_curve, movie_sequences, viewing_bouts

SCHEMA = "movie_title string, user_email string, size_mb double, start_at timestamp, end_at timestamp, ingested_at timestamp"
NOON = dt.datetime(2026, 3, 1, 12)


def at(minutes, micros=0):
    return NOON + dt.timedelta(minutes=minutes, microseconds=micros)


def test_a_break_of_half_an_hour_ends_a_bout(spark):
    rows = [
        ("A", "v", 1.0, at(0), at(100), at(200)), ("a", "v", 1.0, at(5), at(10), at(200)),  # inside the first one
        ("B", "v", 1.0, at(129), None, at(200)), ("B", "v", 1.0, at(129), None, at(300)),  # landed twice
        ("C", "v", 1.0, at(159), at(150), at(200)), (None, "v", 1.0, at(188, 999_999), at(189), at(200)),
        ("C", "w", 1.0, at(0), at(5), at(200)), ("C", None, 1.0, at(1), at(5), at(200)),
    ]
    found = viewing_bouts(spark.createDataFrame(rows, SCHEMA)).orderBy("user_email", "bout_start").collect()
    assert [tuple(r) for r in found] == [("v", at(0), at(129), 3, 2), ("v", at(159), at(189), 2, 1), ("w", at(0), at(5), 1, 1)]


def test_an_account_that_never_stops_has_one_bout(spark):
    rows = [("M", "shared", None, at(25 * i), at(25 * i + 1), at(0)) for i in range(500)]
    assert [tuple(r) for r in viewing_bouts(spark.createDataFrame(rows, SCHEMA)).collect()] == [("shared", at(0), at(25 * 499 + 1), 500, 1)]


def test_open_sessions_count_until_they_landed(spark):
    rows = [
        ("A", "v", 1.0, at(0), at(10), at(99)), ("a", "w", 1.0, at(0), None, at(15)), ("A", "x", 1.0, at(0), at(20), at(99)),
        ("A", "y", 1.0, at(0), at(-1), at(99)), ("B", "v", 1.0, at(0), None, at(15)),
    ]
    found = abandonment_curve(spark.createDataFrame(rows, SCHEMA)).orderBy("minute").collect()
    assert [tuple(r) for r in found] == [("a", 10, 3, 1, 1 - 1 / 3), ("a", 20, 1, 1, 0.0)]


def test_sequences_as_by_trying_every_list(spark):
    rng = random.Random(6)
    rows = [(f"m{min(rng.randrange(9), rng.randrange(9))}", f"v{v}", at(rng.randrange(12))) for v in range(40) for _ in range(rng.randrange(1, 9))]
    rows += [("m0", None, at(0)), ("rare", "v0", at(0))]
    first = {}
    for title, viewer, start in rows:
        if viewer is not None:
            titles = first.setdefault(viewer, {})
            titles[title] = min(start, titles.get(title, start))
    counts = Counter()
    for titles in first.values():
        for size in range(2, len(titles) + 1):
            for order in permutations(titles, size):
                counts[order] += all(titles[a] < titles[b] for a, b in zip(order, order[1:]))
    found = movie_sequences(spark.createDataFrame(rows, "movie_title string, user_email string, start_at timestamp"), 3, 0.1).collect()
    assert {tuple(r["movies"]): r["viewers"] for r in found} == {order: n for order, n in counts.items() if n >= 4}
    assert all(r["viewer_share"] == r["viewers"] / len(first) for r in found)


def test_too_few_viewers_have_no_sequences(spark):
    rows = [(title, f"v{v}", at(minute)) for v in range(9) for minute, title in enumerate("ab")]
    streams = spark.createDataFrame(rows, "movie_title string, user_email string, start_at timestamp")
    assert movie_sequences(streams).count() == 0 and movie_sequences(streams.limit(0)).count() == 0
    assert movie_sequences(streams, 9).count() == 1
