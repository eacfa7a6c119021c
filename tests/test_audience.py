"""Movies related through their viewers, compared with plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reelflow.plans import audience
from tests.test_plans import plan_of


def _watched(seed=5, movies=60, viewers=80):
    """Made-up viewers: most watch a few movies, one watches all of them."""
    draw = random.Random(seed)
    rows = {("everyone@example.org", f"movie {movie}") for movie in range(movies)}
    for viewer in range(viewers):
        rows |= {(f"viewer{viewer}@example.org", f"movie {draw.randrange(movies)}") for _ in range(draw.choice([1, 2, 5, 20]))}
    return sorted(rows)


def _related(watched, size):
    seen, viewers, shared = defaultdict(set), Counter(), defaultdict(Counter)
    for email, title in watched:
        seen[email].add(title)
        viewers[title] += 1
    for titles in seen.values():
        for title in titles:
            shared[title].update(titles - {title})
    rows = set()
    for title, others in shared.items():
        best = sorted((-both / (viewers[title] + viewers[other] - both), -both, other) for other, both in others.items())
        rows |= {(title, rank, other, -both, -near) for rank, (near, both, other) in enumerate(best[:size], 1)}
    return rows


def test_related_movies_are_whole_when_held_in_parts(spark, monkeypatch):
    watched = _watched()
    monkeypatch.setattr(audience, "HELD_PAIRS", len(watched) // 3)
    streams = spark.createDataFrame(watched + watched[:50] + [(None, "movie 1")], "user_email string, movie_title string")
    found = audience.related_movies(streams, 7).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == _related(watched, 7)


def test_pairs_of_a_viewers_movies_are_never_rows(spark):
    streams = spark.createDataFrame(_watched(), "user_email string, movie_title string")
    joins = re.findall(r"Join \[user_email.*", plan_of(audience.related_movies(streams)))
    assert joins and not any("movie_title" in join for join in joins)


def test_long_lists_are_counted_in_slices(monkeypatch):
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 40, 200)
    seen = np.concatenate([draw.choice(50, size, replace=False) for size in sizes])
    starts = np.cumsum(sizes) - sizes
    for limit, some in [(4_000_000, 200), (100, 200), (7, 30), (1_000, 1)]:
        monkeypatch.setattr(audience, "SLICE", limit)
        viewers = draw.permutation(200)[:some]
        expected = np.bincount(np.concatenate([seen[starts[v] : starts[v] + sizes[v]] for v in viewers]), minlength=50)
        for places in (50, 1_000_000):
            place, shared = audience._shared_viewers(viewers, starts, sizes, seen, places)
            assert dict(zip(place.tolist(), shared.tolist())) == {p: n for p, n in enumerate(expected.tolist()) if n}


def test_watched_movies_are_worked_out_once(spark):
    streams = spark.createDataFrame(_watched(), "user_email string, movie_title string")
    plan = plan_of(audience.related_movies(streams))
    assert "Join" in plan and not re.search(r"keys=\[movie_title#\d+, user_email#\d+\]", plan)
