"""Viewing totals at every level, compared with plain Python."""

import datetime
import itertools
import random
import re
from collections import defaultdict

from reelflow.plans.seasons import viewing_totals_by_level
from tests.test_plans import plan_of

SCHEMA = "original_language string, start_at timestamp, user_email string, watch_duration_mins int"


def _streams(seed=4, rows=400):
    """Made-up sessions with repeats, and without some languages, viewers and minutes."""
    draw = random.Random(seed)
    emails = [None, "", *(f"viewer{i}@example.org" for i in range(9))]
    made = [
        (draw.choice([None, "", "Danish", "danish"]), datetime.datetime(2024, draw.choice([1, 2, 12]), draw.randrange(1, 29), 12), draw.choice(emails), draw.choice([None, -3, 40]))
        for _ in range(rows)
    ]
    return made + made[:60] + [("Thai", datetime.datetime(2024, 5, 1, 12), None, None)]


def test_viewers_count_once_in_each_group_of_every_level(spark):
    expected = defaultdict(list)
    for language, start, email, minutes in _streams():
        values = language, start.date().replace(day=1), start.isoweekday()
        for split in itertools.product([True, False], repeat=3):
            expected[(*split, *(v if by else None for v, by in zip(values, split)))].append((email, minutes))
    found = viewing_totals_by_level(spark.createDataFrame(_streams(), SCHEMA)).collect()
    assert len(found) == len(expected)
    for row in found:
        sessions = expected[tuple(row)[:6]]
        minutes = [m for _, m in sessions if m is not None]
        viewers = {email for email, _ in sessions} - {None}
        assert tuple(row)[6:] == (len(sessions), len(viewers), sum(minutes) if minutes else None)
    assert viewing_totals_by_level(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_of_viewers_are_not_copied_for_every_level(spark):
    expands = re.findall(r"Expand .*", plan_of(viewing_totals_by_level(spark.createDataFrame(_streams(), SCHEMA))))
    assert expands and not any("user_email" in expand for expand in expands)
