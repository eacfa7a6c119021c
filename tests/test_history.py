"""Reports on the review deliveries, against merges applied one by one."""

import os
from collections import Counter, defaultdict

import pytest

from reelflow.plans import history
from reelflow.plans.vendor import conformed_reviews
from reelflow.sources import read_landed
from tests.brute_force import merge_one


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_outcomes_per_key_and_month(spark, data_root, tables):
    source_dir = os.path.join(data_root, tables)
    deliveries = defaultdict(list)
    for row in conformed_reviews(read_landed(spark, source_dir, "review_feed")).collect():
        deliveries[row.delivered_at].append((row.movie_title, row.created_at))
    stored, keys, months = [], [], []

    def month(created_at):
        return created_at and created_at.date().replace(day=1)

    for delivery in sorted(deliveries):
        offered, held = Counter(deliveries[delivery]), Counter(stored)
        held_months = Counter(month(created_at) for _, created_at in stored)
        stored, status = merge_one(stored, deliveries[delivery], [0, 1])
        for key, rows in offered.items():
            before = 0 if None in key else held[key]
            keys.append((*key, delivery, rows, before, rows >= 2 and before >= 1, status == "loaded"))
        for start, rows in Counter(month(created_at) for _, created_at in deliveries[delivery]).items():
            months.append((delivery, start, rows, held_months[start], status == "loaded"))
    assert Counter(map(tuple, history.replay_outcomes_per_key_job(spark, source_dir).collect())) == Counter(keys)
    assert Counter(map(tuple, history.review_load_partitions_job(spark, source_dir).collect())) == Counter(months)
