"""Shards: nearly equal, without gaps, with equal texts together."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from reelflow.llm.sharding import find_splitters, place, room_left, shard_by_bytes

SIZE = "octet_length(coalesce(text, '')) + 8"


def shards_of(rows, shards, **options):
    size, found = F.expr(SIZE), defaultdict(list)
    for row in shard_by_bytes(rows, F.col("text"), size, shards, **options).withColumn("size", size).collect():
        found[row["shard"]].append(row)
    for members in found.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    assert set(found) <= set(range(shards))
    return found


def test_many_rows_fill_shards_evenly_and_keep_texts_together(spark):
    rng = random.Random(2)
    texts = [f"{rng.randrange(4_000)}" * rng.randrange(1, 60) for _ in range(9_000)] + ["long" * 9_000, "z" * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = shards_of(rows, 7, rows_per_task=100)
    loads = [sum(r["size"] for r in members) for members in found.values()]
    assert sum(len(m) for m in found.values()) == len(texts)
    assert max(loads) - min(loads) <= 0.011 * sum(loads) / 7
    places = defaultdict(set)
    for shard, members in found.items():
        for row in members:
            places[row["text"]].add(shard)
    assert all(len(shards) == 1 for shards in places.values())


def test_a_text_of_a_third_of_all_rows_is_dealt_out(spark):
    rows = spark.range(6_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("copy")).otherwise(F.col("id").cast("string")).alias("text"))
    loads = [sum(r["size"] for r in members) for members in shards_of(rows, 8).values()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 0.02 * sum(loads) / 8


def test_splitters_are_within_the_slack_or_a_single_key(spark):
    rng = random.Random(4)
    sizes = {rng.randrange(1 << 60): rng.randrange(1, 100) for _ in range(3_000)} | {77: 40_000}
    rows = spark.createDataFrame(list(sizes.items()), "key long, size long")
    targets = [sum(sizes.values()) * part / 9 for part in range(1, 9)]
    for target, splitter in zip(targets, find_splitters(rows, targets, 60)):
        below = sum(size for key, size in sizes.items() if key < splitter)
        assert abs(below - target) <= 60 or splitter in (77, 78)


def test_large_units_are_levelled():
    homes, loads = place([(1, 50), (2, 30), (3, 30), (4, 10)], 3)
    assert loads == [50, 40, 30] and homes[1] == 0
    assert room_left(loads, 15) == [0, 2.5, 12.5]
    assert room_left([0, 0], 0) == [0, 0]
