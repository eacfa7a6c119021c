"""Operators that compare rows with each other, against brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelflow.llm.graph import connected_components
from reelflow.llm.mixing import mix_to_targets, rake, reachable_targets, sampling_rates
from reelflow.llm.near_duplicates import Similarity, link_near_duplicates
from reelflow.llm.repeated_passages import remove_repeated_passages
from reelflow.llm.top_k import top_k


def test_large_groups_of_edited_copies_link_as_in_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(60)] = f"e{rng.randrange(400)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[j : j + 2]) for j in range(59)} for t in texts]
    group = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = link_near_duplicates(docs, Similarity(words=2)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == group


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_repeated_passages_as_in_brute_force(spark):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdé ", k=60))
    texts = ["".join(rng.choices("abcdé ", k=rng.randrange(90))) + (passage[rng.randrange(20) :] if i % 3 else "") for i in range(40)] + [None, "aaaa" * 20]
    data = [(t or "").encode() for t in texts]
    length = 20
    uses = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if uses[d[i : i + length]] > 1 for j in range(i, i + length)}
        expected.append(bytes(b for j, b in enumerate(d) if j not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [bytes(r["kept"]) for r in remove_repeated_passages(docs, length).orderBy("doc_id").collect()] == expected


def test_passages_repeat_between_texts_read_by_different_tasks(spark):
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passages = [words(70) for _ in range(40)]
    rows = [(i, f"{words(40)}{i // 40}{passages[i % 40]}{i // 40}{words(40)}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many tasks as for large tables
    try:
        found = remove_repeated_passages(docs).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [bytes(r["kept"]).decode() for r in found] == [text.replace(passages[i % 40], "") for i, text in rows]


def test_top_k_skips_unusable_vectors_and_breaks_ties(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 9.0]), (3, [0.5, -9.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [0.25, 0.0]), (8, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(vectors, vectors.where("vec_id = 1"), 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 128 * 256), (3, 128 * 256)]


def test_raking_meets_all_marginals(spark):
    cells = spark.createDataFrame([(s, l, "t", 10 + 7 * i) for i, (s, l) in enumerate((s, l) for s in "ab" for l in "xyz")], "source string, lang string, topic string, tokens long")
    targets = spark.createDataFrame([("source", "a", 0.7), ("source", "b", 0.3), ("lang", "x", 0.2), ("lang", "y", 0.3), ("lang", "z", 0.5), ("topic", "t", 1.0)], "dimension string, value string, share double")
    fitted = rake(cells, targets)
    for dimension, value, share in (("source", "a", 0.7), ("lang", "z", 0.5)):
        assert abs(fitted.where(F.col(dimension) == value).agg(F.sum("weight")).first()[0] - share) < 0.002


def test_sample_has_the_target_shares(spark):
    rows = [(i, "word " * 200, "ab"[i % 10 == 0], "xyz"[min(i % 7, 2)]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    wanted = {("source", "a"): 0.5, ("source", "b"): 0.5, ("lang", "x"): 0.3, ("lang", "y"): 0.3, ("lang", "z"): 0.4}
    targets = spark.createDataFrame([(*k, v) for k, v in wanted.items()], "dimension string, value string, share double")
    cells = docs.groupBy("source", "lang", F.lit("prose").alias("topic")).agg(F.sum(F.lit(250)).alias("tokens"))
    reachable = {(r["dimension"], r["value"]): r["share"] for r in reachable_targets(cells).collect()}
    for given, shares in ((targets, wanted), (None, reachable)):
        kept = [r for r in mix_to_targets(docs, given).collect() if r["kept"]]
        for (dimension, value), share in shares.items():
            assert abs(sum(r[dimension] == value for r in kept) / len(kept) - share) < 0.04


def test_top_k_ranks_repeated_ids_once(spark):
    rows = [(1, [1.0, 0.0])] + [(2, [9.0, 0.0])] * 40 + [(i, [9.0 - i / 4, 1.0]) for i in range(3, 30)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_k(vectors, vectors.where("vec_id = 1"), 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [2, 3, 4, 5, 6]


def test_sampling_rates_do_not_depend_on_the_size(spark):
    for size in (1, 10**13):
        cells = spark.createDataFrame([(s, "x", "t", n * size) for s, n in (("a", 900), ("b", 90), ("c", 10))], "source string, lang string, topic string, tokens long")
        kept = sampling_rates(cells, None, 0.8).agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0]
        assert abs(kept - 0.8) < 0.001
