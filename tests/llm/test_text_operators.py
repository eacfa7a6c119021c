"""Operators that look at each text, against plain Python."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from reelflow.llm import  secrets, toxicity
from reelflow.llm.packing import WindowPacker, text_encoder, tokenizer_definition


def test_random_strings_pass_the_battery_and_words_do_not(spark):
    values = ["q7Zt0LxVw3+RbYk9GdPm5HsAe1UfJcN8", "Donaudampfschifffahrtsgesellschaft", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in rows.select(secrets._looks_random(F.col("v"), "base64")).collect()] == [True, False, False]


@pytest.mark.parametrize("sizes", [[5000, 1, 2047, 2048, 300, 7], [1], [], [10] * 700])
def test_packing_places_every_token_once_without_padding(sizes):
    packer = WindowPacker(2048, 4)
    sequences = [s for i, n in enumerate(sizes) for s in packer.place(i, n)] + list(packer.finish())
    placed = sorted((i, at) for s in sequences for i, start, length in s for at in range(start, start + length))
    assert placed == [(i, at) for i, n in enumerate(sizes) for at in range(n)]
    totals = [sum(length for _, _, length in s) for s in sequences]
    assert all(t == 2048 or t & (t - 1) == 0 for t in totals)


def test_new_words_cost_no_python_call_each():
    encode, calls = text_encoder(tokenizer_definition()), []
    text = " ".join(f"w{i:x}q" for i in range(5000))  # words made up for the test
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        encode(text)
    finally:
        sys.setprofile(None)
    assert len(calls) < 100


def test_very_long_blank_runs_are_encoded():
    from tokenizers import Tokenizer

    text = "a" + " " * 1_200_000 + "b"
    expected = Tokenizer.from_str(tokenizer_definition()).encode(text, add_special_tokens=False).ids
    assert text_encoder(tokenizer_definition())(text) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_toxicity_learns_words_and_leaves_clean_texts(spark):
    # Invented insults and filler for the test.
    rows = [(i, " ".join("lorem"[k % 5] + chr(97 + i * k % 23) + chr(97 + i * k % 19) for k in range(1, 9)) + (" you glorp fool" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(900)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.fit_examples(labelled.where("doc_id < 600"), labelled)
    scored = toxicity.score_toxicity(labelled.where("doc_id >= 600"), index).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in scored)
    assert toxicity.fit_examples(labelled.limit(0), labelled).score([], [], 5)[0] == pytest.approx(0.5)


def test_toxicity_learns_from_few_examples(spark):
    # Invented insults and filler for the test.
    def filler(i):
        return " ".join("lorem"[k % 5] + chr(97 + i * k % 23) + chr(97 + i * k % 19) for k in range(1, 9))

    rows = [(i, f"{filler(i)} {'glorp' if i % 12 else 'snarf'} {filler(i + 7)}" if i % 6 == 0 else filler(i), int(i % 6 == 0)) for i in range(72)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(100, f"{filler(101)} glorp {filler(5)}"), (101, f"{filler(50)} snarf"), (102, filler(103))], "doc_id long, text string")
    scored = toxicity.score_toxicity(new, toxicity.fit_examples(labelled, labelled)).orderBy("doc_id").collect()
    assert [r["predicted"] for r in scored] == [1, 1, 0]


def test_clear_random_strings_stay_beside_passing_decoys(spark):
    # Keys and texts are made up for the test.
    draw = random.Random(3)
    drawn = spark.createDataFrame([("".join(draw.choices(secrets.ALPHABETS["base64"][:62], k=24)),) for _ in range(300)], "v string")
    by_distance = [r[0] for r in drawn.withColumn("d", secrets._distance(F.col("v"), "base64")).where(F.col("d") < secrets.REJECT).orderBy("d").collect()]
    clear, doubtful = by_distance[:10], by_distance[-4:]
    texts = [f"see {key}" for key in clear] + [f"{text[:8]} {text[8:16]} {text[16:]} {'z' * 24}" for text in doubtful]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert all(found[i] == ([clear[i]] if i < 10 else []) for i in range(14))


def test_long_strings_are_tested_to_their_end(spark):
    # The key is made up for the test.
    draw = random.Random(5)
    value = "A" * 300 + "".join(draw.choices(secrets.ALPHABETS["base64"], k=600))
    rows = spark.createDataFrame([(value,), ("A" * 900,)], "v string")
    assert [r[0] for r in rows.select(secrets._looks_random(F.col("v"), "base64")).collect()] == [True, False]


def test_each_string_is_prepared_once_for_its_tests(spark):
    rows = spark.createDataFrame([("x",)], "text string").select(secrets._tested(F.col("text")).alias("spans"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # One translation for each alphabet, for the string and for its decoy.
    assert plan.count("translate(") == 2 * len(secrets.ALPHABETS)


def test_distances_of_odd_strings(spark):
    # The key is made up for the test.
    values = [None, "a" * 20, "q7Zt0LxVw3-RbYk9GdPm5HsAe1UfJcN8", "q7Zt0LxVw3+RbYk9GdPm5HsAe1UfJcN8"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    missing, uneven, dashed, plain = [r[0] for r in rows.select(secrets._distance(F.col("v"), "base64")).collect()]
    assert missing is None and uneven > secrets.REJECT >= plain == dashed
