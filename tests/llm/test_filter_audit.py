"""The audit against applying the filters one after another."""

import random
import re
from itertools import permutations

from reelflow.llm.filter_audit import Node, audit_filters, failed_filters, insert, texts_of

SCHEMA = "doc_id long, text string, lang string"
BLANK = "[^\x20\x09-\x0d]+"


def failures(rows):
    """Filters that each row fails, by reading all other rows."""
    for row in rows:
        text = row["text"] or ""
        words = re.findall(BLANK, text)
        repeated = any(
            (other["text"] or "") == text and other["doc_id"] is not None and (row["doc_id"] is None or other["doc_id"] < row["doc_id"]) for other in rows
        )
        yield "".join(
            name
            for name, failed in {
                "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": repeated,
            }.items()
            if failed
        )


def expected_audit(rows, good, toxic):
    failed = list(zip(rows, failures(rows)))
    table, removals = {}, {}
    for part in {row["lang"] or "" for row in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [(row["doc_id"], fails) for row, fails in failed if (row["lang"] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [(i, fails) for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                failing = [fails for _, fails in everyone if name in fails]
                table[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), failing.count(name), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
                removals[part, name] = removals.get((part, name), 0) + len(gone)
    return {(part, order, step): (*counts, removals[part, order[step - 1]]) for (part, order, step), counts in table.items()}


def check(spark, docs, labels):
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in audit_filters(docs, marks).collect()}
    good, toxic = {i for i, quality, _ in labels if quality == 1}, {i for i, _, bad in labels if bad == 1}
    assert found == expected_audit(docs.collect(), good, toxic)


def test_texts_with_long_common_beginnings_and_many_copies(spark):
    rng = random.Random(8)
    texts = ["Terms of use. " * 90 + str(rng.randrange(40)) for _ in range(200)] + ["copy"] * 300 + ["", None, "Terms of use. ", "co", "copy #1"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(rng.randrange(400), text, "en") for text in texts], SCHEMA).repartition(6)
    check(spark, docs, [(i, i % 2, i % 3) for i in range(0, 400, 5)])


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert failed_filters(docs).count() == 0
    check(spark, docs, [(1, 1, 1)])


def test_a_trie_holds_every_text_once():
    rng, root = random.Random(1), Node("")
    texts = ["".join(rng.choices("abé😀", k=rng.randrange(12))) for _ in range(2_000)]
    for number, text in enumerate(texts):
        insert(root, text).rows.append(number)
    held = dict(texts_of(root))
    assert len(held) == len(set(texts)) == len(list(texts_of(root)))
    assert all(texts[number] == text for text, numbers in held.items() for number in numbers)
