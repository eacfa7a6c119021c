"""The manifest against trees built level by level in plain Python."""

import zlib
from collections import Counter
from hashlib import sha256

from reelflow.llm.merkle import digest, fold, manifest, tampered_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def leaf_of(row, added=0):
    n_chars = None if row["n_chars"] is None else row["n_chars"] + added
    fields = [row["doc_id"], row["source"], row["lang"], n_chars, row["text"]]
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree_of(nodes):
    """The head and, for every leaf, (position, siblings) of each level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 2):
            run = nodes[first : first + 2]
            for position, members in enumerate(under[first : first + 2]):
                for member in members:
                    paths[member].append((position, run[:position] + run[position + 1 :]))
        nodes, under = (
            [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)],
            [sum(under[i : i + 2], []) for i in range(0, len(under), 2)],
        )
    return nodes[0], paths


def expected_rows(rows):
    languages = sorted({r["lang"] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))) for lang in languages]
    trees = [tree_of([leaf_of(r) for r in group]) for group in members]
    root, upper = tree_of([head for head, _ in trees])
    for group, (head, paths), above in zip(members, trees, upper):
        for row, path in zip(group, paths):
            changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            folded = leaf_of(row, int(changed))
            for position, others in path + above:
                folded = digest(*others[:position], folded, *others[position:])
            siblings = "".join(other for _, others in path + above for other in others)
            yield row["doc_id"], leaf_of(row), head, root, sha256(siblings.encode()).hexdigest(), folded, folded == root


def check(docs):
    assert Counter(map(tuple, tampered_manifest(docs).collect())) == Counter(expected_rows(docs.collect()))


def test_trees_of_several_blocks_and_many_languages(spark):
    rows = [(i * 3, f"text {i}", "a" if i % 9 else f"é{i % 700}", None, i if i % 5 else None) for i in range(5_000)]
    check(spark.createDataFrame(rows, SCHEMA).repartition(7))


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(2**60 + 1, "only", None, None, 4)], SCHEMA)
    row = manifest(docs).first()
    assert row["doc_id"] == 2**60 + 1 and row["leaf"] == row["subroot"] == row["root"] and row["path"] == [] and row["verified"]


def test_no_rows_give_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_folding_puts_neighbours_on_their_side():
    assert fold("b", ["<a", "", ">c"]) == digest(digest(digest("a", "b")), "c")
