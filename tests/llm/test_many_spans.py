"""Texts with more spans than are folded together at once."""

import re

import pytest

from reelflow.llm.pii import find_personal_data, mask_personal_data
from reelflow.llm.spans import BLOCK


@pytest.mark.parametrize("count", [1, BLOCK - 1, BLOCK, BLOCK + 1, 5_000])
def test_every_address_is_found_and_masked(spark, count):
    """Made-up addresses, every third one beside a phone number that begins
    inside it, so that overlapping spans are masked together."""
    text = "é ".join(f"mail user{i}+{'49301234567' if i % 3 == 0 else ''}@mail.example now" for i in range(count))
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    row = mask_personal_data(spark, docs, "").first()
    expected = re.sub(r"user[0-9]+\+[0-9]*@mail\.example", "<email>", text)
    assert (row["text"], row["n_chars"]) == (expected, len(expected))
    places = [(m.start(), m.end()) for m in re.finditer(r"user[0-9]+\+[0-9]*@mail\.example", text)]
    assert [(s["start"], s["end"]) for s in find_personal_data(docs).first()["pii"] if s["kind"] == "email"] == places
