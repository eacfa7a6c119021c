"""Operators on the odd tables against plain Python versions of their rules."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from reelflow.llm import fingerprints, language_model, pii, secrets, top_k

WORD = "[^\x20\x09-\x0d]+"


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_of(m[0])) <= 19 and luhn(digits_of(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_of(m[0])) <= 15),
}
SECRETS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


@pytest.mark.parametrize("job, rules, by_kind", [(pii.find_personal_data_job, PERSONAL, True), (secrets.find_secrets_job, SECRETS, False)])
def test_spans(spark, source, texts, job, rules, by_kind):
    for row in job(spark, source).collect():
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, valid)) in enumerate(rules.items())
                 for m in re.finditer(pattern, texts[row["doc_id"]]) if valid(m)]
        if not by_kind:
            spans.sort()
        names = [span for _, _, span in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(row["spans"].split(",") if row["spans"] else [])
        assert all(row[f"n_{kind}"] >= sum(n.startswith(kind + ":") for n in names) for kind in rules)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_base_scores(spark, source, texts):
    tokens = {i: [*re.findall(WORD, lower(text)), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(token for i, words in tokens.items() if not held_out[i] for token in words)
    total = sum(counts.values())
    for row in language_model.score_texts_job(spark, source).collect():
        words = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held_out[row["doc_id"]], len(words), total)
        assert row["n_known"] == sum(word in counts for word in words)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)


def test_nearest_vectors(spark, source):
    stored = {r["vec_id"]: r for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()}
    column = next(name for name, value in next(iter(stored.values())).asDict().items() if isinstance(value, list))
    usable = {i: r[column] for i, r in stored.items() if r[column] is not None and all(x is not None and math.isfinite(x) for x in r[column])}
    whole = {i: [math.floor(256 * x) for x in vector] for i, vector in usable.items()}
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.top_k_job(spark, source).collect()}
    expected = {}
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert found == expected


def test_edited_texts(spark, source, texts):
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    by_text = {}
    for row in fingerprints.fingerprints_job(spark, source).collect():
        text, other = texts[row["doc_id"]], texts[following[row["doc_id"]]]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row["fingerprint"]) == row["fingerprint"]
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
