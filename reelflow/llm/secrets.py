"""Secrets in text: known forms, and strings that look random.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  Any other long string is put to a battery of randomness tests for
its inferred encoding: chi-squared uniformity over the alphabet, a runs test
and serial correlation.  Short strings pass such tests by luck more often,
so a decoy of the same length, taken from the text before it, is tested with
each string.  The worst of the three results is a string's distance from
random, and each class of lengths gets the widest limit on it within which
decoys are few.  All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.llm.spans import count_kind, find_spans, joined, once

# (password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
# [0-9a-f]+ of 16 or more characters
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

BASE_KINDS = ("assign", "access", "hex")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Standard errors at which one of the three tests rejects, for 1 % together.
REJECT = 2.94
#: Characters tested together; longer strings are tested window by window.
WINDOW = 256
#: Steps to one standard error in which limits are set.
STEPS = 50
#: Lengths by eights, up to one class for 40 and more.
LONGEST_CLASS = 5
MAX_FALSE_SHARE = 0.1


def _encoding(value: Column) -> Column:
    return F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")


def _distance(text: Column, encoding: str) -> Column:
    """The most standard errors by which a test finds that the characters
    aren't drawn evenly and independently from the encoding's alphabet."""
    return once(F.translate(text, "-_", "+/"), lambda chars: _distance_from(chars, ALPHABETS[encoding]))


def _distance_from(text: Column, alphabet: str) -> Column:
    """The distance of a text that is read once for every character of the
    alphabet, so it should be a plain value, not an expression."""
    size = len(alphabet)
    n = F.length(text).cast("double")
    squares = F.aggregate(F.lit(list(alphabet)), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(text, c, F.lit(""))), F.lit(2.0)))
    free = size - 1
    uniform = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("high"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("products"))

    def step(state: Column, char: Column) -> Column:
        now = F.instr(F.lit(alphabet), char).cast("double") - (size + 1) / 2
        first = state["last"].isNull()
        return F.struct(
            now.alias("last"),
            (state["high"] + F.when(now > 0, 1.0).otherwise(0.0)).alias("high"),
            (state["changes"] + F.when(~first & ((now > 0) != (state["last"] > 0)), 1.0).otherwise(0.0)).alias("changes"),
            (state["products"] + F.when(first, 0.0).otherwise(now * state["last"])).alias("products"),
        )

    def worst(state: Column) -> Column:
        high, low = state["high"], n - state["high"]
        expected = 2 * high * low / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        serial = state["products"] / ((size * size - 1) / 12) / F.sqrt(n - 1)
        return F.greatest(F.abs(state["changes"] - expected) / spread, F.abs(serial))

    # Most strings are uneven, which is cheaper to see than the rest.
    ordered = F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), start, step, worst)
    return once(uniform, lambda u: F.when(u <= REJECT, F.greatest(u, ordered)).otherwise(u))


def _least_distance(value: Column, encoding: str) -> Column:
    """The distance of the most random window; windows cover the string."""
    last = F.greatest(F.length(value) - (WINDOW - 1), F.lit(1))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(1), last, F.lit(WINDOW)), F.array(last)))
    return F.array_min(F.transform(starts, lambda at: _distance(F.substr(value, at, F.lit(WINDOW)), encoding)))


def _looks_random(value: Column, encoding: str) -> Column:
    """True when no test rejects some window of the string."""
    return _least_distance(value, encoding) <= REJECT


def _step(value: Column, encoding: Column) -> Column:
    """The distance in whole steps; null when a test rejects the string."""
    distance = F.lit(None).cast("double")
    for name in ALPHABETS:
        distance = F.when(encoding == name, _least_distance(value, name)).otherwise(distance)
    return F.transform(F.array(distance), lambda d: F.when(d <= REJECT, F.ceil(F.greatest(d, F.lit(0.0)) * STEPS)))[0]


def _tested(text: Column) -> Column:
    """Long strings of letters and digits that pass the battery or whose
    decoys do, with their class of encoding and length."""
    spans = find_spans(text, "random", OPAQUE, text.rlike("[A-Za-z0-9+/_-]{20}"))

    def test(span: Column) -> Column:
        encoding, length = _encoding(span["value"]), F.least(F.length(span["value"]), F.lit(8 * LONGEST_CLASS))
        decoy = F.right(F.regexp_replace(span["before"], "[^A-Za-z0-9]", ""), length)
        decoy_step = once(decoy, lambda d: F.when(F.length(d) >= 16, _step(d, encoding)))
        return F.struct(
            *[span[f].alias(f) for f in ("kind", "start", "end", "value")],
            F.concat_ws(":", encoding, F.floor(length / 8)).alias("class"),
            _step(span["value"], encoding).alias("step"),
            decoy_step.alias("decoy_step"),
        )

    return F.filter(F.transform(spans, test), lambda s: s["step"].isNotNull() | s["decoy_step"].isNotNull())


def class_limits(docs: DataFrame) -> dict[str, int]:
    """For each class of encoding and length, the widest limit within which
    strings of ordinary text are at most a tenth as many as the strings
    found.  There are fewer than 20 classes of 150 steps, whatever the input."""
    tested = docs.select(F.explode(_tested(F.coalesce("text", F.lit("")))).alias("s"))
    sides = F.explode(F.array(*[F.struct(F.col(f"s.{name}").alias("step"), F.lit(weight).alias("decoy")) for name, weight in (("step", 0), ("decoy_step", 1))]))
    counts = tested.select("s.class", sides.alias("side")).where("side.step IS NOT NULL").groupBy("class", "side.step").agg(F.count("*").alias("all"), F.sum("side.decoy").alias("decoys"))
    limits, sums = {}, {}
    for row in sorted(counts.collect(), key=lambda r: r["step"]):
        found, decoys = sums.get(row["class"], (0, 0))
        found, decoys = sums[row["class"]] = found + row["all"] - row["decoys"], decoys + row["decoys"]
        if found and decoys <= MAX_FALSE_SHARE * found:
            limits[row["class"]] = row["step"]
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets`` of spans (kind, start, end, value)
    by position, in code points with the end exclusive.

    Every row of ``docs`` (needs ``text``) stays; an existing column
    ``secrets`` is replaced.  Null and empty texts have none.  A string that
    overlaps a known form isn't reported again as random.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    words = F.contains(lower, F.lit("passw")) | F.contains(lower, F.lit("secret")) | F.contains(lower, F.lit("token")) | F.contains(lower, F.lit("key"))
    assign = find_spans(text, "assign", ASSIGN, words)
    # The value ends the match, so its length follows from the separator.
    assign = F.filter(assign, lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    access = F.filter(find_spans(text, "access", ACCESS, F.contains(text, F.lit("AKIA"))), lambda s: F.length(s["value"]) >= 18)
    found = F.concat(assign, access, find_spans(text, "hex", HEX, text.rlike("[0-9a-f]{16}")))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(*[s[f].alias(f) for f in ("start", "kind", "end", "value")]))
    limits = class_limits(docs)
    rank = {kind: i for i, kind in enumerate((*BASE_KINDS, "random"))}
    result = docs.withColumn("secrets", plain(found))
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        likely = F.filter(_tested(text), lambda s: F.coalesce(s["step"] <= F.element_at(limit, s["class"]), F.lit(False)))
        apart = F.filter(plain(likely), lambda s: ~F.exists("secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        result = result.withColumn("secrets", F.concat("secrets", apart))
    order = lambda s: F.element_at(F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]), s["kind"])
    keyed = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), order(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    return result.withColumn("secrets", F.transform(F.array_sort(keyed), lambda s: F.struct(*[s[f].alias(f) for f in ("kind", "start", "end", "value")])))


def find_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents, with a checksum of the
    spans of the three known forms."""
    docs = find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    counts = [count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
