"""Personal data in text: patterns, checksums and context words.

Regular expressions propose spans; Luhn and mod-97 checksums and value
ranges confirm them; nearby words raise or lower each span's score.  All of
it is built-in column expressions, and rows never leave the JVM.

Patterns use possessive quantifiers and begin only where a run of their
characters begins (or where the last match ended), so that long runs cost
one pass instead of one per character.  They match what the plain forms in
the comments match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.llm.spans import count_kind, find_spans, fold_in_blocks, joined, once

# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# [0-9]([\x20-]?[0-9])+
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

BASE_KINDS = ("email", "ip", "card", "phone")

#: Words shortly before a span that make its kind likelier.
CONTEXT_WORDS = {
    "email": "mail|contact|write|schreib|courriel|correo",
    "ip": "ip|host|server|address|adresse|login",
    "card": "card|visa|credit|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|fax|mobile|anruf|llam",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
#: Words that speak for an example or a technical number instead.
DOUBT_WORDS = "example|sample|version|isbn|order|serial|test"


def _mod_97(iban: Column) -> Column:
    """Remainder of an account number by the ISO 7064 rule: the first four
    characters go to the end and letters count from 10."""
    plain = F.translate(iban, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    digits = F.transform(F.split(moved, ""), lambda c: F.when(c.rlike("[0-9]"), c).otherwise((F.ascii(c) - 55).cast("string")))
    return F.aggregate(
        F.split(F.array_join(digits, ""), ""),
        F.lit(0),
        lambda left, digit: F.when(digit == "", left).otherwise((left * 10 + digit.cast("int")) % 97),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def personal_spans(text: Column) -> dict[str, Column]:
    """Confirmed spans of each kind, in order, as arrays of structs (kind,
    start, end, value, before).  Positions count code points, and the end is
    exclusive.  A null text has none."""
    text = F.coalesce(text, F.lit(""))
    digit = text.rlike("[0-9]")
    found = {
        "email": find_spans(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        "ip": find_spans(text, "ip", IP, text.rlike(r"[0-9]\.[0-9]")),
        "card": find_spans(text, "card", CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")),
        "phone": find_spans(text, "phone", PHONE, F.contains(text, F.lit("+")) & digit),
        "iban": find_spans(text, "iban", IBAN, text.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}")),
    }
    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    found["ip"] = F.filter(found["ip"], lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(small)))
    found["card"] = F.filter(found["card"], lambda s: _is_card(s["value"]))
    found["phone"] = F.filter(found["phone"], lambda s: F.length(_digits(s["value"])).between(9, 15))
    found["iban"] = F.filter(found["iban"], lambda s: _mod_97(s["value"]) == 1)
    return found


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn checksum is right."""
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def _scored(spans: Column, kind: str) -> Column:
    """Each span with a score: 0.6 for the pattern, more for a checksum and
    for a fitting word before it, less for a word that speaks against it."""
    checked = 0.25 if kind in ("card", "iban") else 0.1

    def score(span: Column) -> Column:
        before = F.lower(span["before"])
        context = F.when(before.rlike(CONTEXT_WORDS[kind]), 0.15).otherwise(0.0)
        doubt = F.when(before.rlike(DOUBT_WORDS), 0.3).otherwise(0.0)
        return F.round(F.lit(0.6 + checked) + context - doubt, 2)

    return F.transform(
        spans,
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), score(s).alias("score")),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``pii`` of spans: kind, start, end, value and
    score, by kind and then position.

    Every row of ``docs`` (needs ``text``) stays, with its other columns; an
    existing column ``pii`` is replaced.  Null and empty texts have no spans.
    """
    spans = personal_spans(F.col("text"))
    return docs.withColumn("pii", F.concat(*[_scored(s, kind) for kind, s in spans.items()]))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All rows of ``docs`` with personal data replaced by its kind in angle
    brackets; clean texts stay as they are and ``n_chars`` follows the text.
    Spans that overlap an earlier one are masked with it."""
    columns = docs.columns
    text = F.col("text")
    # Of spans with one start, the longest comes first.
    places = F.transform("pii", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind")))
    found = find_personal_data(docs).withColumn("_spans", F.array_sort(places))

    def mask_block(spans: Column, first: Column, finish) -> Column:
        """Mask some spans, looking only at the stretch of text they lie in."""
        stretch = F.substring(text, first["at"] + 1, F.array_max(F.transform(spans, lambda s: -s["end"])) - first["at"])

        def mask(so_far: Column, span: Column, stretch: Column) -> Column:
            kept = F.substring(stretch, so_far["at"] - first["at"] + 1, span["start"] - so_far["at"])
            return F.when(span["start"] < so_far["at"], so_far).otherwise(
                F.struct((-span["end"]).alias("at"), F.concat(so_far["made"], kept, F.lit("<"), span["kind"], F.lit(">")).alias("made"))
            )

        return once(stretch, lambda near: F.aggregate(spans, first, lambda so_far, span: mask(so_far, span, near), finish))

    masked = once(
        fold_in_blocks(F.col("_spans"), F.lit(""), mask_block),
        lambda s: F.concat(F.array_join(s["blocks"], ""), F.substring(text, s["at"] + 1, F.length(text))),
    )
    replaced = F.when(F.size("_spans") > 0, masked).otherwise(text)
    result = found.withColumn("text", replaced)
    if "n_chars" in columns:
        changed = F.when(F.size("_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
        result = result.withColumn("n_chars", changed)
    return result.select(*columns)


def find_personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents, with a checksum
    of the spans of the four base kinds."""
    docs = find_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    counts = [count_kind(F.col("pii"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))
