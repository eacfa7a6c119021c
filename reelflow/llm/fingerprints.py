"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last seven bytes decides where a chunk ends, so an edit only
changes the chunks around it.  Each chunk adds one character to a signature
of at most 64; the block size that sets the chunks' length follows from the
text.  Two fingerprints are compared by the edit distance of signatures made
at the same block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.llm.text import joined_bytes, rolling, span_hashes

WINDOW = 7
LONGEST = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprint_texts(texts: list[str]) -> list[str]:
    """``block size:signature:signature at twice the size`` of each text."""
    data, offsets = joined_bytes(pa.array(texts, pa.large_string()))
    sums = rolling(data)
    ends = np.arange(1, len(data) + 1)
    context = span_hashes(sums, np.maximum(ends - WINDOW, 0), ends)
    cuts, owners, blocks = [], [], []
    for start, end in zip(offsets[:-1], offsets[1:]):
        # Contexts that reach into the text before are no context of this one.
        own = context[min(start + WINDOW - 1, end) : end]
        shift = min(start + WINDOW - 1, end) + 1
        size = 1 << max(2, int((end - start) // 48).bit_length())
        found = np.flatnonzero((own & np.uint64(size - 1)) == 0)
        while len(found) < LONGEST // 4 and size > 4:
            size //= 2
            found = np.flatnonzero((own & np.uint64(size - 1)) == 0)
        while len(found) >= LONGEST:
            size *= 2
            found = found[(own[found] & np.uint64(size - 1)) == 0]
        blocks.append(size)
        for places in (found, found[(own[found] & np.uint64(2 * size - 1)) == 0]):
            places = places + shift
            if end > start and (not len(places) or places[-1] < end):
                places = np.append(places, end)
            cuts.append(places)
            owners.append(np.concatenate([[start], places[:-1]]) if len(places) else places)
    lengths = np.cumsum([0, *map(len, cuts)])
    chunks = span_hashes(sums, np.concatenate(owners).astype(np.int64), np.concatenate(cuts).astype(np.int64)) if cuts else np.zeros(0, np.uint64)
    letters = _ALPHABET[(chunks >> np.uint64(58)).astype(np.int64)].tobytes().decode("ascii")
    parts = [letters[a:b] for a, b in zip(lengths[:-1], lengths[1:])]
    return [f"{size}:{one}:{two}" for size, one, two in zip(blocks, parts[::2], parts[1::2])]


def edit_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Edit distance of each pair of signatures, for all pairs at once: one
    bit for each character, one step for each column of the longer matrix."""
    if not pairs:
        return np.zeros(0, np.int64)

    def matrix(side: int, filler: int) -> tuple[np.ndarray, np.ndarray]:
        padded = b"".join(p[side].encode("ascii").ljust(LONGEST, bytes([filler])) for p in pairs)
        return np.frombuffer(padded, np.uint8).reshape(-1, LONGEST), np.array([len(p[side]) for p in pairs])

    (rows, height), (columns, width) = matrix(0, 0), matrix(1, 1)
    one, last = np.uint64(1), (np.maximum(height, 1) - 1).astype(np.uint64)
    up, down = np.full(len(pairs), 2**64 - 1, np.uint64), np.zeros(len(pairs), np.uint64)
    distance = height.copy()
    for j in range(int(width.max())):
        same = np.packbits(rows == columns[:, j : j + 1], axis=1, bitorder="little").view(np.uint64).ravel()
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        plus, minus = down | ~(horizontal | up), up & horizontal
        step = ((plus >> last) & one).astype(np.int64) - ((minus >> last) & one).astype(np.int64)
        distance += np.where(j < width, step, 0)
        plus, minus = (plus << one) | one, minus << one
        up, down = minus | ~(vertical | plus), plus & vertical
    return np.where(height == 0, width, distance)


def likeness(pairs: list[tuple[str, str]]) -> np.ndarray:
    """From 0 (nothing in common, or too different in length) to 1 (equal)."""
    compared, owner = [], []
    for i, (x, y) in enumerate(pairs):
        (a, a1, a2), (b, b1, b2) = x.split(":"), y.split(":")
        a, b = int(a), int(b)
        options = [(a1, b1), (a2, b2)] if a == b else [(a2, b1)] if 2 * a == b else [(a1, b2)] if a == 2 * b else []
        compared += options
        owner += [i] * len(options)
    longest = np.array([max(len(a), len(b), 1) for a, b in compared])
    scores = np.zeros(len(pairs))
    if compared:
        np.maximum.at(scores, owner, 1 - edit_distances(compared) / longest)
    return np.where([x == y for x, y in pairs], 1.0, scores)


def _place(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``."""
    if not bounds:
        return F.lit(0)
    table, jumps = F.lit(bounds), [1 << k for k in reversed(range(len(bounds).bit_length()))]

    def search(at: Column, jump: Column) -> Column:
        ahead = at + jump
        return F.when((ahead <= len(bounds)) & (F.element_at(table, F.least(ahead, F.lit(len(bounds)))) <= value), ahead).otherwise(at)

    return F.aggregate(F.lit(jumps), F.lit(0), search)


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) dealt to partitions by id and sorted within
    each by falling id, with a last row (``borrowed``) that repeats the first
    document of the partition after it; after the last comes the first.

    Texts move once.  Only one id for each partition reaches the driver.
    Rows with one id follow each other by text; rows without an id come last.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(2**63))).alias("place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.percentile_approx("place", F.lit([i / parts for i in range(1, parts)]), F.lit(100 * parts)) if parts > 1 else F.lit(None)
    bounds = sorted(set(docs.agg(shares).first()[0] or []))
    docs = docs.withColumn("part", _place(F.col("place"), bounds))
    heads = sorted((r["part"], r["head"]) for r in docs.groupBy("part").agg(F.max("place").alias("head")).collect())
    if not heads:
        return docs.select("doc_id", "text", F.lit(False).alias("borrowed"))
    receiver = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    first = docs.where(F.col("place").isin(list(receiver))).groupBy("place").agg(F.min("text").alias("text"))
    to_part = F.element_at(F.create_map(*[F.lit(x) for pair in receiver.items() for x in pair]), F.col("place"))
    borrowed = first.select(F.lit(None).cast("long").alias("doc_id"), "text", "place", to_part.alias("part"), F.lit(True).alias("borrowed"))
    return (
        docs.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
        .repartitionById(len(bounds) + 1, F.col("part").cast("int"))
        .sortWithinPartitions("borrowed", F.desc("place"), "text")
        .select("doc_id", "text", "borrowed")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, whose last third is
    replaced by the beginning of the next document by falling id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document).  Null texts count as empty; an empty table gives no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0

        def results() -> pa.RecordBatch:
            ids, texts = zip(*((i, t) for i, t, _ in waiting))
            edited = []
            for text, after in zip(texts, texts[1:]):
                third = len(text) // 3
                edited.append(text[: len(text) - third] + after[:third])
            prints, edited_prints = fingerprint_texts(list(texts)), fingerprint_texts(edited)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[:-1], pa.int64()),
                    pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(prints[:-1], pa.string()),
                    pa.array(edited_prints, pa.string()),
                    pa.array(likeness(list(zip(prints, edited_prints)))),
                    pa.array(likeness(list(zip(prints, prints[1:])))),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("doc_id", "text", "borrowed"))):
                waiting.append(tuple(v.as_py() for v in row))
                size += len(waiting[-1][1])
                if size > 1 << 20 and len(waiting) > 1:
                    yield results()
                    del waiting[:-1]
                    size = len(waiting[0][1])
        if len(waiting) > 1:
            yield results()

    fields = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_document(docs).mapInArrow(compare, fields)


def fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited texts."""
    return compare_with_edited(read_table(spark, source_dir, "documents"))
