"""Remove long passages that occur more than once, exactly and everywhere.

Every string of 400 bytes contains an anchor: the 200 bytes in it with the
smallest hash.  Equal strings have equal anchors at equal places, so a string
can only repeat where its anchor does, and strings that share an anchor in
one text form a run that is looked at as a whole.  Runs with equal bytes
repeat entirely.  The others of an anchor are aligned at it and compared by a
column-wise construction: one symbol of every run is inserted in each round,
which updates the runs' order by their reversed text (their Burrows-Wheeler
order) and the common part of neighbours.  A common part of 400 bytes is a
repeat.  Only the order and the common parts of the current column are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.llm.membership import may_contain, membership
from reelflow.llm.text import joined_bytes, mix, rolling, signed, slices, span_hashes
from reelflow.operators.tables import materialize

#: Runs of one anchor that are compared together.  Those of an anchor with
#: more are cut into single strings, for which equal hashes decide.
TOGETHER = 2_000
_PLACE = np.uint64((1 << 26) - 1)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of consecutive strings with one anchor: where the run begins in
    ``data``, its number of strings, its row, the anchor's hash and its
    distance from the beginning (``lead``), and an id of the run's bytes."""
    size = length // 2
    width = length - size + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return dict(start=none, strings=none, row=none, anchor=none.view(np.uint64), lead=none, run_id=none.view(np.uint64), sums=rolling(data))
    sums = rolling(data)
    places = np.arange(len(data) - size + 1)
    hashes = span_hashes(sums, places, places + size)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Hash first, then place within the text, so that the first of equals wins.
    keys = (hashes & ~_PLACE) | ((places - offsets[rows[places]]).astype(np.uint64) & _PLACE)
    padded = np.full(-(-len(keys) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(keys)] = keys
    table = padded.reshape(-1, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    starts = starts[starts + length <= offsets[1:][rows[starts]]]
    lowest = np.minimum(backward[starts], forward[starts + width - 1])
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    start, strings = starts[first], np.diff(np.append(first, len(starts)))
    low = (lowest[first] & _PLACE).astype(np.int64)
    relative = start - offsets[rows[start]]
    lead = (low - relative) & int(_PLACE)
    anchor = hashes[start + lead]
    shape = (lead * (width + 1) + strings).astype(np.uint64)
    return dict(start=start, strings=strings, row=rows[start], anchor=anchor, lead=lead, run_id=mix(span_hashes(sums, start, start + strings + length - 1) + mix(shape)), sums=sums)


def repeats_among_aligned(texts: np.ndarray, length: int) -> np.ndarray:
    """For every row and column of a byte matrix, whether the ``length``
    bytes from there on also stand in another row at the same column.

    The rows stay sorted by their text up to the current column, read
    backwards; ``since`` is the column from which a row equals the one before
    it.  A column costs one stable sort by its symbol."""
    rows, columns = texts.shape
    found = np.zeros((rows, max(0, columns - length + 1)), bool)
    order, since = np.arange(rows), np.zeros(rows, np.int64)
    if rows:
        since[0] = columns + 1
    for column in range(columns):
        symbols = texts[order, column]
        sort = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=256)
        updated, at = np.empty_like(since), 0
        for count in counts[counts > 0]:
            same = sort[at : at + count]
            updated[at] = column + 1
            if count > 1:
                # From a row to the next of its symbol, the shortest common part counts.
                updated[at + 1 : at + count] = np.maximum.reduceat(since, same[:-1] + 1) if same[-1] + 1 == rows else np.maximum.reduceat(since, np.append(same[:-1] + 1, same[-1] + 1))[:-1]
            at += count
        order, since = order[sort], updated
        begin = column - length + 1
        if begin >= 0:
            equal = since <= begin
            equal[:-1] |= since[1:] <= begin
            found[order[equal], begin] = True
    return found


def _compare(runs: list[tuple], length: int) -> Iterator[tuple]:
    """(document, first, last + 1) of the repeated strings of some anchors."""
    reach = length - length // 2
    texts = np.full((len(runs), length + reach), 255, np.uint8)  # 255 is in no UTF-8 text
    for row, (_, _, _, lead, _, data) in enumerate(runs):
        texts[row, reach - lead : reach - lead + len(data)] = np.frombuffer(data, np.uint8)
    found = repeats_among_aligned(texts, length)
    for row, (_, document, start, lead, strings, _) in enumerate(runs):
        own = np.zeros(strings + 2, np.int8)
        own[1:-1] = found[row, reach - lead : reach - lead + strings]
        edges = np.flatnonzero(np.diff(own))
        for first, last in zip(edges[::2], edges[1::2]):
            yield document, start + int(first), start + int(last)


def repeated_ranges(keyed: DataFrame, length: int) -> DataFrame:
    """Ranges (document, first, last) of starts of strings that repeat.
    ``keyed`` has the columns document (a long) and text."""
    spark = keyed.sparkSession

    def each_run(make, fields: str) -> DataFrame:
        """Apply ``make`` to the runs of pieces of the texts."""
        names = [f.split()[0] for f in fields.split(", ")]

        def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                data, offsets = joined_bytes(part.column("text"))
                runs = _runs(data, offsets, length)
                runs["document"] = part.column("document").to_numpy()[runs["row"]]
                runs["place"] = runs["start"] - offsets[runs["row"]]
                columns = make(runs, data)
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else signed(c) for c in columns], names)

        return keyed.mapInArrow(over, fields)

    def count(runs: dict, data: np.ndarray) -> list:
        anchors, counts = np.unique(runs["anchor"], return_counts=True)
        return [anchors, counts]

    again = each_run(count, "anchor long, runs long").groupBy("anchor").agg(F.sum("runs").alias("runs")).where("runs > 1")
    known = spark.sparkContext.broadcast(membership(again, "anchor"))

    def describe(runs: dict, data: np.ndarray) -> list:
        hit = may_contain(known.value, runs["anchor"].view(np.int64))
        return [runs[c][hit] for c in ("document", "place", "strings", "anchor", "run_id")]

    runs = materialize(each_run(describe, "document long, place long, strings long, anchor long, run_id long"))
    distinct = materialize(runs.groupBy("anchor", "run_id").agg(F.count("*").alias("copies"), F.min(F.xxhash64("document", "place")).alias("sample")))
    anchors = distinct.groupBy("anchor").agg(F.count("*").alias("forms"), F.min("copies").alias("fewest")).where("forms > 1 AND fewest = 1")
    anchors = materialize(anchors)

    whole = runs.join(distinct.where("copies > 1").select("anchor", "run_id"), ["anchor", "run_id"])
    ranges = whole.select("document", F.col("place").alias("first"), (F.col("place") + F.col("strings")).alias("last"))

    few = anchors.where(F.col("forms") <= TOGETHER)
    samples = runs.select("document", "place", "anchor", "run_id", F.xxhash64("document", "place").alias("sample")).join(
        distinct.join(few.select("anchor"), "anchor").select("anchor", "run_id", "sample"), ["anchor", "run_id", "sample"]
    )
    # The id of a run's place in Python and SQL alike.
    wanted = spark.sparkContext.broadcast(membership(samples.select(F.col("document").bitwiseXOR(F.col("place")).alias("at")), "at"))

    def fetch(runs: dict, data: np.ndarray) -> list:
        hit = np.flatnonzero(may_contain(wanted.value, runs["document"] ^ runs["place"]))
        texts = [data[s : s + n + length - 1].tobytes() for s, n in zip(runs["start"][hit], runs["strings"][hit])]
        return [runs["anchor"][hit], *(runs[c][hit] for c in ("document", "place", "lead", "strings")), pa.array(texts, pa.binary())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(group: list[tuple]) -> pa.RecordBatch:
            found = list(zip(*_compare(group, length))) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["document", "first", "last"])

        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(group) >= TOGETHER and row[0] != group[-1][0]:
                    yield results(group)
                    group = []
                group.append(row)
        if group:
            yield results(group)

    fetched = each_run(fetch, "anchor long, document long, place long, lead long, strings long, data binary")
    # Runs of one anchor must meet in one task.  Spark drops a repartition by the
    # join's own key and may then read the join's rows back by where they came
    # from, which parts them.  One by a hash of the key stays.
    aligned = fetched.join(few.select("anchor"), "anchor", "left_semi").repartition(F.xxhash64("anchor")).sortWithinPartitions("anchor")
    ranges = ranges.union(aligned.mapInArrow(compare, "document long, first long, last long"))

    crowded = anchors.where(F.col("forms") > TOGETHER).select("anchor")
    if not crowded.isEmpty():
        many = spark.sparkContext.broadcast(membership(crowded, "anchor"))

        def single(runs: dict, data: np.ndarray) -> list:
            hit = np.flatnonzero(may_contain(many.value, runs["anchor"].view(np.int64)))
            strings = runs["strings"][hit]
            step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            begin = np.repeat(runs["start"][hit], strings) + step
            return [np.repeat(runs["document"][hit], strings), np.repeat(runs["place"][hit], strings) + step, span_hashes(runs["sums"], begin, begin + length)]

        strings = each_run(single, "document long, place long, string long")
        twice = strings.groupBy("string").agg(F.count("*").alias("copies")).where("copies > 1").select("string")
        hits = strings.join(twice, "string").select("document", F.col("place").alias("first"), (F.col("place") + 1).alias("last"))
        ranges = ranges.union(hits)
    return ranges


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also
    starts anywhere else in ``docs`` (doc_id, text), the same text included.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and
    ``kept``, the remaining bytes.  Cuts are judged on the texts as given and
    may split a character, so ``kept`` is binary.  Null texts are empty, and
    shorter texts than ``length`` stay whole.  Repeated rows remove each
    other's text.
    """
    if length < 4 or length > 1 << 20:
        raise ValueError("length must be from 4 to 2^20 bytes")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("document", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(keyed.select("document", "text"), length)
    ranges = ranges.groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))  # at most one for each byte of a text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text, found in zip(*(part.column(c) for c in ("doc_id", "text", "ranges"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    first, last = found.values.field("first").to_numpy(), found.values.field("last").to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, last + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return keyed.join(ranges, "document", "left").select("doc_id", "text", "ranges").mapInArrow(cut, fields)


def remove_repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all documents, as a checksum and as ``text``, in which
    a character that a cut went through is replaced by U+FFFD."""
    cut = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.withColumns({"kept_sha256": F.sha2("kept", 256), "text": text}).drop("kept")
