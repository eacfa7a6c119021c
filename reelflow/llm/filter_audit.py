"""What each quality filter removes, in every order of applying them.

Filters overlap, so what one of them costs depends on those before it.  Every
document gets a mask of the filters that it fails, once.  All orders are then
worked out from the counts of equal masks, without touching a text again.

Whether a text repeats is decided on whole texts by radix tries.  Each task
first sorts out the repeats among its own rows, so of a text with very many
copies only one row per task moves on.  Texts that begin alike then meet in
one task, where a trie holds every text once, with its smallest id.  How much
of the beginning counts depends on how many texts share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.llm.documents import read_table
from reelflow.llm.text import slices
from reelflow.operators.tables import materialize

#: Code points of a text that decide where it is compared, shortest first.
PREFIXES = (4, 16, 64, 256, 1024)
#: Text that one trie holds at most, or about so much.
TRIE_BYTES = 1 << 26
REPEATED = "E"
FILTERS = "ABCD" + REPEATED

BLANKS = r"[\x20\x09-\x0D]+"


def rule_failures(text: Column) -> dict[str, Column]:
    """For each filter that looks at one text alone: when a text fails it.
    Too few words, too many repeated words, too many capitals, symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


class Node:
    """A stretch of text, what may follow it, and the rows that end here."""

    __slots__ = ("label", "following", "rows")

    def __init__(self, label: str):
        self.label, self.following, self.rows = label, {}, []


def _shared(label: str, text: str, at: int) -> int:
    """How many code points of ``label`` stand in ``text`` from ``at``; the
    first one does, not all of them do."""
    same, different = 1, len(label)
    while different - same > 1:
        middle = (same + different) // 2
        if text.startswith(label[same:middle], at + same):
            same = middle
        else:
            different = middle
    return same


def insert(root: Node, text: str) -> Node:
    """The node at which ``text`` ends, made if there is none."""
    node, at = root, 0
    while at < len(text):
        below = node.following.get(text[at])
        if below is None:
            below = node.following[text[at]] = Node(text[at:])
        elif not text.startswith(below.label, at):
            size = _shared(below.label, text, at)
            upper = node.following[text[at]] = Node(below.label[:size])
            below.label = below.label[size:]
            upper.following[below.label[0]] = below
            below = upper
        node, at = below, at + len(below.label)
    return node


def texts_of(root: Node) -> Iterator[tuple[str, list]]:
    """Every text in the trie with its rows."""
    waiting = [(root, "")]
    while waiting:
        node, before = waiting.pop()
        text = before + node.label
        if node.rows:
            yield text, node.rows
        waiting.extend((below, text) for below in node.following.values())


def _order(row: tuple) -> tuple:
    return row[0] is None, row[0]


def _sort_out(last: bool):
    """A pass over rows (id, text, part, fails, place, repeated) that finds
    the first ones of each text among a task's rows.  Rows whose fate is
    known go on without text; unless this is the ``last`` pass, first ones
    keep theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, held = Node(""), 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, schema.types)], schema=schema)

        def first_ones() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for text, ending in texts_of(root):
                rows.extend((row[0], None if last else text, *row[1:], False) for row in ending)
                size += len(text) * len(ending)
                if size > 1 << 22 or len(rows) > 10_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            yield batch_of(rows)

        schema = None
        for batch in slices(batches, "text", 1 << 22):
            schema, known = batch.schema, []
            for name, text, *rest, repeated in zip(*[column.to_pylist() for column in batch.columns]):
                if text is None:
                    known.append((name, None, *rest, repeated))
                    continue
                row, node = (name, *rest), insert(root, text)
                if node.rows and _order(row) > _order(node.rows[0]):
                    known.append((name, None, *rest, True))
                    continue
                held += 0 if node.rows else len(text)
                if node.rows and _order(row) < _order(node.rows[0]):
                    known.extend((other[0], None, *other[1:], True) for other in node.rows)
                    node.rows = []
                node.rows.append(row)
            yield batch_of(known)
            if held > TRIE_BYTES and not last:
                yield from first_ones()
                root, held = Node(""), 0
        if schema is not None:
            yield from first_ones()

    return run


def _with_place(rows: DataFrame, partitions: int) -> DataFrame:
    """Add ``place``, equal for texts with the same beginning.  Beginnings
    that hold over half a task's share of all text are told apart by more
    code points, so at most twice as many rows as tasks are broadcast."""
    size = F.octet_length("text")
    limit = (rows.agg(F.sum(size)).first()[0] or 0) / (2 * partitions)
    keyed = rows.withColumn("prefix", F.left("text", F.lit(PREFIXES[0])))
    for length in PREFIXES[1:]:
        crowded = materialize(keyed.groupBy("prefix").agg(F.sum(size).alias("bytes")).where(F.col("bytes") > limit).select("prefix", F.lit(True).alias("crowded")))
        if crowded.isEmpty():
            break
        longer = F.when(F.col("crowded"), F.left("text", F.lit(length))).otherwise(F.col("prefix"))
        keyed = keyed.join(F.broadcast(crowded), "prefix", "left").withColumn("prefix", longer).drop("crowded")
    return keyed.withColumn("place", F.xxhash64("prefix")).drop("prefix")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``fails``: a bit for each
    filter that the document fails, in the order of ``FILTERS``.

    A null text is empty, a null language is the empty string.  A text
    repeats if a smaller id has the same one; a null id is larger than all
    others, and rows that share an id and a text don't repeat each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TRIE_BYTES))
    fails = sum(failure.cast("int") * (1 << FILTERS.index(name)) for name, failure in rule_failures(F.col("text")).items())
    columns = ["doc_id", "text", "part", "fails", "place", "repeated"]
    rows = _with_place(texts, partitions).withColumns({"fails": fails, "repeated": F.lit(False)}).select(columns)
    schema = "doc_id long, text string, part string, fails int, place long, repeated boolean"
    # Rows without text may be sorted out anywhere, so they spread by id.
    place = F.when(F.col("text").isNull(), F.xxhash64("doc_id", "place")).otherwise(F.col("place"))
    met = rows.mapInArrow(_sort_out(last=False), schema).repartition(partitions, place)
    repeats = F.col("repeated").cast("int") * (1 << FILTERS.index(REPEATED))
    return met.mapInArrow(_sort_out(last=True), schema).select("doc_id", "part", (F.col("fails") + repeats).alias("fails"))


def all_orders(counts: DataFrame) -> DataFrame:
    """The effect of each step in every order of the filters, from ``counts``
    (part, fails, rows, good, toxic).  Only masks are expanded, of which a
    part has at most 32."""
    steps = [
        (order := "".join(names), step, name, 1 << FILTERS.index(name), sum(1 << FILTERS.index(n) for n in order[: step - 1]))
        for names in permutations(FILTERS) for step, name in enumerate(names, 1)
    ]
    listed = ",".join(f"('{order}',{step},'{name}',{bit},{before})" for order, step, name, bit, before in steps)
    struct = "array<struct<filter_order:string,step:int,filter:string,bit:int,before:int>>"
    each = counts.select("*", F.inline(F.expr(f"cast(array({listed}) as {struct})")))
    now, earlier = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, column: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        each.groupBy("part", "filter_order", "step", "filter")
        .agg(
            total(~now & ~earlier).alias("kept"), total(now & ~earlier).alias("removed"), total(now & earlier).alias("redundant"),
            total(F.col("fails") == F.col("bit")).alias("unique_fails"),
            total(now & ~earlier, "good").alias("good_lost"), total(now & ~earlier, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .drop("filter")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step: what the
    step keeps and removes, what earlier steps had removed already, what no
    other filter would remove, how many good and toxic documents go, and the
    filter's removals summed over all orders (``shapley``).

    ``labels`` may be missing for some documents or repeat: a document is
    good or toxic if any row says so.  Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (
        failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
        .agg(F.count("*").alias("rows"), *[F.coalesce(F.sum(mark), F.lit(0)).alias(mark) for mark in ("good", "toxic")])
    )
    return all_orders(counts)


def audit_filters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
