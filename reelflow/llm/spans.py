"""Spans of pattern matches in text, as built-in column expressions.

Spark returns what a pattern matched, but not where.  Splitting at the same
pattern gives the text between the matches, so the running sum of both
lengths is each match's place in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What every span holds; ``before`` is the text shortly before it.
CONTEXT_CHARS = 48
#: Items that are folded together before their results are added to the rest.
BLOCK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once, even if it is used
    for every element of an array."""
    return F.transform(F.array(value), use)[0]


def fold_in_blocks(items: Column, empty: Column, fold: Callable[[Column, Column, Callable], Column]) -> Column:
    """Fold an array from left to right into (``at``, ``blocks``): a place in
    the text and the results so far, one for each block of items.

    Adding to an array or text copies it, so folding thousands of items one by
    one would take time with the square of their number.  ``fold`` takes the
    block's items, its first state (``at``, ``made``: ``empty``) and the
    function to finish with.
    """
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    first = F.struct(F.lit(0).alias("at"), F.array_repeat(empty, 0).alias("blocks"))

    def add_block(state: Column, start: Column) -> Column:
        def finish(done: Column) -> Column:
            return F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["made"])).alias("blocks"))

        return fold(F.slice(items, start, F.lit(BLOCK)), F.struct(state["at"].alias("at"), empty.alias("made")), finish)

    return F.aggregate(starts, first, add_block)


def find_spans(text: Column, kind: str, pattern: str, present: Column, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` as an array of
    structs (kind, start, end, value, before), in order.

    ``present`` is a cheap test that is true for every text holding a match;
    other texts skip the pattern.  ``value`` is the match's ``group``.  The
    pattern must not match the empty string.
    """
    gaps = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def locate(parts: Column, found: Column, values: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                pair["value"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            )
            return F.struct(end.alias("at"), F.concat(state["made"], F.array(span)).alias("made"))

        pairs = F.arrays_zip(F.slice(parts, 1, F.size(found)).alias("gap"), found.alias("match"), values.alias("value"))
        return once(pairs, lambda all_pairs: F.flatten(fold_in_blocks(all_pairs, empty, lambda block, state, finish: F.aggregate(block, state, step, finish))["blocks"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.when(present, locate(gaps, found, values)).otherwise(empty)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
