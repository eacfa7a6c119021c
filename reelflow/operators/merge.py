"""Upsert (MERGE) of keyed deliveries into a table, without a row-level
storage format.

``replay_upserts`` applies any number of ordered deliveries to a target
table with standard MERGE semantics -- update-all on a key match,
insert-all otherwise, nothing deleted -- and returns the resulting table as
one lazy plan, equal to applying the deliveries one after another:

* a key with a NULL part never matches, so such rows are always inserted;
* a matched key takes every value of its source row, NULLs included, in
  every copy the table holds;
* unmatched source rows are inserted, all copies;
* a delivery in which a complete key occurs in two or more source rows and
  is already in the table fails as a whole and changes nothing; later
  deliveries still apply.

How it is computed.  Whether a delivery fails depends only on which
earlier deliveries were applied, so the outcome of every delivery is
decided from a small "conflict edge" set: pairs (delivery with a repeated
key, earlier delivery or the table holding that key).  There are at most
D * (D + 1) such pairs for D deliveries, whatever the data volume; they are
the only thing brought to the driver.  Given the applied deliveries, the
final state of a key is fixed by its first and last appearance: the rows of
its first appearance (in the table, or the first applied delivery) survive
in number, and take the values of its last applied source row if there is
a later one.  That needs one aggregation per key and joins against the
per-key result, which Spark broadcasts when it is small (checked at run
time by adaptive execution) and otherwise shuffles with skew splitting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.tables import EPOCH, materialize

_SEQ = "_delivery"
_FIRST = "_first_delivery"
_LAST = "_last_delivery"
_LATEST = "_latest_row"


@dataclass
class ReplayOutcome:
    """Per-delivery outcome of a replay, in delivery order."""

    deliveries: list = field(default_factory=list)
    status: dict = field(default_factory=dict)
    source_rows: dict = field(default_factory=dict)
    rows_after: dict = field(default_factory=dict)
    rows_before: int = 0

    @property
    def applied(self) -> list:
        return [d for d in self.deliveries if self.status[d] == "loaded"]

    @property
    def failed(self) -> set:
        return {d for d in self.deliveries if self.status[d] == "failed"}

    @property
    def not_applied(self) -> set:
        return {d for d in self.deliveries if self.status[d] != "loaded"}

    def rows(self, table_name: str) -> list[tuple]:
        return [
            (table_name, d, self.status[d], self.source_rows[d], self.rows_after[d])
            for d in self.deliveries
        ]


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def resolve_outcomes(
    deliveries: Sequence,
    repeated_in_table: set,
    repeated_after: dict,
    skipped: set,
) -> dict:
    """Decide each delivery's status, in order.

    ``repeated_in_table``: deliveries with a repeated key already in the table.
    ``repeated_after``: delivery -> earlier deliveries sharing one of its
    repeated keys.  A delivery fails when one of those was applied.
    """
    status = {}
    applied: set = set()
    for delivery in deliveries:
        if delivery in skipped:
            status[delivery] = "skipped"
        elif delivery in repeated_in_table or applied & repeated_after.get(delivery, set()):
            status[delivery] = "failed"
        else:
            status[delivery] = "loaded"
            applied.add(delivery)
    return status


def to_micros(instant: dt.datetime) -> int:
    """Microseconds since 1970 of an instant; one without a zone is local."""
    return (instant.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def from_micros(micros: int) -> dt.datetime:
    """The instant, in UTC."""
    return EPOCH + dt.timedelta(microseconds=micros)


def replay_upserts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_column: str = "delivered_at",
    skipped: Iterable = (),
    deliveries: Iterable = (),
) -> tuple[DataFrame, ReplayOutcome]:
    """Apply the deliveries of ``source`` (one per ``order_column`` value,
    ascending) to ``target``; return the resulting table and the outcomes.

    ``source`` must hold the target's columns (matched by name, extra ones
    ignored) plus ``order_column``.  Deliveries listed in ``skipped`` are
    reported as skipped and not applied; ``deliveries`` adds deliveries to
    report that may have no rows in this source (an empty merge loads).  Runs a few small actions to
    decide the outcomes; the returned table is lazy.
    """
    columns = target.columns
    keys = list(keys)
    # Deliveries travel as microseconds: a local clock repeats an hour a year.
    skipped = {to_micros(d) for d in skipped}
    src = materialize(source.select(*[F.col(c) for c in columns], F.unix_micros(order_column).alias(_SEQ)))

    active = src.where(~F.col(_SEQ).isin(list(skipped))) if skipped else src
    keyed = active.where(~_any_null(keys))
    target_keyed = target.where(~_any_null(keys))

    # One small action gathers the rows offered per delivery and the conflict
    # edges: (delivery with a repeated key, earlier delivery holding it) and
    # (delivery with a repeated key, the table holding it).
    per_delivery = keyed.groupBy(*keys, _SEQ).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = per_delivery.where(F.col("_copies") >= 2).select(*keys, F.col(_SEQ).alias("_repeated"))
    offered_rows = src.groupBy(_SEQ).agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit("offered").alias("_kind"), F.col(_SEQ).alias("_a"), F.lit(None).cast(src.schema[_SEQ].dataType).alias("_b"), "_n"
    )
    earlier_edges = (
        per_delivery.select(*keys, F.col(_SEQ).alias("_earlier"))
        .join(repeated, keys)
        .where(F.col("_earlier") < F.col("_repeated"))
        .select(F.lit("earlier").alias("_kind"), F.col("_repeated").alias("_a"), F.col("_earlier").alias("_b"), F.lit(0).cast("bigint").alias("_n"))
        .distinct()
    )
    table_edges = (
        target_keyed.select(*keys)
        .join(repeated, keys)
        .select(F.lit("table").alias("_kind"), F.col("_repeated").alias("_a"), F.lit(None).cast(src.schema[_SEQ].dataType).alias("_b"), F.lit(0).cast("bigint").alias("_n"))
        .distinct()
    )
    offered: dict = {}
    repeated_after: dict = {}
    repeated_in_table: set = set()
    for row in offered_rows.unionByName(earlier_edges).unionByName(table_edges).collect():
        if row["_kind"] == "offered":
            offered[row["_a"]] = row["_n"]
        elif row["_kind"] == "earlier":
            repeated_after.setdefault(row["_a"], set()).add(row["_b"])
        else:
            repeated_in_table.add(row["_a"])
    for delivery in deliveries:
        offered.setdefault(to_micros(delivery), 0)
    deliveries = sorted(offered)

    status = resolve_outcomes(deliveries, repeated_in_table, repeated_after, skipped)
    applied = [d for d in deliveries if status[d] == "loaded"]

    merged = active.where(F.col(_SEQ).isin(applied)) if applied else active.limit(0)
    merged_keyed = merged.where(~_any_null(keys))
    latest = merged_keyed.groupBy(*keys).agg(
        F.min(_SEQ).alias(_FIRST),
        F.max(_SEQ).alias(_LAST),
        F.max_by(F.struct(*columns), F.col(_SEQ)).alias(_LATEST),
    )

    updated_target = target_keyed.join(latest, keys, "left").select(
        *[
            F.when(F.col(_FIRST).isNotNull(), F.col(_LATEST)[c]).otherwise(F.col(c)).alias(c)
            if c not in keys
            else F.col(c)
            for c in columns
        ]
    )
    keys_in_table = target_keyed.select(*keys).join(latest.select(*keys), keys, "left_semi").distinct()
    inserted = (
        merged_keyed.join(keys_in_table, keys, "left_anti")
        .join(latest, keys)
        .where(F.col(_SEQ) == F.col(_FIRST))
    )
    inserted_rows = inserted.select(
        *[
            F.when(F.col(_LAST) > F.col(_FIRST), F.col(_LATEST)[c]).otherwise(F.col(c)).alias(c)
            if c not in keys
            else F.col(c)
            for c in columns
        ]
    )
    result = _union_all(
        [
            target.where(_any_null(keys)).select(*columns),
            updated_target,
            merged.where(_any_null(keys)).select(*columns),
            inserted_rows,
        ]
    )

    # A second small action: rows the table gains per applied delivery, and
    # the rows it held before.
    growth: dict = {}
    rows = 0
    counted = (
        merged.where(_any_null(keys))
        .select(_SEQ)
        .unionByName(inserted.select(_SEQ))
        .unionByName(target.select(F.lit(None).cast(src.schema[_SEQ].dataType).alias(_SEQ)))
        .groupBy(_SEQ)
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    for row in counted:
        if row[_SEQ] is None:
            rows = row["rows"]
        else:
            growth[row[_SEQ]] = row["rows"]
    instants = {d: from_micros(d) for d in deliveries}
    outcome = ReplayOutcome(
        deliveries=list(instants.values()), status={instants[d]: s for d, s in status.items()}, rows_before=rows
    )
    for delivery, instant in instants.items():
        if status[delivery] == "loaded":
            rows += growth.get(delivery, 0)
        outcome.source_rows[instant] = 0 if status[delivery] == "skipped" else offered[delivery]
        outcome.rows_after[instant] = rows
    return result, outcome


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, str]:
    """Merge one source into ``target``; returns the new table and 'loaded'
    or 'failed' (the target unchanged)."""
    tagged = source.withColumn(_SEQ + "_single", F.lit(EPOCH))
    result, outcome = replay_upserts(target, tagged, keys, order_column=_SEQ + "_single")
    if not outcome.deliveries:
        return target, "loaded"
    return result, outcome.status[outcome.deliveries[0]]
