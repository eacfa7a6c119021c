"""Plain-Python versions of the merge rules, applied one delivery at a time."""

from __future__ import annotations

from collections import Counter


def merge_one(table: list[tuple], source: list[tuple], key: list[int]) -> tuple[list[tuple], str]:
    """One MERGE: update-all on key match, insert-all otherwise."""

    def key_of(row):
        return tuple(row[i] for i in key)

    def complete(k):
        return all(part is not None for part in k)

    in_table = {key_of(r) for r in table if complete(key_of(r))}
    counts = Counter(key_of(r) for r in source if complete(key_of(r)))
    if any(n >= 2 and k in in_table for k, n in counts.items()):
        return table, "failed"
    by_key = {key_of(r): r for r in source if complete(key_of(r))}
    merged = [by_key.get(key_of(r), r) if complete(key_of(r)) else r for r in table]
    merged += [r for r in source if not complete(key_of(r)) or key_of(r) not in in_table]
    return merged, "loaded"


def replay(deliveries: dict, key: list[int], table=None, skipped=()) -> tuple[list[tuple], dict]:
    """Apply deliveries (ordering value -> rows) in order; returns the table and statuses."""
    table = list(table or [])
    status = {}
    for delivery in sorted(deliveries):
        if delivery in skipped:
            status[delivery] = ("skipped", 0, len(table))
            continue
        table, outcome = merge_one(table, deliveries[delivery], key)
        status[delivery] = (outcome, len(deliveries[delivery]), len(table))
    return table, status
