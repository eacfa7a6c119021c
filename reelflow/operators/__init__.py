"""Schema-generic DataFrame operators."""

from reelflow.operators.lookup import enrich_with_runtime, lowercase_columns
from reelflow.operators.merge import ReplayOutcome, replay_upserts, upsert
from reelflow.operators.nested import (
    LeafNameCollision,
    explode_pairs,
    flatten_structs,
    join_array_field,
    struct_leaves,
)
from reelflow.operators.profile import null_profile
from reelflow.operators.quality import (
    failing_rows,
    foreign_key_check,
    not_empty_check,
    not_null_checks,
    orphan_sample,
    orphan_values,
    union_reports,
)
from reelflow.operators.tables import SchemaMismatch, TableStore, conform

__all__ = [
    "LeafNameCollision",
    "ReplayOutcome",
    "SchemaMismatch",
    "TableStore",
    "conform",
    "enrich_with_runtime",
    "explode_pairs",
    "failing_rows",
    "flatten_structs",
    "foreign_key_check",
    "join_array_field",
    "lowercase_columns",
    "not_empty_check",
    "not_null_checks",
    "null_profile",
    "orphan_sample",
    "orphan_values",
    "replay_upserts",
    "struct_leaves",
    "union_reports",
    "upsert",
]
