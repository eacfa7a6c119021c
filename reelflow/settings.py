"""Spark settings these jobs are planned for.

The jobs set nothing themselves (apart from the state store provider that
exact de-duplication needs); a deployment applies these when it builds its
session.  The values favour adaptive execution: shuffle partitions are
coalesced and skewed join partitions split at run time, so the static
partition count only has to be large enough for the biggest stage.
"""

from __future__ import annotations

# Target bytes per shuffle partition after a full scan.
PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES // 2),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Static shuffle partitions for an input of ``input_bytes``: about
    ``PARTITION_BYTES`` each, never fewer than ``minimum``.  Adaptive
    execution coalesces them when stages turn out smaller."""
    return max(minimum, -(-input_bytes // PARTITION_BYTES))


def apply(builder, input_bytes: int | None = None):
    """Add the recommended settings to a ``SparkSession.Builder``."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
