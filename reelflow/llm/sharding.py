"""Shards of nearly equal size, by histogram sort.

Rows are ordered by a hash of their text, so shards are a fair mix of the
corpus and equal texts come together.  The splitters between shards are
found by counting: a round adds up the exact bytes between evenly spaced
probes across all partitions, and the next round puts new probes only where
a splitter still misses its target.  Only then do rows move, once.

A text that is large beside a shard, or has many copies, would leave shards
uneven wherever it fell.  There are few of those, so they are placed first,
each where least lies, and the splitters level out the rest.
"""

from __future__ import annotations

import heapq
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from reelflow.llm.documents import read_table
from reelflow.operators.tables import materialize, rows_frame

KEY_BITS = 60
#: Each round cuts a range of keys into 1,024 parts.
PROBE_BITS = 10
ROWS_PER_TASK = 1_000_000
HOMES = StructType([StructField("key", LongType()), StructField("home", IntegerType())])
#: Copies of a text may be dealt out if they hold more than this part of a shard.
MOVABLE = 0.1


def _key(*columns: Column) -> Column:
    return F.xxhash64(*columns).bitwiseAND((1 << KEY_BITS) - 1)


def place(units: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """Put (key, bytes) units, largest first, each on the emptiest shard.
    Returns the shard of every key and the bytes on every shard."""
    emptiest, homes, loads = [(0, shard) for shard in range(shards)], {}, [0] * shards
    for key, size in sorted(units, key=lambda unit: (-unit[1], unit[0])):
        load, shard = heapq.heappop(emptiest)
        homes[key], loads[shard] = shard, load + size
        heapq.heappush(emptiest, (load + size, shard))
    return homes, loads


def texts_to_deal_out(texts: dict[int, tuple[int, int]], shards: int, mean: float, slack: float) -> set[int]:
    """Texts (key to bytes and rows) whose copies can't stay together: the
    largest on every shard that would otherwise end above the mean."""
    apart: set[int] = set()
    while True:
        units = [(key, size) for key, (size, _) in texts.items() if key not in apart]
        # Copies that are large themselves still have to be placed.
        copies = [(-1, size // rows) for size, rows in map(texts.get, apart) if size / rows > slack for _ in range(rows)]
        homes, loads = place(units + copies, shards)
        movable = [key for key, _ in units if texts[key][1] > 1 and texts[key][0] > MOVABLE * mean and loads[homes[key]] > mean + slack]
        largest = {homes[key]: key for key in sorted(movable, key=lambda key: (texts[key][0], key))}
        if not largest:
            return apart
        apart.update(largest.values())


def room_left(loads: list[int], rest: int) -> list[float]:
    """How ``rest`` bytes go to shards so that the fullest ones end level."""
    ordered = sorted(loads)
    for count in range(len(ordered), 0, -1):
        level = (rest + sum(ordered[:count])) / count
        if level >= ordered[count - 1]:
            break
    return [max(0.0, level - load) for load in loads]


def find_splitters(rows: DataFrame, targets: list[float], slack: float) -> list[int]:
    """For each target the key below which that many bytes of ``rows``
    (``key``, ``size``) lie, to within ``slack`` or a single key."""
    found: dict[int, int] = {}
    waiting, bits = {0: (0, list(enumerate(targets)))}, KEY_BITS
    while waiting:
        inside = rows.where(F.shiftright("key", bits).isin(list(waiting)))
        bits -= PROBE_BITS
        counts = inside.groupBy(F.shiftright("key", bits).alias("bin")).agg(F.sum("size").alias("bytes")).orderBy("bin").collect()
        refined: dict[int, tuple[int, list]] = {}
        for prefix, (below, wanted) in waiting.items():
            for number, target in wanted:  # beyond all rows, unless a bin holds it
                found[number] = (prefix + 1) << (bits + PROBE_BITS)
            for row in counts:
                if row["bin"] >> PROBE_BITS != prefix:
                    continue
                above = below + row["bytes"]
                for number, target in wanted:
                    if below <= target < above:
                        found[number] = (row["bin"] + (above - target < target - below)) << bits
                        if min(target - below, above - target) > slack and bits:
                            refined.setdefault(row["bin"], (below, []))[1].append((number, target))
                below = above
        waiting = refined
    return [found[number] for number in range(len(targets))]


def shard_by_bytes(rows: DataFrame, text: Column, size: Column, shards: int, tolerance: float = 0.005, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in its shard).

    Sums of ``size`` differ between shards by about ``tolerance`` of a shard
    at most, unless a single row is larger.  Rows of equal ``text`` (nulls
    being equal) share a shard, unless their copies together would overfill
    it; those are dealt to all shards by ``doc_id``.  Rows that repeat in text
    and id stay together.  Existing columns named ``shard`` and ``slot`` are
    replaced; no rows give no rows.
    """
    spark = rows.sparkSession
    keyed = rows.drop("shard", "slot").withColumns({"text_key": _key(text), "row_key": _key(text, F.col("doc_id")), "row_size": size})
    sizes = materialize(keyed.select("text_key", "row_key", F.col("row_size").alias("size")))
    total, count = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slack = tolerance * total / shards
    def large(frame: DataFrame, key: str) -> list:
        """Keys above the slack: at most shards / tolerance of them."""
        return frame.groupBy(key).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where(F.col("bytes") > slack).collect()

    texts = {row["text_key"]: (row["bytes"], row["rows"]) for row in large(sizes, "text_key")}
    apart = texts_to_deal_out(texts, shards, total / shards, slack)
    key = F.when(F.col("text_key").isin(list(apart)), F.col("row_key")).otherwise(F.col("text_key"))
    homes, loads = place([(row["key"], row["bytes"]) for row in large(sizes.withColumn("key", key), "key")], shards)
    listed = F.broadcast(rows_frame(spark, list(homes.items()), HOMES))

    def housed(frame: DataFrame) -> DataFrame:
        return frame.withColumn("key", key).join(listed, "key", "left")

    room = room_left(loads, total - sum(loads))
    targets = [sum(room[: number + 1]) for number in range(shards - 1)]
    splitters = find_splitters(housed(sizes).where("home IS NULL"), targets, slack / 2)
    passed = reduce(add, [(F.col("key") >= splitter).cast("int") for splitter in splitters], F.lit(0))
    shard = F.coalesce("home", passed).alias("shard")

    # A shard may be too much for one task, so its rows are numbered in parts.
    parts = -(-count // (shards * rows_per_task)) or 1
    part = F.pmod("row_key", F.lit(parts)).alias("part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        housed(sizes).groupBy(shard, part).agg(F.count("*").alias("size"))
        .select("shard", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    )
    order = Window.partitionBy("shard", "part").orderBy("key", "row_key")
    numbered = housed(keyed).select("*", shard, part).withColumn("slot", F.row_number().over(order) - 1)
    return (
        numbered.join(F.broadcast(starts), ["shard", "part"]).withColumn("slot", F.col("start") + F.col("slot"))
        .select(*[F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")], "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, as Parquet."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes.  A document counts
    the bytes of its text and 8 for its id; texts themselves don't move."""
    text = F.coalesce("text", F.lit(""))
    slim = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return shard_by_bytes(slim, F.col("text_hash"), F.col("size"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
