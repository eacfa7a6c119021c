"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles.  In each of several independent
trees a document follows a path of minwise tokens, so that similar documents
tend to share nodes.  A crowded node branches again by the next token; in a
small node all documents are compared.  Sketches of 128 bits rule out most
pairs, and the rest are confirmed on their full sets.

Large groups of copies never produce all their pairs.  Equal sets are one
vertex from the start.  In a node that stays crowded to the end, documents
are first compared with one pivot; those still apart meet only if they share
one of their rarest shingles, which near sets always do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table
from reelflow.llm.graph import connected_components
from reelflow.llm.membership import may_contain, membership
from reelflow.llm.text import joined_bytes, mix, signed, slices, word_hashes
from reelflow.operators.tables import materialize

SKETCH_BITS = 128
_FACTORS = np.random.default_rng(7_919).integers(0, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """What counts as near: shingles of ``words`` words whose sets share at
    least ``percent`` per cent of their union.  With 16 trees of three levels
    a pair at 80 per cent is missed in fewer than one case in 50,000."""

    words: int = 5
    percent: int = 80
    trees: int = 16
    levels: int = 3
    small_node: int = 24


def _shingles(part: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, and where each row's begin.  A
    row with fewer words is one shingle; one without words has none."""
    hashes, rows = word_hashes(*joined_bytes(part.column("text")))
    edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
    found, lengths = [], []
    combined = hashes.copy()
    usable = max(0, len(hashes) - words + 1)
    for k in range(1, words):
        combined[:usable] = combined[:usable] * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + usable]
    combined = mix(combined)
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low >= words:
            own = np.unique(combined[low : high - words + 1])
        else:
            own = hashes[low:high]
            if len(own):
                whole = np.uint64(high - low)
                for word in own:
                    whole = mix(np.array([whole], np.uint64))[0] ^ word
                own = mix(np.array([whole], np.uint64))
        found.append(own)
        lengths.append(len(own))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _set_ids(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set, the same for equal sets (0 when empty)."""
    sizes = np.diff(edges)
    ids, full = np.zeros(len(sizes), np.uint64), sizes > 0
    if full.any():
        starts = edges[:-1][full]
        ids[full] = mix(np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), starts) ^ mix(sizes[full].astype(np.uint64)))
    return ids


def set_signatures(docs: DataFrame, near: Similarity) -> DataFrame:
    """doc_id, set size, set id, minwise path tokens and sketch of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = near.trees * near.levels
        for part in slices(batches, "text"):
            shingles, edges = _shingles(part, near.words)
            sizes = np.diff(edges)
            full = np.flatnonzero(sizes)
            lowest = np.zeros((SKETCH_BITS, part.num_rows), np.uint32)
            if len(full):
                for k, factor in enumerate(_FACTORS):
                    values = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
                    lowest[k, full] = np.minimum.reduceat(values, edges[full])
            bits = np.packbits((lowest & 1).astype(bool), axis=0).T.copy().view(np.int64)
            paths = np.ascontiguousarray(lowest[:steps].T).view(np.int32).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    signed(_set_ids(shingles, edges)),
                    pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * steps, pa.int32()), pa.array(paths)),
                    pa.array(bits[:, 0].copy()),
                    pa.array(bits[:, 1].copy()),
                ],
                ["doc_id", "n_shingles", "set_id", "path", "sketch_a", "sketch_b"],
            )

    if near.trees * near.levels > SKETCH_BITS:
        raise ValueError(f"trees x levels must be at most {SKETCH_BITS}")
    fields = "doc_id long, n_shingles long, set_id long, path array<int>, sketch_a long, sketch_b long"
    return docs.select("doc_id", "text").mapInArrow(sign, fields)


def _place_in_nodes(sets: DataFrame, near: Similarity) -> DataFrame:
    """The final node of every set in every tree: the first on its path that
    isn't crowded, or the last.  Nodes of a single set are left out."""
    tokens = [F.element_at("path", F.col("tree") * near.levels + level + 1) for level in range(near.levels)]
    nodes = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(near.trees - 1))).alias("tree"))
    nodes = nodes.withColumn("node", F.xxhash64("tree", tokens[0]))
    for level in range(1, near.levels):
        nodes = nodes.withColumn(f"node_{level}", F.xxhash64("node" if level == 1 else f"node_{level - 1}", tokens[level]))
    nodes = nodes.drop("path", "tree")
    for level in range(1, near.levels):
        crowded = nodes.groupBy("node").agg(F.count("*").alias("members")).where(F.col("members") > near.small_node)
        nodes = (
            nodes.join(crowded.select("node", F.lit(True).alias("crowded")), "node", "left")
            .withColumn("node", F.when(F.col("crowded"), F.col(f"node_{level}")).otherwise(F.col("node")))
            .drop("crowded", f"node_{level}")
        )
    return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "node")


def _sketches_agree(near: Similarity) -> Column:
    """True unless the sketches of sides ``x`` and ``y`` differ in six
    standard deviations more bits than those of a pair at the limit."""
    rate = (1 - near.percent / 100) / 2
    limit = int(SKETCH_BITS * rate + 6.2 * (SKETCH_BITS * rate * (1 - rate)) ** 0.5)
    different = [F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in ("sketch_a", "sketch_b")]
    return different[0] + different[1] <= limit


def full_sets(ids: DataFrame, docs: DataFrame, sets: DataFrame, near: Similarity) -> DataFrame:
    """set_id and ``shingles`` of the sets in ``ids``, built again from the
    texts: a bitmap of fixed size skips nearly all other documents."""
    ids = materialize(ids.select("set_id").distinct())
    bitmap = docs.sparkSession.sparkContext.broadcast(membership(ids.join(sets.select("set_id", "doc_id"), "set_id"), "doc_id"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            wanted = batch.filter(pa.array(may_contain(bitmap.value, doc_ids) | batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)))
            for part in slices(iter([wanted]), "text"):
                shingles, edges = _shingles(part, near.words)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), signed(shingles))
                yield pa.RecordBatch.from_arrays([signed(_set_ids(shingles, edges)), lists], ["set_id", "shingles"])

    full = docs.select("doc_id", "text").mapInArrow(build, "set_id long, shingles array<long>")
    return materialize(full.join(ids, "set_id", "left_semi").groupBy("set_id").agg(F.any_value("shingles").alias("shingles")))


def confirm_pairs(pairs: DataFrame, full: DataFrame, near: Similarity) -> DataFrame:
    """Those ``pairs`` (a, b) of set ids whose full sets are near enough."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(100 * both >= near.percent * (F.size("shingles_a") + F.size("shingles_b") - both))
        .select("a", "b")
    )


def _pairs_by_rare_shingles(members: DataFrame, full: DataFrame, near: Similarity) -> DataFrame:
    """All pairs among ``members`` (set_id, root) that may be near and aren't
    connected, without comparing everything in a crowded node.

    With shingles in order of rarity, two near sets share one so early that
    the rest can still hold the overlap they need.  Copies with edits of
    their own begin with shingles that nobody shares, and meet no one."""
    tokens = full.join(members, "set_id").select("set_id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    uses = tokens.groupBy("shingle").agg(F.count("*").alias("uses"))
    ordered = tokens.join(uses, "shingle").groupBy("set_id", "root", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("s"))
    first = F.slice("s", 1, (F.col("n") * (100 - near.percent) / 100).cast("int") + 1)
    early = materialize(ordered.select("set_id", "root", "n", F.posexplode(first).alias("at", "s")).where("s.uses > 1").select("set_id", "root", "n", "at", "s.shingle"))
    needed = near.percent * (F.col("x.n") + F.col("y.n")) / (100 + near.percent)
    possible = (
        (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.set_id") > F.col("y.set_id")) & (F.col("x.root") != F.col("y.root"))
        & (F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= needed - 1e-6)
    )
    return early.alias("x").join(early.alias("y"), possible).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_shingles`` (set size),
    ``set_id`` and ``component_id``, the smallest doc_id that links between
    near texts reach.

    Null, empty and blank texts are linked with nothing.  Rows that repeat an
    id are told apart by their texts.  A null id never names a component
    unless all its members have none.  Other columns are ignored.
    """
    signed_docs = materialize(set_signatures(docs, near))
    sets = materialize(
        signed_docs.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("path", "sketch_a", "sketch_b")])
    )
    nodes = materialize(_place_in_nodes(sets.drop("doc_id"), near))

    # The text that others were copied from shares the most nodes with them,
    # so the set with the most company is the pivot that links most of a node.
    crowded = nodes.where(F.col("members") > near.small_node)
    company = crowded.groupBy("set_id").agg(F.sum("members").alias("company"))
    pivots = crowded.join(company, "set_id").groupBy("node").agg(
        F.max(F.struct("company", "set_id", "sketch_a", "sketch_b")).alias("pivot")
    ).select("node", "pivot.*")
    stars = (
        crowded.alias("x").join(pivots.alias("y"), (F.col("x.node") == F.col("y.node")) & (F.col("x.set_id") != F.col("y.set_id")) & _sketches_agree(near))
        .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b")).distinct()
    )
    crowd = full_sets(crowded, docs, sets, near)
    links = materialize(confirm_pairs(stars, crowd, near))
    groups = materialize(connected_components(links)).withColumnRenamed("id", "set_id")
    members = crowded.select("set_id").distinct().join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    links = materialize(links.union(confirm_pairs(_pairs_by_rare_shingles(members, crowd, near), crowd, near)))

    small = nodes.where(F.col("members") <= near.small_node).join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    apart = (
        (F.col("x.node") == F.col("y.node")) & (F.col("x.set_id") > F.col("y.set_id"))
        & (F.col("x.root") != F.col("y.root")) & _sketches_agree(near)
    )
    pairs = materialize(small.alias("x").join(small.alias("y"), apart).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), docs, sets, near)
    links = materialize(links.union(confirm_pairs(pairs, full, near)))
    groups = connected_components(links).withColumnRenamed("id", "set_id")
    groups = materialize(groups.join(sets.select("set_id", "doc_id"), "set_id"))
    named = groups.join(groups.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    classes = sets.select("set_id", "doc_id").join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (
        signed_docs.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` without near duplicates (shingles of five words):
    of each group the document with the smallest id stays, once.

    Rows without an id stay, and so do different texts under one kept id;
    exact repeats of a row's id and text go."""
    found = materialize(link_near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"), F.count("*").alias("rows")
    ))
    rest = docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return rest if found.where("kept AND rows > 1").isEmpty() else rest.dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of two words."""
    found = link_near_duplicates(read_table(spark, source_dir, "documents"), Similarity(words=2))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
