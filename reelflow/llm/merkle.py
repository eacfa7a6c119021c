"""Merkle manifest: one digest that vouches for every row of a corpus.

Each document becomes a leaf.  The leaves of a language form a tree over
ascending ids, and the trees' heads form one more tree whose head is the
root.  Whoever holds the root can check a single document with its proof:
the digests beside its way to the root.

Trees are cut into blocks of consecutive leaves.  On the way up, each block
is reduced to one node, and those nodes are leaves of a tree that is smaller
by the size of a block.  On the way down, the nodes of a block are cogrouped
with the proof of the block as a whole, and one task finishes the block's
proofs.  So a task holds one block, whatever the number of documents.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelflow.llm.documents import id_remainder, read_table
from reelflow.operators.tables import materialize

#: Levels of a tree that one block covers: 1,024 leaves.
BLOCK_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 over fields written as byte count, colon and value, a null as
    ``-``, so that no two different rows are written alike."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Number each tree's nodes from 0 (``place``) and count them
    (``tree_size``).  A distributed sort puts every tree into few runs, one
    per partition that it reaches, and only the runs' sizes are added up."""
    ordered = materialize(nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("run", F.shiftright("at", 33))
    runs = ordered.groupBy("tree", "run").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree", "run", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("tree_size"),
    )
    return ordered.join(runs, ["tree", "run"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "run", "shift")


def _reduce(leaves: list[str], whole: bool) -> list[list[str]]:
    """All levels of a block, leaves first.  A block that is a whole tree
    ends at its head; others climb the full height, even from one leaf."""
    levels = [leaves]
    while len(levels[-1]) > 1 or not (whole or len(levels) > BLOCK_LEVELS):
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _levels_of(block: pd.DataFrame) -> list[list[str]]:
    return _reduce(block["digest"].tolist(), block["tree_size"].iloc[0] <= 1 << BLOCK_LEVELS)


def _block_head(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    size = -(-block["tree_size"].iloc[0] >> BLOCK_LEVELS)
    head = (block["tree"].iloc[0], block["place"].iloc[0] >> BLOCK_LEVELS, size, _levels_of(block)[-1][0])
    return pd.DataFrame([head], columns=["tree", "place", "tree_size", "digest"])


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the heads of their blocks, those blocks' heads and so on,
    until each tree has one node."""
    layers = [nodes]
    while (nodes.agg(F.max("tree_size")).first()[0] or 0) > 1:
        slim = nodes.select("tree", "place", "tree_size", "digest")
        heads = slim.groupBy("tree", F.shiftright("place", BLOCK_LEVELS)).applyInPandas(
            _block_head, "tree string, place long, tree_size long, digest string"
        )
        layers.append(nodes := materialize(heads))
    return layers


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its path lead to.  A step is ``<`` or ``>``
    and the digest on that side, or empty where a node has no neighbour."""
    for step in path:
        leaf = digest(step[1:], leaf) if step.startswith("<") else digest(leaf, step[1:])
    return leaf


def _finish_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Join the paths inside a block with the block's own path to the root,
    and fold the presented leaves, if there are any."""
    nodes = nodes.sort_values("place").reset_index(drop=True)
    levels, above = _levels_of(nodes), list(outer["path"].iloc[0])
    steps = [
        [("<" if i & 1 else ">") + level[i ^ 1] if i ^ 1 < len(level) else "" for i in range(len(level))]
        for level in levels[:-1]
    ]
    paths = [[level[i >> height] for height, level in enumerate(steps)] + above for i in range(len(nodes))]
    done = nodes.assign(path=paths, subroot=outer["subroot"].iloc[0], root=outer["root"].iloc[0])
    if "presented" in nodes:
        done["folded_root"] = [fold(leaf, path) for leaf, path in zip(nodes["presented"], paths)]
    return done


def _descend(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Paths of nodes from the paths of their blocks' heads."""
    added = "path array<string>, subroot string, root string" + (", folded_root string" if "presented" in nodes.columns else "")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", " + added
    blocks = nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))
    heads = outer.select("tree", "place", "path", "subroot", "root").groupBy("tree", F.col("place").alias("block"))
    return blocks.cogroup(heads).applyInPandas(_finish_block, schema)


def manifest(docs: DataFrame, presented: Column | None = None) -> DataFrame:
    """Leaf, tree heads and proof of every document.

    ``presented`` is the digest that each row claims for itself (its leaf by
    default); ``folded_root`` is where that digest and the row's proof lead,
    and ``verified`` tells whether this is the root.  Any column may be null:
    documents without a language form the first tree, and a null id comes
    first in its tree.  Repeated rows and ids are leaves of their own.  An
    empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    leaf = row_digest(*[F.col(name) for name in FIELDS])
    leaves = docs.select(
        F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("")).alias("tree"), "doc_id", F.col("doc_id").cast("string").alias("id"), leaf.alias("digest"),
        (leaf if presented is None else presented).alias("presented"),
    )
    # Written before the sort, which reads its input twice to find ranges.
    # Ids go on as text, since pandas turns longs with nulls into floats.
    layers = _climb(_placed(materialize(leaves), "doc_id", "digest").drop("doc_id"))
    heads = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    upper = _climb(_placed(heads, "member"))
    none = F.array().cast("array<string>")
    outer = upper[-1].select("*", none.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        outer = _descend(nodes, outer)
    outer = outer.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(layers[1:-1]):
        outer = _descend(nodes, outer)
    return _descend(layers[0], outer).select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def tampered_manifest(docs: DataFrame) -> DataFrame:
    """The manifest, checked against copies of the rows of which about a
    seventh had their character count changed."""
    changed = F.coalesce(id_remainder(7) == 0, F.lit(False))
    fields = {name: F.col(name) for name in FIELDS}
    fields["n_chars"] = F.col("n_chars") + F.when(changed, 1).otherwise(0)
    siblings = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    return manifest(docs, row_digest(*fields.values())).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )


def tampered_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tampered_manifest(read_table(spark, source_dir, "documents"))
