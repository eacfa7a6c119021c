"""Exact top-k search by inner product with a bit-sliced index.

Components are integers.  Each index block keeps the leading bits of every
dimension as bitmaps over its rows.  For a query, bitmap adders sum the
slices into a score of all rows at once; the scores' own slices are read from
the most significant downward to find the k-th best and every row that the
dropped bits could lift above it.  Only those boundary rows are scored
exactly, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.documents import read_table

BLOCK_ROWS = 16_384
QUERY_ROWS = 128
SLICES = 6
_ALL = np.uint64(2**64 - 1)


def quantised_blocks(vectors: DataFrame, rows: int, scale: float = 256.0) -> DataFrame:
    """``vectors`` (vec_id, embedding) in blocks of one dimension: ids and
    floor(scale * x) of every component as packed 64-bit integers.

    Rows take no part if they have no id, or if the vector is null or holds a
    null or non-finite component.  A scaled component must be below 2^31."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dimension: int) -> pa.RecordBatch:
            ids, values = zip(*held.pop(dimension))
            return pa.RecordBatch.from_arrays(
                [pa.array([dimension]), pa.array([np.concatenate(ids).tobytes()]), pa.array([np.concatenate(values).tobytes()])],
                ["dimension", "ids", "components"],
            )

        for batch in batches:
            batch = batch.filter(pc.and_(batch.column("vec_id").is_valid(), batch.column("embedding").is_valid()))
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for dimension in np.unique(lengths[lengths > 0]):
                own = batch.filter(pa.array(lengths == dimension))
                flat = pc.list_flatten(own.column("embedding")).cast(pa.float64()).fill_null(float("nan"))
                values = np.floor(scale * flat.to_numpy(zero_copy_only=False).reshape(-1, dimension))
                usable = np.isfinite(values).all(axis=1)
                if (np.abs(values[usable]) >= 2**31).any():
                    raise ValueError("a scaled component is 2^31 or more")
                ids = own.column("vec_id").to_numpy(zero_copy_only=False)[usable].astype(np.int64)
                values = values[usable].astype(np.int64)
                for start in range(0, len(ids), rows):
                    held.setdefault(int(dimension), []).append((ids[start : start + rows], values[start : start + rows]))
                    if sum(len(i) for i, _ in held[int(dimension)]) >= rows:
                        yield block(int(dimension))
        for dimension in list(held):
            yield block(dimension)

    return vectors.select("vec_id", "embedding").mapInArrow(pack, "dimension long, ids binary, components binary")


class BitSlicedIndex:
    """Bitmaps of the leading bits of every dimension over a block's rows."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        self.ids, self.components = ids, components
        self.lowest = components.min(axis=0)
        above = components - self.lowest
        self.shift = max(0, int(above.max()).bit_length() - SLICES)
        leading = above >> self.shift
        words = -(-len(ids) // 64)
        self.slices = np.zeros((SLICES, components.shape[1], words), np.uint64)
        for bit in range(SLICES):
            packed = np.packbits(((leading >> bit) & 1).astype(bool), axis=0, bitorder="little").T
            self.slices[bit].view(np.uint8)[:, : packed.shape[1]] = packed
        self.valid = np.zeros(words, np.uint64)
        ones = np.packbits(np.ones(len(ids), bool), bitorder="little")
        self.valid.view(np.uint8)[: len(ones)] = ones

    def _sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, from the least significant, of each row's coarse score.  A
        negative factor adds the complement, so all terms are positive."""
        weighted: dict[int, list] = {}
        size, flipped = np.abs(query), np.where(query < 0, _ALL, np.uint64(0))[:, None]
        for place in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero((size >> place) & 1)
            for bit in range(SLICES):
                weighted.setdefault(place + bit, []).append(self.slices[bit][chosen] ^ flipped[chosen])
        result, place = [], 0
        while place <= max(weighted, default=-1):
            terms = np.concatenate(weighted.get(place, [np.zeros((1, len(self.valid)), np.uint64)]))
            while len(terms) > 1:  # full adders take three bitmaps to a sum and a carry
                n = len(terms) // 3
                if n:
                    a, b, c, rest = terms[:n], terms[n : 2 * n], terms[2 * n : 3 * n], terms[3 * n :]
                    half = a ^ b
                    carry, terms = (a & b) | (half & c), np.concatenate([half ^ c, rest])
                else:
                    carry, terms = terms[:1] & terms[1:], terms[:1] ^ terms[1:]
                weighted.setdefault(place + 1, []).append(carry)
            result.append(terms[0] if len(terms) else np.zeros_like(self.valid))
            place += 1
        return result

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k best: at least all of those."""
        if len(self.ids) <= k or not query.any():
            return np.arange(len(self.ids))
        sums = self._sums(query)
        above, level, kth = np.zeros_like(self.valid), self.valid, 0
        for place in reversed(range(len(sums))):
            high = level & sums[place]
            if int(np.bitwise_count(above).sum()) + int(np.bitwise_count(high).sum()) >= k:
                level, kth = high, kth | (1 << place)
            else:
                above, level = above | high, level & ~sums[place]
        # The dropped bits of all dimensions add less than this many units.
        least = max(0, kth - int(np.abs(query).sum()) if self.shift else kth)
        over, equal = np.zeros_like(self.valid), self.valid
        for place in reversed(range(len(sums))):
            if least >> place & 1:
                equal = equal & sums[place]
            else:
                over, equal = over | (equal & sums[place]), equal & ~sums[place]
        return np.flatnonzero(np.unpackbits((over | equal).view(np.uint8), bitorder="little")[: len(self.ids)])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The block's k best ids but the query's own, each with the exact
        score of its best row; equal scores go to the smaller id."""
        rows = k + int((self.ids == query_id).sum())
        while True:
            found = self.candidates(query, rows)
            scores = self.components[found] @ query
            if rows < len(found):  # below the last of these rows, others may be missing
                sure = scores >= np.partition(scores, -rows)[-rows]
                found, scores = found[sure], scores[sure]
            other = self.ids[found] != query_id
            ids, scores = self.ids[found][other], scores[other]
            order = np.lexsort((ids, -scores))
            best = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
            if len(best) == k or rows >= len(self.ids):
                return ids[best], scores[best]
            rows *= 4  # repeated ids took the places of others


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the highest integer inner product for
    every row of ``queries`` (both vec_id, embedding), without rows of the
    query's own id: query_id, rank from 1, vec_id and score.

    Only vectors of the query's length are compared.  Ties go to the smaller
    id; fewer than k candidates give fewer rows.  Repeated ids are ranked
    once each with their best score.  The queries meet the index in blocks,
    and each pair of blocks returns k rows a query at most.
    """
    index = quantised_blocks(vectors, BLOCK_ROWS).repartition(vectors.sparkSession.sparkContext.defaultParallelism)
    asked = quantised_blocks(queries, QUERY_ROWS).select(*[F.col(c).alias(f"query_{c}") for c in ("dimension", "ids", "components")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, built = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] != last:
                    ids = np.frombuffer(row["ids"], np.int64)
                    last, built = row["ids"], BitSlicedIndex(ids, np.frombuffer(row["components"], np.int64).reshape(len(ids), -1))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                values = np.frombuffer(row["query_components"], np.int64).reshape(len(query_ids), -1)
                for query_id, value in zip(query_ids, values):
                    ids, scores = built.search(query_id, value, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    # An equality join would send all blocks of the usual dimension to one task.
    pairs = index.crossJoin(asked).where("dimension <= query_dimension AND dimension >= query_dimension")
    found = pairs.select("ids", "components", "query_ids", "query_components").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def top_k_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth embedding."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
