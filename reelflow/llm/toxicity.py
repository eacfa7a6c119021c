"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents gives the examples.  Terms that toxic
examples use more often than chance explains form the vocabulary, weighted by
their inverse document frequency over the whole corpus and by how clearly
they speak for a toxic text.  All other terms are left out of the comparison.
Every document is compared with the examples by exact cosine of these weights
through a block-max inverted index: blocks of examples are opened in the order of their upper
bounds, until no unopened block can hold a nearer example.  The neighbours
vote with weights that fall with distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import id_remainder, read_table
from reelflow.llm.text import NON_LETTERS, joined_bytes, lower_case, rolling, signed, slices, span_hashes, word_bounds

#: The sample's bound, and the largest vocabulary kept from it.
MAX_EXAMPLES = 16_000
MAX_TERMS = 2_000
#: Share of the vocabulary that may be there by chance.
MAX_FALSE_SHARE = 0.1
#: How many times as often toxic examples must use a term as harmless ones.
MIN_RATIO = 3.0
#: Bytes of the word prefixes that count as terms beside whole words.
PREFIXES = (4, 5, 7)
BLOCK = 64


def _terms(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word and its leading letters as terms: hash, row, and the hash
    of the word before (0 at a row's start).  Prefixes catch compounds and
    inflected forms that whole words miss."""
    data, offsets = joined_bytes(part.column("text"))
    data = lower_case(data)
    starts, ends, rows = word_bounds(data, offsets, NON_LETTERS)
    sums = rolling(data)
    words = span_hashes(sums, starts, ends)
    before = np.concatenate([[np.uint64(0)], words[:-1]])[: len(words)]
    before[1:][rows[1:] != rows[:-1]] = 0
    hashes, kept = [words], [np.arange(len(words))]
    for length in PREFIXES:
        longer = np.flatnonzero(ends - starts > length)
        hashes.append(~span_hashes(sums, starts[longer], starts[longer] + length))
        kept.append(longer)
    kept = np.concatenate(kept)
    return np.concatenate(hashes), rows[kept], before[kept]


def _term_counts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of the distinct terms of each row, by row."""
    hashes, rows, _ = _terms(part)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], hashes[first], np.diff(np.append(first, len(hashes)))


def _chances(n: int, toxic: int, used: int) -> tuple[int, np.ndarray]:
    """The fewest toxic examples among ``used`` of ``n``, and from there on
    the chance of at least so many when labels and terms are unrelated."""
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])

    def ways(a, b):
        return logs[a] - logs[b] - logs[a - b]

    among = np.arange(max(0, used - (n - toxic)), min(used, toxic) + 1)
    exact = np.exp(ways(toxic, among) + ways(n - toxic, used - among) - ways(n, used))
    return int(among[0]), np.cumsum(exact[::-1])[::-1]


def _clear_counts(n: int, toxic: int, used: np.ndarray, with_toxic: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The chance of each pair of counts that ``terms`` terms share, or
    infinity where it isn't small enough.

    The bound is the highest at which chance alone explains at most
    ``MAX_FALSE_SHARE`` of the terms below it.  It follows from the counts
    themselves, so few examples suffice for terms that are clear in them."""
    bounds = 2.0 ** -np.arange(4, 200)
    expected, chance = np.zeros(len(bounds)), np.ones(len(used))
    for count in np.unique(used):
        own = used == count
        fewest, tail = _chances(n, toxic, int(count))
        chance[own] = tail[with_toxic[own] - fewest]
        reachable = np.append(0.0, tail[::-1])
        expected += terms[own].sum() * reachable[np.searchsorted(reachable, bounds, "right") - 1]
    found = np.array([terms[chance <= bound].sum() for bound in bounds])
    good = np.flatnonzero((found > 0) & (expected <= MAX_FALSE_SHARE * found))
    return np.where(chance <= (bounds[good[0]] if len(good) else -1), chance, np.inf)


def _vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the terms that toxic examples use clearly more often,
    and the logarithm of how many times as often."""

    def count(batches):
        for part in slices(batches, "text"):
            rows, terms, _ = _term_counts(part)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[rows]
            found, inverse = np.unique(terms, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [signed(found), pa.array(np.bincount(inverse, toxic, len(found))), pa.array(np.bincount(inverse, None, len(found)))],
                ["term", "toxic", "used"],
            )

    sizes = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = sizes["n"], int(sizes["toxic"])
    if not 0 < toxic < n:
        return np.zeros(0, np.uint64), np.zeros(0)
    counted = (
        examples.mapInArrow(count, "term long, toxic double, used long")
        .groupBy("term")
        .agg(F.sum("toxic").cast("long").alias("toxic"), F.sum("used").alias("used"))
        .where("used > 1")  # a term of one example says nothing about other texts
        .persist()
    )
    pairs = counted.groupBy("used", "toxic").agg(F.count("*").alias("terms")).toArrow()
    used, with_toxic, terms = (pairs.column(name).to_numpy() for name in ("used", "toxic", "terms"))
    chance = _clear_counts(n, toxic, used, with_toxic, terms)
    ratio = np.log((with_toxic + 0.5) / (toxic + 1) / (used - with_toxic + 0.5) * (n - toxic + 1))
    clear = np.isfinite(chance) & (ratio >= np.log(MIN_RATIO))
    chosen = pa.table({"used": used[clear], "toxic": with_toxic[clear], "chance": chance[clear], "ratio": ratio[clear]})
    rows = []
    if clear.any():
        chosen = F.broadcast(examples.sparkSession.createDataFrame(chosen))
        rows = counted.join(chosen, ["used", "toxic"]).orderBy("chance", "term").limit(MAX_TERMS).select("term", "ratio").collect()
    counted.unpersist()
    hashes, ratios = np.array([r["term"] for r in rows], np.int64).view(np.uint64), np.array([r["ratio"] for r in rows], float)
    order = np.argsort(hashes)
    varied = np.isin(hashes[order], _in_varied_contexts(examples, np.sort(hashes)))
    return hashes[order][varied], ratios[order][varied]


def _in_varied_contexts(examples: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Drop terms that mostly repeat one context.  They stand out because a
    text was copied, and say nothing about other texts."""

    def contexts(batches):
        for part in slices(batches, "text"):
            hashes, _, before = _terms(part)
            known = np.isin(hashes, terms)
            yield pa.RecordBatch.from_arrays([signed(hashes[known]), signed(before[known])], ["term", "before"])

    varied = (
        examples.mapInArrow(contexts, "term long, before long")
        .groupBy("term", "before").agg(F.count("*").alias("uses"))
        .groupBy("term").agg(F.sum("uses").alias("uses"), F.count("*").alias("contexts"))
        .where(F.col("contexts") > 0.5 * F.col("uses"))
    )
    return np.sort(np.array([r["term"] for r in varied.collect()], np.int64).view(np.uint64))


def _known_terms(part: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, vocabulary index and count of the vocabulary's terms."""
    hashes, rows, _ = _terms(part)
    if not len(vocabulary) or not len(hashes):
        return (np.zeros(0, np.int64),) * 3
    index = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[index] == hashes
    pairs, counts = np.unique(rows[known] * len(vocabulary) + index[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def _inverse_frequencies(corpus: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term over the whole corpus."""

    def count(batches):
        totals, rows = np.zeros(len(vocabulary), np.int64), 0
        for part in slices(batches, "text"):
            totals += np.bincount(_known_terms(part, vocabulary)[1], minlength=len(vocabulary))
            rows += part.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array([*range(len(totals)), -1]), pa.array([*totals, rows], pa.int64())], ["term", "documents"]
        )

    found = dict(corpus.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect())
    return np.array([np.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0))) + 1 for i in range(len(vocabulary))])


@dataclass
class ExampleIndex:
    """Distinct example vectors with their label counts, and for each block
    of them the largest weight of every term.  Its size is bounded by
    ``MAX_EXAMPLES`` and ``MAX_TERMS``."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]  # by term: examples, weights
    block_max: np.ndarray  # term x block
    examples: np.ndarray  # documents behind each vector
    toxic: np.ndarray
    first_id: np.ndarray
    plain: tuple[float, float]  # documents and toxic ones without a known term

    @classmethod
    def build(cls, vocabulary: np.ndarray, term_weights: np.ndarray, vectors: list, plain: tuple[float, float]) -> ExampleIndex:
        # Examples with the same leading terms share blocks, so bounds are tight.
        vectors = sorted(vectors, key=lambda v: (list(v["terms"]), list(v["counts"])))
        by_term: list[tuple[list, list]] = [([], []) for _ in vocabulary]
        block_max = np.zeros((len(vocabulary), max(1, -(-len(vectors) // BLOCK))))
        for i, v in enumerate(vectors):
            terms = np.array(v["terms"])
            weights = _weights(np.array(v["counts"]), term_weights[terms])
            for term, weight in zip(terms, weights):
                by_term[term][0].append(i)
                by_term[term][1].append(weight)
            block_max[terms, i // BLOCK] = np.maximum(block_max[terms, i // BLOCK], weights)
        postings = [(np.array(i, np.int64), np.array(w)) for i, w in by_term]
        columns = (np.array([v[name] for v in vectors]) for name in ("examples", "toxic", "first_id"))
        return cls(vocabulary, term_weights, postings, block_max, *columns, plain)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k example vectors of the highest cosine (ties included), found
        exactly; examples without a common term are never neighbours."""
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) and bounds[order[at]] > 0:
            if len(scores) >= k and bounds[order[at]] < np.partition(scores, -k)[-k] - 1e-9:
                break
            opened = order[at : at + step]
            opened = opened[bounds[opened] > 0]
            at, step = at + step, step * 2
            totals = np.zeros((len(opened), BLOCK))
            for row, block in enumerate(opened):
                for term, weight in zip(terms, weights):
                    if self.block_max[term, block]:
                        ids, posted = self.postings[term]
                        low, high = np.searchsorted(ids, (block * BLOCK, (block + 1) * BLOCK))
                        totals[row, ids[low:high] - block * BLOCK] += weight * posted[low:high]
            row, column = np.nonzero(totals)
            found = np.append(found, opened[row] * BLOCK + column)
            scores = np.append(scores, totals[row, column])
        if len(scores) > k:
            near = scores >= np.partition(scores, -k)[-k] - 1e-9
            found, scores = found[near], scores[near]
        return found, scores

    def score(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[float, list[int]]:
        """Share of toxic votes, and the documents behind the nearest votes."""
        prior = (self.plain[1] + self.toxic.sum() + 1) / (self.plain[0] + self.examples.sum() + 2)
        if not len(terms):
            return (self.plain[1] + prior) / (self.plain[0] + 1), []
        found, cosines = self.nearest(terms, _weights(counts, self.term_weights[terms]), k)
        votes = np.clip(cosines, 0, 1) ** 2
        share = (votes @ self.toxic[found] + 0.5 * prior) / (votes @ self.examples[found] + 0.5)
        closest = np.lexsort((self.first_id[found], -np.round(cosines, 9)))[:3]
        return float(share), [int(i) for i in self.first_id[found][closest]]


def _weights(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Unit-length weights with dampened counts."""
    weights = (1 + np.log(counts)) * term_weights
    return weights / np.sqrt(weights @ weights)


def fit_examples(labelled: DataFrame, corpus: DataFrame) -> ExampleIndex:
    """Index at most ``MAX_EXAMPLES`` rows of ``labelled`` (doc_id, text,
    toxic), chosen by a hash of the id, with term statistics of all rows of
    ``corpus``.  Rows with a null text or label are left out; without both
    labels the index is empty and every score equals the prior."""
    rows = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
    total = rows.count()
    if total > MAX_EXAMPLES:  # thin by hash first, so that only few texts are sorted
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(1_000_003 * 1.1 * MAX_EXAMPLES / total))
    examples = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES) if total > MAX_EXAMPLES else rows
    vocabulary, ratios = _vocabulary(examples)
    term_weights = _inverse_frequencies(corpus, vocabulary) * ratios**2

    def vectors(batches):
        for part in slices(batches, "text"):
            of_row, terms, counts = _known_terms(part, vocabulary)
            edges = np.searchsorted(of_row, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("toxic"),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(terms, pa.int64())),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(counts, pa.int64())),
                ],
                ["doc_id", "toxic", "terms", "counts"],
            )

    grouped = (
        examples.mapInArrow(vectors, "doc_id long, toxic double, terms array<long>, counts array<long>")
        .groupBy("terms", "counts")
        .agg(F.count("*").alias("examples"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("first_id"))
        .collect()
    )
    plain = [v for v in grouped if not v["terms"]]
    return ExampleIndex.build(
        vocabulary, term_weights, [v for v in grouped if v["terms"]],
        (sum(v["examples"] for v in plain), sum(v["toxic"] for v in plain)),
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 30) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) from 0 to 1.

    Returns doc_id, ``score``, ``predicted`` (1 from 0.5 on) and
    ``evidence``, the ids of the nearest examples.  A null, empty or unknown
    text gets the rate among examples without known terms.  Repeated rows
    are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for part in slices(batches, "text"):
            rows, terms, counts = _known_terms(part, model.vocabulary)
            edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
            results = []
            for low, high in zip(edges[:-1], edges[1:]):
                key = (terms[low:high].tobytes(), counts[low:high].tobytes())
                if key not in known:
                    if len(known) > 100_000:
                        known.clear()
                    known[key] = model.score(terms[low:high], counts[low:high], neighbours)
                results.append(known[key])
            scores = np.array([s for s, _ in results])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(scores),
                    pa.array((scores >= 0.5).astype(np.int32)),
                    pa.array([e for _, e in results], pa.list_(pa.int64())),
                ],
                ["doc_id", "score", "predicted", "evidence"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out fifth (id checksum divisible
    by five).  Labels of one id that contradict each other are left out."""
    known = (
        labels.where(id_remainder(5) != 0)
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
    )
    return docs.select("doc_id", "text").where(id_remainder(5) != 0).join(known.select("doc_id", "toxic"), "doc_id")


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths."""
    docs = read_table(spark, source_dir, "documents")
    index = fit_examples(training_rows(docs, read_table(spark, source_dir, "labels")), docs)
    return score_toxicity(docs, index).withColumn("held_out", id_remainder(5) == 0)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with all columns.

    Scores travel with the text through one pass, so repeated ids with
    different texts are judged row by row."""
    labels = read_table(spark, source_dir, "labels")
    index = fit_examples(training_rows(docs, labels), docs)
    fields = docs.schema
    shared = spark.sparkContext.broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches, "text"):
            rows, terms, counts = _known_terms(part, model.vocabulary)
            edges = np.searchsorted(rows, np.arange(part.num_rows + 1))
            harmless = [model.score(terms[a:b], counts[a:b], 30)[0] < 0.5 for a, b in zip(edges[:-1], edges[1:])]
            yield part.filter(pa.array(harmless, pa.bool_()))

    return docs.mapInArrow(keep, fields)
