"""Log-probabilities of texts under a smoothed n-gram model.

The model is a weighted backoff automaton over words.  A state is the word
before; a pair of words seen in training is an arc, and every state has a
failure arc to the root, where single words are scored.  A text is read once
from left to right, carrying the state and adding up the weights.

The counts grow with the corpus and never meet in one place.  Documents are
dealt into blocks of bounded size.  Each block sends its distinct words and
pairs, cut by hash range, to the tasks that add up the counts, and gets back
the totals of its own ones: the part of the automaton that its texts use.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.documents import id_remainder, read_table
from reelflow.llm.text import joined_bytes, mix, word_hashes

BLOCK_BYTES = 8 << 20
#: Weight of the single-word model against a state's own counts.
BACKOFF = 400.0
_END = np.uint64(0x0E0D0E0D0E0D0E0D)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, the hash of each
    token's pair with the one before, and each token's row."""
    hashes, rows = word_hashes(*joined_bytes(texts.combine_chunks()))
    ends = np.searchsorted(rows, np.arange(len(texts)), "right")
    words = np.insert(hashes, ends, _END)
    rows = np.insert(rows, ends, np.arange(len(texts)))
    before = np.concatenate([[_END], words[:-1]])[: len(words)]  # a text begins in the state after an end
    return words, mix(before * np.uint64(0x9E3779B97F4A7C15) + words), rows


def _planes(keys: np.ndarray, size: int) -> bytes:
    """The leading bytes of sorted keys, byte by byte: they compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    keys = np.zeros((planes.shape[1], 8), np.uint8)
    keys[:, :size] = planes.T
    return keys.view(">u8").ravel().astype(np.uint64)


#: Kind of key and its bytes: chance matches matter less for pairs.
KEY_BYTES = {0: 8, 1: 6}


def _distinct(keys: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    if KEY_BYTES[kind] < 8:
        keys = keys & ~np.uint64((1 << (64 - 8 * KEY_BYTES[kind])) - 1)
    return np.unique(keys, return_inverse=True)


def score_texts(docs: DataFrame, training: str, backoff: float = BACKOFF) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from the rows for
    which the boolean column ``training`` is true.

    Returns doc_id, ``training``, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one single words) and score (the
    automaton), both as log10 probabilities.  A null or empty text is its end
    token alone; ids may repeat.  Without training rows all words are
    unknown.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    dealt = docs.select(
        "doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    ).repartition(blocks, "block")

    def count(block: pa.Table) -> pa.Table:
        words, pairs, rows = _tokens(block.column("text"))
        trained = block.column("training").to_numpy()[rows].astype(np.float64)
        made = []
        for kind, keys in enumerate((words, pairs)):
            keys, index = _distinct(keys, kind)
            counts = np.bincount(index, trained, len(keys)).astype(np.uint32)
            ranges = (keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
            edges = np.searchsorted(ranges, np.arange(blocks + 1, dtype=np.uint64))
            for part in np.flatnonzero(np.diff(edges)):
                low, high = edges[part], edges[part + 1]
                made.append((part, block.column("block")[0].as_py(), kind, _planes(keys[low:high], KEY_BYTES[kind]), zlib.compress(counts[low:high].tobytes(), 1)))
        return pa.table([pa.array(c) for c in zip(*made)], ["range", "block", "kind", "keys", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        made = []
        for kind in KEY_BYTES:
            own = part.filter(pa.array(part.column("kind").to_numpy() == kind))
            if not own.num_rows:
                continue
            keys = [_from_planes(k.as_py(), KEY_BYTES[kind]) for k in own.column("keys")]
            counts = np.concatenate([np.frombuffer(zlib.decompress(c.as_py()), np.uint32) for c in own.column("counts")])
            _, index = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(index, counts)
            ends = np.cumsum([len(k) for k in keys])
            seen = (int(totals.sum()), int((totals > 0).sum())) if kind == 0 else (0, 0)
            for row, total in enumerate(np.split(totals[index].astype(np.uint64), ends[:-1])):
                once = seen if row == 0 else (0, 0)
                made.append((own.column("range")[row].as_py(), own.column("block")[row].as_py(), kind, zlib.compress(total.tobytes(), 1), *once))
        return pa.table([pa.array(c) for c in zip(*made)], ["range", "block", "kind", "counts", "tokens", "words"])

    counted = dealt.groupBy("block").applyInArrow(count, "range long, block long, kind long, keys binary, counts binary")
    totals = counted.groupBy("range").applyInArrow(add_up, "range long, block long, kind long, counts binary, tokens long, words long")
    # One row, joined within the same query so that texts are dealt out once.
    sums = totals.agg(F.sum("tokens").alias("all_tokens"), F.sum("words").alias("all_words"))
    totals = totals.drop("tokens", "words").join(F.broadcast(sums))

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        words, pairs, rows = _tokens(block.column("text"))
        tokens, distinct = counts.column("all_tokens")[0].as_py(), counts.column("all_words")[0].as_py()
        counts = counts.sort_by("range")
        known = []
        for kind, keys in enumerate((words, pairs)):
            own = counts.filter(pa.array(counts.column("kind").to_numpy() == kind))
            total = np.concatenate([np.frombuffer(zlib.decompress(c.as_py()), np.uint64) for c in own.column("counts")])
            known.append(total[_distinct(keys, kind)[1]].astype(np.float64))
        seen, together = known
        # The end token has one key in the block, so its count serves the first state.
        state = np.concatenate([seen[words == _END][:1], seen[:-1]])
        single = (seen + 1) / (tokens + distinct + 1)
        failure = backoff / (state + backoff)
        arcs = np.log10(np.where(together > 0, together / (state + backoff), 0) + failure * single)
        n = len(block)
        per_row = [np.bincount(rows, w, n) for w in (None, seen > 0, np.log10(single), arcs)]
        return pa.table(
            [block.column("doc_id"), block.column("training"), pa.array(per_row[0].astype(np.int64)), pa.array(per_row[1].astype(np.int64)),
             pa.array(np.full(n, tokens, np.int64)), pa.array(per_row[2]), pa.array(per_row[3])],
            ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    fields = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, fields)


def score_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents, learnt from six sevenths of them by id."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs.withColumn("training", ~(id_remainder(7) == 2)), "training")
    return scored.withColumn("held_out", ~F.col("training")).drop("training")
