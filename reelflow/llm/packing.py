"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open
windows.  A piece goes to the open window it fits best; when none can take
it, the fullest window is topped up with the head of the piece and emitted.
At the end the open windows are merged, and what is left is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.documents import read_table

GPT2_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
#: Runs of so many blanks go through the whole tokenizer: the split pattern
#: looks back over a run, and tiktoken gives up at about a million.
LONG_BLANKS = 500_000


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from text to token ids (little-endian 32-bit) for the JSON
    definition of a tokenizer, without added special tokens.

    Byte-level BPE with the usual split pattern is encoded by tiktoken, a text
    at a time, so new words cost no more than known ones.  Any other tokenizer,
    and any text holding a special token, goes through the tokenizer as a
    whole, which is only loaded then.
    """

    @functools.cache
    def tokenizer():
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(definition)

    def whole(text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in tokenizer().encode(text, add_special_tokens=False).ids)

    parsed = json.loads(definition)
    encode, special = _byte_level_encode(parsed), [t["content"] for t in parsed.get("added_tokens") or []]
    if encode is None:
        return whole
    long_blanks = re.compile(rf"(?<!\s)\s{{{LONG_BLANKS}}}")

    def quick(text: str) -> bytes:
        if any(token in text for token in special) or len(text) >= LONG_BLANKS and long_blanks.search(text):
            return whole(text)
        ids = encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return quick


def _byte_level_encode(definition: dict) -> Callable[[str], list[int]] | None:
    """An encoder from merge ranks, or None when the definition isn't plain
    byte-level BPE whose ids follow the order of its merges."""
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not definition.get("normalizer")
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not model.get("ignore_merges")
    )
    if not plain:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Byte-level vocabularies show visible Latin-1 characters as themselves
    # and the other bytes as the characters from 256 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shown = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - visible))}
    special = {t["content"] for t in definition.get("added_tokens") or []}
    ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    import tiktoken

    return tiktoken.Encoding("words", pat_str=GPT2_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WindowPacker:
    """Places runs of tokens into sequences with a fixed number of windows
    open.  ``place`` and ``finish`` yield closed sequences: lists of
    (document, start, length) whose lengths add up to at most ``size``."""

    def __init__(self, size: int = 2048, open_windows: int = 16):
        if size < 1 or open_windows < 1:
            raise ValueError("size and open_windows must be positive")
        self.size = size
        self.windows: list[list] = [[size, []] for _ in range(open_windows)]

    def place(self, document, tokens: int) -> Iterator[list[tuple]]:
        start = 0
        while tokens - start >= self.size:
            yield [(document, start, self.size)]
            start += self.size
        while rest := tokens - start:
            fitting = [w for w in self.windows if w[0] >= rest]
            window = min(fitting or self.windows, key=lambda w: w[0])
            taken = min(rest, window[0])
            window[1].append((document, start, taken))
            window[0] -= taken
            start += taken
            if not window[0]:
                yield window[1]
                window[:] = [self.size, []]

    def finish(self) -> Iterator[list[tuple]]:
        """Merge the open windows, then cut the rest at powers of two."""
        pieces = [p for w in sorted(self.windows, key=lambda w: w[0]) for p in w[1]]
        left = sum(length for _, _, length in pieces)
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left, sequence = left - room, []
            while room:
                document, start, length = pieces.pop()
                taken = min(room, length)
                sequence.append((document, start, taken))
                room -= taken
                if taken < length:
                    pieces.append((document, start + taken, length - taken))
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_json: str, size: int = 2048, end_id: int = 1, open_windows: int = 16) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is the end id alone.  Each row of ``docs`` is packed on its
    own, so repeated rows are packed repeatedly.  ``ids`` holds the piece's
    token ids as little-endian 32-bit integers, ``ids_crc32`` their checksum.
    An empty table gives no rows.  A partition's rows are packed in order;
    its memory holds the open windows only, and a retried task gives the
    same sequences.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(tokenizer_json), WindowPacker(size, open_windows)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def add(sequence: list[tuple]) -> None:
            nonlocal sequence_id, held
            offset = 0
            for (doc_id, ids), start, length in sequence:
                part = ids[4 * start : 4 * (start + length)]
                rows.append((doc_id, start, length, zlib.crc32(part), len(ids) // 4, sequence_id, offset, part))
                offset += length
                held += len(part)
            sequence_id += 1

        def batch() -> pa.RecordBatch:
            nonlocal held
            names = [field.split()[0] for field in PIECES.split(", ")]
            types = [pa.int64()] * 7 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 8
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
            rows.clear()
            held = 0
            return made

        for part in batches:
            for doc_id, text in zip(part.column("doc_id"), part.column("text")):
                ids = encode(text.as_py() or "") + end
                for sequence in packer.place((doc_id.as_py(), ids), len(ids) // 4):
                    add(sequence)
                if held > 1 << 20:
                    yield batch()
        for sequence in packer.finish():
            add(sequence)
        yield batch()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer file; the folder is the argument or the
    environment variable ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, without the ids."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_definition()).drop("ids")
