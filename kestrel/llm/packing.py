"""Sum-of-squares packing of tokenised documents into fixed-length sequences.

Every document becomes its token ids and one closing id.  Full sequences are cut from
its start; the rest is placed online: of all fill levels it fits into, it goes to the one
that minimises the sum of the squared numbers of partially filled windows per level.
The numbers live in one array indexed by level.  When a task's input ends, or too many
windows are open, the open ones are packed tightly by cutting, so that a task leaves at most one
partially filled sequence.

Each input partition packs its own sequences, without a shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import slices

LENGTH = 1024
CLOSING_ID = 0
# Partially filled windows that a task holds before it packs them tightly.
OPEN_WINDOWS = 8192
# The pattern's look-ahead overflows the faster engine's stack on very long white space, which is
# told by a block of this many characters without anything else.
LONG_SPACE = 50_000
# How byte-level BPE vocabularies of this family cut texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """Token ids of texts as little-endian unsigned 32-bit bytes, the same as
    ``tokenizers`` gives for the whole text.

    The vocabulary of the ``tokenizers`` file is applied with ``tiktoken``, which is several
    times faster; texts with a special token's string or very long white space in them go
    through ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # The vocabulary writes printable bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in special}
        self.encode_ordinary = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                             special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        blocks = (text[i:i + LONG_SPACE] for i in range(0, len(text), LONG_SPACE))
        if self.special.search(text) or any(map(str.isspace, blocks)):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def tokens_of(path: str) -> Tokens:
    return Tokens(path)


class SumOfSquares:
    """Online packing of pieces (id, start, ids, tokens) into windows of ``length`` ids."""

    def __init__(self, length: int, first_sequence: int, open_windows: int = OPEN_WINDOWS):
        self.length, self.next, self.limit = length, first_sequence, open_windows
        self.counts = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list] = {}

    def close(self, pieces: list):
        """Yields the pieces of one finished sequence with its number and their offsets."""
        offset = 0
        for name, start, ids, tokens in pieces:
            yield name, start, ids, tokens, self.next, offset
            offset += len(ids) // 4
        self.next += 1

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) whose choice gives the least sum of squares."""
        counts, length = self.counts, self.length
        change = 2 * (counts[1 + size:length] - counts[1:length - size]) + 2
        change[counts[1:length - size] == 0] = np.iinfo(np.int64).max
        best, level = 2 * counts[size] + 1, 0
        if len(change) and change.min() < best:
            level = int(change.argmin()) + 1
            best = change[level - 1]
        if counts[length - size] and 1 - 2 * counts[length - size] <= best:
            level = length - size
        return level

    def add(self, name, ids: bytes):
        tokens = len(ids) // 4
        cut = tokens - tokens % self.length
        for start in range(0, cut, self.length):
            yield from self.close([(name, start, ids[4 * start:4 * (start + self.length)], tokens)])
        size = tokens - cut
        if not size:
            return
        level = self.level_for(size)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append((name, cut, ids[4 * cut:], tokens))
        if level + size == self.length:
            yield from self.close(window)
        else:
            self.windows.setdefault(level + size, []).append(window)
            self.counts[level + size] += 1
            if self.counts.sum() > self.limit:
                yield from self.finish()

    def finish(self):
        """Pack what is open tightly: pieces are cut where a sequence is full."""
        held, room = [], self.length
        for level in sorted(self.windows, reverse=True):
            for name, start, ids, tokens in (p for window in self.windows[level] for p in window):
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    held.append((name, start, part, tokens))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        yield from self.close(held)
                        held, room = [], self.length
        if held:
            yield from self.close(held)
        self.windows.clear()
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, closing_id: int = CLOSING_ID,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` ids.

    Returns doc_id, start (ids of the document before the piece), ids (little-endian
    unsigned 32-bit), doc_tokens (ids of the document, closing one included), sequence_id
    and offset (ids of the sequence before the piece).  Each id lies in exactly one
    piece.  A null text is empty and has the closing id alone; rows with equal or null
    ids are packed each for itself.  Sequences shorter than ``length`` are
    to be padded.  ``tokenizer_path`` is a ``tokenizers`` file that every executor can read.
    """
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def pack(batches):
        encode, closing = tokens_of(tokenizer_path).encode, np.array([closing_id], "<u4").tobytes()
        packer = SumOfSquares(length, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            rows = [piece for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for piece in packer.add(name, encode(text or "") + closing)]
            if rows:
                yield batch_of(rows)
        rows = list(packer.finish())
        if rows:
            yield batch_of(rows)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
