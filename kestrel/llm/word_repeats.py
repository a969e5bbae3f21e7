"""Removal of long word sequences that an earlier document holds already.

Every word covered by a window of ``WINDOW`` words that also starts in a document with a
smaller id is removed.  Windows that could be equal meet in one shard (see ``passages``).  A
compressed FM-index of the shard's texts answers where a window occurs: its
Burrows-Wheeler transform lies in a wavelet matrix of packed bits, and backward search narrows the
interval of matching suffixes word by word, for very many ends of matches at once.  This gives the
matching statistics of the documents up to ``WINDOW`` words; where they reach it, the
smallest document id in the interval tells who loses the words.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from kestrel.llm.passages import Runs, apply_ranges, keyed, least_runs, repeated_passages, scrambled, spread

WINDOW = 13
GRAM = 3
# Windows searched at once.
AT_ONCE = 1 << 19


# Other white space as spaces, and a factor for the bytes of a word by their place in it.
_SPACES = bytes(32 if chr(b) in "\t\n\v\f\r" else b for b in range(256))
_FACTORS = scrambled(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def plain_words(text: bytes) -> bytes:
    """The words of a text joined by single spaces."""
    joined = text.translate(_SPACES).strip(b" ")
    return b" ".join(joined.split()) if b"  " in joined else joined


def cut_words(text: bytes, window: int = WINDOW):
    """The runs of a text's word windows (see ``repeated_passages``), or None if it has none."""
    joined = plain_words(text) + b" "
    letters = np.frombuffer(joined, np.uint8)
    at = np.concatenate(([0], np.flatnonzero(letters == 32) + 1))
    count = len(at) - 1
    if count < window:
        return None
    place = np.arange(len(letters)) - np.repeat(at[:-1], np.diff(at))
    hashes = scrambled(np.add.reduceat(letters * _FACTORS[place % len(_FACTORS)], at[:-1]))
    grams = hashes[:count - GRAM + 1]
    for i in range(1, GRAM):
        grams = scrambled(grams) + hashes[i:count - GRAM + 1 + i]
    first, end, anchors = least_runs(scrambled(grams), window - GRAM + 1)
    return first, anchors, np.zeros(len(first), np.uint8), [
        joined[a:z] for a, z in zip(at[first].tolist(), (at[end + window - 1] - 1).tolist())]


class WaveletMatrix:
    """Numbers in packed bits by level, with counts of a number before any position."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(128 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))
        self.begin = self._follow(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))

    def _follow(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(values >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        return self._follow(values, at) - self.begin[values]


class FmIndex:
    """Backward search for patterns of up to ``depth`` symbols in a text of numbers.

    Suffixes are sorted by more than ``depth`` symbols, which keeps the intervals of all such
    patterns exact.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, size = text.astype(np.int64), 1
        # For sequences of 1, 2, 4 ... symbols: their number at each place, and where its suffixes begin.
        self.known = []
        while size <= depth:
            self.known.append((size, rank, np.concatenate(([0], np.cumsum(np.bincount(rank))))))
            key = rank * (int(rank.max(initial=0)) + 1)
            key[:-size] += rank[size:]
            order = np.argsort(key)
            new = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(new) - 1
            size *= 2
        self.suffixes = order
        self.matrix = WaveletMatrix(text[order - 1])
        self.first = self.known[0][2]

    def matches(self, text: np.ndarray, ends: np.ndarray, most: int, copied: np.ndarray):
        """Matching statistics: how many symbols up to each of ``ends`` occur elsewhere too, ``most``
        at most, and the intervals of the suffixes that begin with the matches of full length.

        ``copied`` marks ends in texts that the index holds once for several documents, where
        a single suffix is a match already.  The search goes on from the longest sequence
        whose interval is known from sorting the suffixes.
        """
        lengths, limit = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        place, longest = np.arange(len(ends)), most
        for size, rank, first in reversed(self.known):
            number = rank[ends[place] - size + 1]
            below, above = first[number], first[number + 1]
            more = above - below + copied[place] > 1
            found = place[more]
            low[found], high[found], lengths[found], limit[found] = below[more], above[more], size, longest
            place, longest = place[~more], size - 1
        place = np.flatnonzero(lengths < limit)
        while len(place):
            symbol = text[ends[place] - lengths[place]]
            both = self.matrix.count(np.concatenate((symbol, symbol)), np.concatenate((low[place], high[place])))
            below, above = self.first[symbol] + both[:len(place)], self.first[symbol] + both[len(place):]
            more = above - below + copied[place] > 1
            place = place[more]
            low[place], high[place] = below[more], above[more]
            lengths[place] += 1
            place = place[lengths[place] < limit[place]]
        full = lengths == most
        return lengths, low[full], high[full]


def repeated_in(shard: list[Runs], window: int = WINDOW):
    """The ranges of words in a shard's runs that a window of an earlier document covers."""
    anchors, counts = np.unique(np.concatenate([r.anchor for r in shard]), return_counts=True)
    # Equal contents are indexed once, for the earliest document that has them.
    number: dict[bytes, int] = {}
    doc, mark, start, of = [], [], [], []
    for runs in shard:
        chosen = np.flatnonzero(counts[np.searchsorted(anchors, runs.anchor)] > 1)
        if len(chosen):
            content, ends = runs.content(), np.cumsum(runs.size)
            of += [number.setdefault(content[a:z], len(number)) for a, z in zip(
                (ends - runs.size)[chosen].tolist(), ends[chosen].tolist())]
            for column, values in ((doc, runs.doc), (mark, runs.mark), (start, runs.start)):
                column.append(values[chosen])
    if not number:
        return [np.array([], np.int64)] * 4
    doc, mark, start, of = np.concatenate(doc), np.concatenate(mark), np.concatenate(start), np.array(of)
    earliest = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(earliest, of, doc)

    symbols: dict[bytes, int] = defaultdict(itertools.count(1).__next__)
    size = np.fromiter((c.count(b" ") for c in number), np.int64, len(number)) + 1
    begin = np.cumsum(size + 1) - size - 1
    text = np.zeros(int((size + 1).sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[begin + size] = False
    text[inside] = np.fromiter(map(symbols.__getitem__, b" ".join(number).split()), np.int64, int(size.sum()))
    index = FmIndex(text, window)
    owner = np.repeat(np.arange(len(size)), size + 1)
    docs = np.append(earliest[owner[index.suffixes]], 0)
    count = size - window + 1
    source = np.repeat(np.arange(len(size)), count)
    starts = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
    # The earliest document that has each window, as far as the search finds one elsewhere.
    least, copied = np.full(len(starts), np.iinfo(np.int64).max), np.bincount(of) > 1
    for a in range(0, len(starts), AT_ONCE):
        ends = starts[a:a + AT_ONCE] + window - 1
        lengths, low, high = index.matches(text, ends, window, copied[source[a:a + AT_ONCE]])
        lows, where, which = np.unique(low, return_index=True, return_inverse=True)
        if len(lows):
            least[a + np.flatnonzero(lengths == window)] = np.minimum.reduceat(
                docs, np.stack((lows, high[where]), axis=1).ravel())[::2][which]

    # Of the documents that share a content, the earliest keeps what only they have.
    own, later = earliest[source], doc > earliest[of]
    return [np.concatenate(parts) for parts in zip(*(
        spread(hit, count, (doc[chosen], mark[chosen], start[chosen], of[chosen]), window)
        for hit, chosen in ((least < own, ~later), (least <= own, later))))]


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept, the remaining words
    joined by single spaces.

    Words are what ASCII white space separates.  A null text has none.  Rows of one id count as one
    document, so repeated rows do not remove each other's words; rows without an id
    come after all others.
    """
    return _reported(docs, window, id_column, text_column, lambda kept: kept.decode(), "kept string")


def repeated_word_digests(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Like ``remove_repeated_words`` with ``kept_sha256`` in the place of the remaining words."""
    return _reported(docs, window, id_column, text_column, lambda kept: hashlib.sha256(kept).hexdigest(),
                     "kept_sha256 string")


def _reported(docs, window, id_column, text_column, last, field):
    texts = keyed(docs, id_column, text_column)
    ranges = repeated_passages(texts, lambda t: cut_words(t, window), lambda runs: repeated_in(runs, window))

    def report(text: bytes, found: list[tuple[int, int]]):
        words = text.split()
        kept, at = [], 0
        for a, z in found:
            kept += words[at:a]
            at = z
        kept += words[at:]
        return len(words), len(words) - len(kept), last(b" ".join(kept))

    return apply_ranges(texts, ranges, report, "n_words long, n_removed long, " + field)
