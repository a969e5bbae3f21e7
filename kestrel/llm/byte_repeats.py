"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same
or another document, is removed.  The texts that could hold equal strings meet in one
shard (see ``passages``).  There a logarithmic family of suffix arrays finds them: the
suffixes of each batch are sorted, merge-scanned against the sorted levels that are
there, and form a new level; levels of about equal size are merged, so that a shard of n
batches has about log n levels.  Suffixes are compared by their first ``LENGTH`` bytes only.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from kestrel.llm.passages import (
    Runs, apply_ranges, keyed, least_runs, recurring, repeated_passages, scrambled, spread)

LENGTH = 200
GRAM = 24
# Text whose suffixes enter a shard's index at a time.
BATCH_BYTES = 1 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)


def eights(data: bytes) -> np.ndarray:
    """The eight bytes from every position on as one number (zeros follow the end)."""
    return np.ndarray((len(data),), "<u8", data + b"\0" * 8, strides=(1,))


def fingerprints(data: bytes, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes (a multiple of 8) from every position on."""
    have, size, factor = scrambled(eights(data)), 8, _STEP
    total, done = None, 0
    while True:
        if length // size & 1:
            part = have if not done else have[done:]
            if total is None:
                total = part
            else:
                total = total[:len(part)] * factor + part[:len(total)]
            done += size
        if done == length:
            return total[:max(0, len(data) - length + 1)]
        have = have[:-size] * factor + have[size:] if len(have) > size else have[:0]
        size, factor = 2 * size, factor * factor + np.uint64(2)


def cut_bytes(text: bytes, length: int = LENGTH):
    """The runs of a text's windows (see ``repeated_passages``), or None if it has none."""
    if len(text) < length:
        return None
    grams = scrambled(fingerprints(text, GRAM))
    first, end, anchors = least_runs(grams, length - GRAM + 1)
    return first, anchors, recurring(anchors, grams), [text[a:z + length - 1] for a, z in zip(first.tolist(), end.tolist())]


class IndexFamily:
    """Suffix arrays of the batches of a text, merged so that no two are of similar size.

    A level holds different strings of ``length`` bytes (a multiple of 8) in alphabetical
    order: where each starts and, for a quick search, its first eight bytes.  ``repeated``
    tells for every position of the text whether its string has been met before or since.
    """

    def __init__(self, text: bytes, length: int):
        self.text = np.ndarray((len(text),), ">u8", text + b"\0" * 8, strides=(1,))
        self.length = length
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(len(text), bool)

    def add(self, starts: np.ndarray):
        """Index the strings at ``starts`` and mark those that are repeated."""
        starts, first = self._sorted(starts)
        times = np.diff(np.append(first, len(starts)))
        self.repeated[starts[np.repeat(times > 1, times)]] = True
        starts = starts[first]
        keys, larger = self._eight(starts), []
        while self.levels and len(starts):
            level, level_keys = self.levels.pop()
            place, equal = self._places(level, level_keys, starts, keys)
            self.repeated[starts[equal]] = self.repeated[level[place[equal]]] = True
            starts, keys, place = starts[~equal], keys[~equal], place[~equal]
            if len(level) < 2 * len(starts):
                starts, keys = np.insert(level, place, starts), np.insert(level_keys, place, keys)
            else:
                larger.append((level, level_keys))
        self.levels += larger[::-1]
        if len(starts):
            self.levels.append((starts, keys))

    def _eight(self, starts: np.ndarray, depth: int = 0) -> np.ndarray:
        """Eight bytes of each string as a number that sorts like them."""
        return self.text[starts + depth].astype(np.uint64)

    def _sorted(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strings in alphabetical order and the first place of each different one.

        Sorts by eight bytes at a time, in each step only those that are still tied.
        """
        keys = self._eight(starts)
        order = np.argsort(keys)
        starts, keys = starts[order], keys[order]
        tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        for depth in range(8, self.length + 8, 8):
            held = group[tied]
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (held[1:] != held[:-1]))[:len(tied)])
            times = np.diff(np.append(first, len(tied)))
            group[tied] = np.repeat(tied[first], times)
            tied = tied[np.repeat(times > 1, times)]
            if depth == self.length or not len(tied):
                break
            keys = self._eight(starts[tied], depth)
            order = np.lexsort((keys, group[tied]))
            starts[tied], keys = starts[tied[order]], keys[order]
        return starts, np.flatnonzero(group == np.arange(len(starts)))

    def _places(self, level: np.ndarray, level_keys: np.ndarray, starts: np.ndarray, keys: np.ndarray):
        """Where each string belongs in a level, and whether it is there already."""
        low, high = np.searchsorted(level_keys, keys, "left"), np.searchsorted(level_keys, keys, "right")
        equal = np.zeros(len(starts), bool)
        searched = np.flatnonzero(low < high)
        while len(searched):
            middle = (low[searched] + high[searched]) >> 1
            order = self._compared(level[middle], starts[searched])
            low[searched] = np.where(order < 0, middle + 1, np.where(order == 0, middle, low[searched]))
            high[searched] = np.where(order < 0, high[searched], middle)
            equal[searched] = order == 0
            searched = searched[low[searched] < high[searched]]
        return low, equal

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the left string comes before the right one, equals or follows it;
        both begin with the same eight bytes."""
        out, open_ = np.zeros(len(left), np.int8), np.arange(len(left))
        for depth in range(8, self.length, 8):
            one, other = self._eight(left, depth), self._eight(right, depth)
            out[open_] = (one > other).astype(np.int8) - (one < other)
            same = one == other
            open_, left, right = open_[same], left[same], right[same]
            if not len(open_):
                break
        return out


def repeated_in(shard: list[Runs], length: int = LENGTH, batch_bytes: int = BATCH_BYTES):
    """The ranges of bytes in a shard's runs that a repeated window covers."""
    anchors, counts = np.unique(np.concatenate([r.anchor for r in shard]), return_counts=True)
    # Equal contents lie in the index once, with their number: a passage that very many
    # documents share stays small.
    number: dict[bytes, int] = {}
    doc, mark, start, of = [], [], [], []
    for runs in shard:
        chosen = np.flatnonzero((counts[np.searchsorted(anchors, runs.anchor)] > 1) | (runs.again > 0))
        if not len(chosen):
            continue
        content, ends = runs.content(), np.cumsum(runs.size)
        of += [number.setdefault(content[a:z], len(number)) for a, z in zip(
            (ends - runs.size)[chosen].tolist(), ends[chosen].tolist())]
        for column, values in ((doc, runs.doc), (mark, runs.mark), (start, runs.start)):
            column.append(values[chosen])
    if not number:
        return [np.array([], np.int64)] * 4
    size, of = np.fromiter(map(len, number), np.int64, len(number)), np.array(of)
    family = IndexFamily(b"".join(number), length)
    del number
    family.repeated |= np.repeat(np.bincount(of) > 1, size)
    windows, count = window_places(size, length), size - length + 1
    for batch in np.split(windows, np.searchsorted(windows, np.arange(batch_bytes, size.sum(), batch_bytes))):
        family.add(batch)
    held = np.concatenate(doc), np.concatenate(mark), np.concatenate(start), of
    return spread(family.repeated[windows], count, held, length)


def window_places(size: np.ndarray, length: int) -> np.ndarray:
    """Where the windows of contents of these sizes start, with the contents end to end."""
    count = size - length + 1
    return np.arange(count.sum()) + np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count)


def without_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    kept, at = [], 0
    for first, last in ranges:
        kept.append(text[at:first])
        at = last
    return b"".join([*kept, text[at:]])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept, the remaining bytes, which may begin or end within a character.

    ``length`` is a multiple of 8 of at least 32.  A null text is empty; repeated rows
    repeat each other's text and lose it like any other copies.
    """
    return _reported(docs, length, id_column, text_column, lambda kept: kept, "kept binary")


def repeated_byte_digests(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Like ``remove_repeated_bytes`` with ``kept_sha256`` in the place of the remaining bytes."""
    return _reported(docs, length, id_column, text_column, lambda kept: hashlib.sha256(kept).hexdigest(),
                     "kept_sha256 string")


def _reported(docs, length, id_column, text_column, last, field):
    texts = keyed(docs, id_column, text_column)
    ranges = repeated_passages(texts, lambda t: cut_bytes(t, length), lambda runs: repeated_in(runs, length))

    def report(text: bytes, found: list[tuple[int, int]]):
        return len(text), sum(z - a for a, z in found), len(found), last(without_ranges(text, found))

    return apply_ranges(texts, ranges, report, "n_bytes long, n_removed long, n_spans long, " + field)
