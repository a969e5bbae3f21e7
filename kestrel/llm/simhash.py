"""Near duplicates by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where more than half of the XXH64 hashes of
its word shingles have it.  Documents are linked when their fingerprints differ in at
most ``RADIUS`` bits, and every document gets the smallest id it is linked to, directly
or through others.

Only different fingerprints are compared.  With the 64 bits in ``RADIUS + 3`` blocks,
two linked fingerprints agree in at least three of them, so each fingerprint
is put into one bucket per choice of three blocks.  A bucket with very many fingerprints
is divided once more by the bits that are still free, after which it can hold only a few
thousand different ones however large the corpus is.  No link is lost on either way.

Within a bucket the fingerprints lie as bit planes: word ``w`` of plane ``b`` holds bit ``b``
of 64 fingerprints.  One fingerprint is compared with 64 others at once by adding its
differing planes into carry-save counters, and a block of 64 is abandoned as soon as all
of its distances exceed the radius.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.support import slices, staged, text_bytes, unused

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
# Fingerprints in a bucket beyond which it is divided by its free bits.
LARGE_BUCKET = 1024

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, lower-cased (A-Z) and cut at white space; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row; a null text has no words."""

    def sign(batches):
        for batch in slices(batches):
            marks = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(sign, "doc_id long, fingerprint long")


def _blocks(bits: list[int], n: int) -> list[int]:
    """``bits`` dealt to ``n`` runs of near equal length, as masks."""
    edges = [round(i * len(bits) / n) for i in range(n + 1)]
    return [sum(1 << b for b in bits[a:z]) for a, z in zip(edges, edges[1:])]


def _mask(bits: int) -> Column:
    """64 unsigned bits as a long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def bucket_masks(radius: int) -> list[tuple[int, list[int]]]:
    """The bits that a bucket's fingerprints share and, for large buckets, the further
    bits they share after the division: fingerprints within ``radius`` bits of each
    other agree in all bits of at least one mask at either level."""
    out = []
    for shared in combinations(_blocks(list(range(64)), radius + 3), 3):
        mask = sum(shared)
        free = [b for b in range(64) if not mask >> b & 1]
        out.append((mask, [sum(c) for c in combinations(_blocks(free, radius + 2), 2)]))
    return out


def planes_of(values: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints (a multiple of 64): row b holds their bits b, 64 to a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _beyond(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is greater than ``radius``."""
    greater, equal = np.zeros_like(counter[0]), np.full_like(counter[0], _ALL)
    for level in range(len(counter) - 1, -1, -1):
        if radius >> level & 1:
            equal &= counter[level]
        else:
            greater |= equal & counter[level]
            equal &= ~counter[level]
    return greater


def close_lanes(planes: np.ndarray, query: np.ndarray, word: np.ndarray, lanes: np.ndarray,
                radius: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``query[i]`` with the fingerprints ``lanes[i]`` of word ``word[i]``.

    Returns the indices i that have a match and the matching lanes of each.
    """
    index = np.arange(len(query))
    counter = [np.zeros(len(query), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = ~lanes
    for first in range(0, 64, step):
        for bit in range(first, first + step):
            carry = planes[bit][word] ^ (np.uint64(0) - (query >> np.uint64(bit) & np.uint64(1)))
            for level, held in enumerate(counter):
                counter[level], carry = held ^ carry, held & carry
            over |= carry
        far = over | _beyond(counter, radius)
        alive = far != _ALL
        index, query, word, over, far = (x[alive] for x in (index, query, word, over, far))
        counter = [held[alive] for held in counter]
        if not len(index):
            break
    return index, ~far[:len(index)]


def bucket_links(values: np.ndarray, sizes: np.ndarray, radius: int,
                 at_once: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """For buckets of fingerprints laid end to end: every position and the position of
    the first one of its bucket that it is linked to, through others where need be."""
    # Buckets get whole 64-lane words of their own, or share one with other small buckets.
    place, fill = np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        if fill % 64 + size > 64:
            fill += -fill % 64
        place[i] = fill
        fill += size
    padded = np.zeros(fill + -fill % 64, np.uint64)
    starts = np.cumsum(sizes) - sizes
    lane_of = np.arange(len(values)) - np.repeat(starts - place, sizes)
    padded[lane_of] = values
    position = np.zeros(len(padded), np.int64)
    position[lane_of] = np.arange(len(values))
    planes = planes_of(padded)
    first = np.repeat(place, sizes)
    # One comparison per fingerprint and word of its bucket, up to the fingerprint's own lane.
    words = lane_of // 64 - first // 64 + 1
    root = np.arange(len(values))
    for a, z in _runs(words, at_once):
        count = words[a:z]
        own = np.repeat(np.arange(a, z), count)
        word = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + first[own] // 64
        low = np.maximum(first[own] - word * 64, 0).astype(np.uint64)
        high = np.minimum(lane_of[own] - word * 64, 64)
        below = np.where(high >= 64, _ALL, (np.uint64(1) << np.minimum(high, 63).astype(np.uint64)) - np.uint64(1))
        index, match = close_lanes(planes, values[own], word, below & ~((np.uint64(1) << low) - np.uint64(1)), radius)
        lanes = np.unpackbits(match.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, lane = np.nonzero(lanes)
        _join(root, own[index[row]], position[word[index[row]] * 64 + lane])
    moved = np.flatnonzero(root != np.arange(len(values)))
    return moved, root[moved]


def _runs(counts: np.ndarray, at_once: int):
    """Ranges of consecutive entries whose counts add up to about ``at_once``."""
    total = np.cumsum(counts)
    start = 0
    while start < len(counts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + at_once, "right")))
        yield start, end
        start = end


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of ``left[i]`` and ``right[i]``; every root ends as its tree's least."""
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def fingerprint_links(marks: DataFrame, radius: int = RADIUS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other.

    ``marks`` has one row per fingerprint: fingerprint and the id that stands for it.
    """
    masks = bucket_masks(radius)
    fp = F.col("fingerprint")
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), fp.bitwiseAND(_mask(m)).alias("key"))
                     for i, (m, _) in enumerate(masks)))
    keyed = marks.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    shared = keyed.groupBy("mask", "key").count().where("count > 1")
    divide = F.element_at(F.array(*(F.array(*(_mask(m) for m in more)) for _, more in masks)),
                          F.col("mask") + 1)
    parts = F.when(F.col("count") > large_bucket, F.transform(divide, lambda m, i: F.struct(
        i.alias("part"), fp.bitwiseAND(m).alias("rest")))).otherwise(
        F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest"))))
    buckets = (keyed.join(shared, ["mask", "key"]).select("*", F.explode(parts).alias("p"))
               .groupBy("mask", "key", "p")
               .agg(F.collect_list("fingerprint").alias("fingerprints"), F.collect_list("id").alias("ids"))
               .where(F.size("ids") > 1).select("fingerprints", "ids"))

    def compare(batches):
        for batch in slices(batches, 4096):
            marks, ids = batch.column(0), batch.column(1)
            values = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            sizes = marks.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ids = ids.flatten().to_numpy(zero_copy_only=False)
            left, right = bucket_links(values, sizes, radius)
            yield pa.record_batch([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (long) and component_id, the
    smallest doc_id reachable over fingerprints within ``radius`` bits, itself included.

    Rows without an id get a fingerprint, link nothing and belong to no component.
    """
    marked = staged(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    marks = staged(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
                   "distinct-fingerprints")
    roots = components(fingerprint_links(marks, radius))
    groups = marks.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document, the one of the smallest id, of every component.
    Rows without an id stay."""
    dropped = unused(docs, "dropped_id")
    groups = near_duplicate_groups(docs, shingle_words, radius).where("doc_id != component_id")
    return docs.join(groups.select(F.col("doc_id").alias(dropped)), F.col("doc_id") == F.col(dropped), "left_anti")
