"""Benchmark passages in documents, found with Wu-Manber multi-pattern search.

Both sides are lower-cased (A-Z) and cut into words of digits, letters a-z and
non-ASCII characters.  The patterns are all windows of ``WINDOW`` consecutive words
of a benchmark item; an item of fewer words is one pattern.  For every pattern
length a shift table over blocks of two words tells how far the search may jump;
where the jump is zero, the block's bucket names the patterns that end with it and
a direct comparison of all their words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import schema_of, slices, staged, text_bytes, unused, with_text
from kestrel.session import fresh_path

WINDOW = 10
# Benchmark text that one search pass holds in memory, where its index takes about 60 times as
# much; more text takes more passes.
PASS_BYTES = 2 << 20

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PatternSearch:
    """Occurrences of equally long word-number patterns in a sequence of word numbers."""

    def __init__(self, patterns: dict[tuple[int, ...], set], length: int, words: int):
        self.length, self.block, self.words = length, min(2, length), words
        self.far = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = self.key(pattern[end - self.block:end])
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.buckets.setdefault(key, {})[pattern] = items

    def key(self, block) -> int:
        return block[0] * self.words + block[1] if self.block == 2 else block[0]

    def find(self, numbers: np.ndarray):
        """Yields (start, items) of every occurrence."""
        keys = (numbers[:-1] * self.words + numbers[1:] if self.block == 2 else numbers).tolist()
        at, end, shift, far = self.length - self.block, len(keys), self.shift.get, self.far
        while at < end:
            jump = shift(keys[at], far)
            if jump:
                at += jump
                continue
            start = at - self.length + self.block
            items = self.buckets[keys[at]].get(tuple(numbers[start:start + self.length].tolist()))
            if items:
                yield start, items
            at += 1


class BenchmarkSearch:
    """Finds the windows of a set of benchmark items in documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        patterns: dict[int, dict] = {}
        for item, text in items:
            sequence = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            length = min(window, len(sequence))
            for start in range(len(sequence) - length + 1 if length else 0):
                patterns.setdefault(length, {}).setdefault(tuple(sequence[start:start + length]), set()).add(item)
        self.searches = [PatternSearch(p, n, len(self.numbers) + 1) for n, p in sorted(patterns.items())]

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, the hit word ranges and the items found."""
        words = words_of(text)
        number = self.numbers.get
        numbers = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        ranges, found = [], set()
        for search in self.searches:
            if len(words) >= search.length:
                for start, items in search.find(numbers):
                    ranges.append((start, start + search.length))
                    found |= items
        return len(words), ranges, found


def covered(ranges: list[tuple[int, int]]) -> int:
    """Number of positions inside the union of ranges."""
    total = reached = 0
    for start, end in sorted(ranges):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def benchmark_passes(benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in groups of at most ``pass_bytes`` of text (or one
    longer item), read one after the other.  Items without an id or text have no windows."""
    part, held = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        data = text.encode()
        if part and held + len(data) > pass_bytes:
            yield part
            part, held = [], 0
        part.append((item, data))
        held += len(data)
    yield part


HITS = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                        keep: list[str] | None = None, window: int = WINDOW,
                        pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with the struct ``hits``: n_words, n_hit (words inside an occurrence
    of a benchmark window), items (sorted ids of the items found).

    ``keep`` names the columns to return (default: all).  A null text has no words.
    A column of the name ``hits`` is replaced.  Documents are scanned where they lie,
    without a shuffle.  A benchmark larger than ``pass_bytes`` is searched for in several passes
    over a staged copy of the documents, at once, with one pass of it in memory at a time.
    """
    keep = [c for c in (keep if keep is not None else docs.columns) if c != "hits"]
    rows, at = with_text(docs, keep, text_column)
    passes = benchmark_passes(benchmark, pass_bytes)
    first, second = next(passes), next(passes, None)
    schema = schema_of(rows, keep, "hits struct<n_words: bigint, n_hit: bigint, items: array<string>>")
    if second is not None:
        return _hits_of_passes(rows, keep, at, chain([first, second], passes), window, schema)
    items = docs.sparkSession.sparkContext.broadcast(first)

    def scan(batches):
        search = BenchmarkSearch(items.value, window)
        for batch in slices(batches, 2_000):
            results = map(search.scan, text_bytes(batch.column(at)))
            column = [{"n_words": n, "n_hit": covered(r), "items": sorted(found)} for n, r, found in results]
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(column, HITS)], [*keep, "hits"])

    return rows.mapInArrow(scan, schema)


def _hits_of_passes(rows: DataFrame, keep: list[str], at: int, passes, window: int, schema) -> DataFrame:
    """``with_benchmark_hits`` for several passes, whose hits are written by number of document."""
    spark, number, found = rows.sparkSession, unused(rows, "number"), unused(rows, "found")
    docs = staged(rows.withColumn(number, F.monotonically_increasing_id()), "benchmark-documents")
    base, paths = fresh_path(spark, "benchmark-hits"), []
    places = pa.list_(pa.list_(pa.int64()))

    def search_for(items):
        def scan(batches):
            search = BenchmarkSearch(items.value, window)
            for batch in slices(batches, 2_000):
                hits = [(n, ranges, sorted(ids)) for n, (_, ranges, ids) in zip(
                    batch.column(0).to_pylist(), map(search.scan, text_bytes(batch.column(1)))) if ranges]
                numbers, ranges, ids = zip(*hits) if hits else ([], [], [])
                yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(ranges, places),
                                       pa.array(ids, pa.list_(pa.string()))], ["number", "ranges", "items"])
        return scan

    hit = "number bigint, ranges array<array<bigint>>, items array<string>"
    for part in passes:
        items = spark.sparkContext.broadcast(part)
        paths.append(f"{base}/pass={len(paths)}")
        docs.select(number, docs.columns[at]).mapInArrow(search_for(items), hit).write.parquet(paths[-1])
        items.destroy()
    hits = spark.read.schema(hit).parquet(*paths).groupBy(F.col("number").alias(number)).agg(
        F.struct(F.flatten(F.collect_list("ranges")).alias("ranges"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).alias(found))

    def finish(batches):
        for batch in slices(batches, 2_000):
            column = []
            for text, hit in zip(text_bytes(batch.column(at)), batch.column(batch.num_columns - 1).to_pylist()):
                hit = hit or {"ranges": [], "items": []}
                column.append({"n_words": len(words_of(text)), "n_hit": covered(hit["ranges"]),
                               "items": sorted(hit["items"])})
            yield pa.record_batch([*batch.columns[:len(keep)], pa.array(column, HITS)], [*keep, "hits"])

    return docs.join(hits, number, "left").select(*rows.columns, found).mapInArrow(finish, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    flagged = unused(docs, "benchmark_hits")
    marked = with_benchmark_hits(docs.withColumnsRenamed({"hits": flagged}), benchmark)
    return marked.where("hits.n_hit = 0").drop("hits").withColumnsRenamed({flagged: "hits"}).select(*docs.columns)
