"""Finding repeated windows of long texts without comparing every text with every other.

Equal windows have equal least gram hashes.  So the windows of a text are cut into runs
that share their least gram hash, and each run travels, with the text its windows cover, to
the shard that this hash names: all windows that could be equal meet there, whatever
documents they come from, and a shard's size does not depend on how many shards there are.
Runs are packed and compressed per task and shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import slices, text_bytes

# Text whose runs a shard holds, about; runs overlap and take about three times as much.
SHARD_BYTES = 8 << 20
# Text that a task cuts into runs before it sends them.
SEND_BYTES = 16 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HEAD = [("doc", np.int64), ("mark", np.int64), ("start", np.int32), ("size", np.int32), ("anchor", np.uint32),
         ("again", np.uint8)]


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX
    return (values ^ values >> np.uint64(29)) * _MIX


def least_runs(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``width`` grams with the same least gram: their first windows,
    the ends and the least grams."""
    least, done = grams, 1
    while 2 * done <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    if done < width:
        least = np.minimum(least[:done - width], least[width - done:])
    edges = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1], [True])))
    return edges[:-1], edges[1:], least[edges[:-1]]


def recurring(anchors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each of ``anchors`` occurs more than once among ``grams``."""
    known = np.sort(anchors)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    times = np.bincount(at[known[at] == grams], minlength=len(known))
    return times[np.searchsorted(known, anchors)] > 1


@dataclass
class Runs:
    """Runs of windows: the document (id and mark) of each, its first window, the number
    of bytes of its content, a part of the hash that names its shard, whether ``cut`` found its
    least gram more than once in the document, and the contents end to end."""

    doc: np.ndarray
    mark: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    again: np.ndarray
    packed: bytes

    def content(self) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.packed)


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """doc_id, text, the id to sort and join by (nulls last) and a mark that tells rows of
    one id with different texts apart."""
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    doc = F.col(id_column).cast("long")
    return docs.select(doc.alias("doc_id"), text).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"),
        F.crc32(F.col("text").cast("binary")).alias("mark"))


def repeated_passages(docs: DataFrame, cut: Callable, resolve: Callable, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Ranges (doc, mark, first, last) that ``resolve`` finds in the runs of ``docs``.

    ``cut(text)`` gives the starts, least grams, their repetition (zeros where ``resolve`` does not
    need it) and the contents of a text's runs.  ``resolve(runs)`` gets everything of one
    shard, a list of ``Runs``, and returns arrays of the ranges.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(at_least, -(-total // shard_bytes))

    def send(batches):
        held, size = [], 0
        for batch in slices(batches):
            for doc, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                       text_bytes(batch.column(2))):
                runs = cut(text)
                if runs:
                    held.append((doc, mark, *runs))
                    size += len(text)
                if size >= SEND_BYTES:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    def packed(held):
        count = [len(h[2]) for h in held]
        columns = {
            "doc": np.repeat([h[0] for h in held], count), "mark": np.repeat([h[1] for h in held], count),
            "start": np.concatenate([h[2] for h in held]), "anchor": np.concatenate([h[3] for h in held]),
            "again": np.concatenate([h[4] for h in held])}
        contents = [c for h in held for c in h[5]]
        columns["size"] = np.fromiter(map(len, contents), np.int32, len(contents))
        shard = (columns["anchor"] % np.uint64(shards)).astype(np.int64)
        columns["anchor"] = columns["anchor"] >> np.uint64(32)
        order = np.lexsort((columns["anchor"], shard))
        edges = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for a, z in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = order[a:z]
            head = b"".join(columns[name][part].astype(kind).tobytes() for name, kind in _HEAD)
            yield pa.record_batch([
                pa.array([int(shard[part[0]])]), pa.array([z - a]), pa.array([squeeze(head)], pa.binary()),
                pa.array([squeeze(b"".join([contents[i] for i in part.tolist()]))], pa.binary())],
                ["shard", "n", "head", "content"])

    def receive(batches):
        current, runs = None, []
        for batch in batches:
            for shard, n, head, content in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    yield from found(runs)
                    current, runs = shard, []
                head, fields, at = zstandard.ZstdDecompressor().decompress(head), {}, 0
                for name, kind in _HEAD:
                    fields[name] = np.frombuffer(head, kind, n, at)
                    at += fields[name].nbytes
                runs.append(Runs(**fields, packed=content))
        yield from found(runs)

    def found(runs):
        if runs:
            names = ["doc", "mark", "first", "last"]
            yield pa.record_batch([pa.array(c.astype(np.int64)) for c in resolve(runs)], names)

    sent = docs.select("doc", "mark", "text").mapInArrow(send, "shard long, n long, head binary, content binary")
    return sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        receive, "doc long, mark long, first long, last long")


def spread(hit: np.ndarray, count: np.ndarray, runs: tuple, width: int) -> tuple[np.ndarray, ...]:
    """The ranges (doc, mark, first, last) that hit windows of ``width`` cover in every run.

    ``hit`` tells for the windows of all different contents, end to end, whether they are
    repeated and ``count`` how many each content has.  ``runs`` has arrays of the runs'
    documents, marks, first windows and the numbers of their contents.
    """
    doc, mark, start, of = runs
    begin = np.cumsum(count) - count
    begins = np.zeros(len(hit) + 1, bool)
    begins[begin] = begins[-1] = True
    first = np.flatnonzero(hit & (begins[:-1] | ~np.append(False, hit[:-1])))
    last = np.flatnonzero(hit & (begins[1:] | ~np.append(hit[1:], False)))
    owner = np.repeat(np.arange(len(count)), count)[first]
    low, high = np.searchsorted(owner, of, "left"), np.searchsorted(owner, of, "right")
    times = high - low
    run = np.repeat(np.arange(len(of)), times)
    span = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[run]
    offset = start[run] - begin[of[run]]
    return doc[run], mark[run], first[span] + offset, last[span] + offset + width


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of ranges as maximal runs in order."""
    out: list = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [tuple(r) for r in out]


def apply_ranges(docs: DataFrame, ranges: DataFrame, report: Callable, schema: str) -> DataFrame:
    """One row per document from ``report(text, its merged ranges)``, after its doc_id.

    Texts are compressed for the way to their ranges.
    """
    squeezed = "doc_id long, doc long, mark long, text binary"

    def squeeze(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches):
            texts = pa.array([pack(t) for t in text_bytes(batch.column(3))], pa.binary())
            yield pa.record_batch([*batch.columns[:3], texts], ["doc_id", "doc", "mark", "text"])

    def finish(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            rows = [report(unpack(text), merged([(r["first"], r["last"]) for r in found or []]))
                    for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))],
                                  ["doc_id", *(f.split()[0] for f in schema.split(", "))])

    by_doc = ranges.groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    texts = docs.select("doc_id", "doc", "mark", "text").mapInArrow(squeeze, squeezed)
    return texts.join(by_doc, ["doc", "mark"], "left").select("doc_id", "text", "ranges").mapInArrow(
        finish, "doc_id long, " + schema)
