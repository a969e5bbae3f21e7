"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products of whole-number vectors.  Anchors are clustered by direction.  For
every cluster a task sorts its rows once by an upper bound of their score with any member: a
row at an angle t from the cluster's centre is at least t - r from a member, where r is the
cluster's greatest angle.  Each member walks this shared list from the top and stops where the
bound falls below what it still looks for, so the result is exact.

Anchors are held in memory in passes of bounded size; all rows are read where they lie, once to
find the positives and once to find the negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.support import staged

# Memory of the anchors of one pass, about; each pass reads all rows twice.
PASS_BYTES = 32 << 20
# Rows of a list that members look at together, and rows that are sorted together.
STEP, BLOCK_ROWS = 1_024, 65_536
# Room for rounding: an angle near zero is known to about 2e-8.
SLACK = 1e-7

ROWS = "id long, label long, vector array<long>"


def usable_rows(rows: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """id, label and the vector in whole numbers, floor(scale * x), of the rows that can take part."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull()).where(
        finite).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                       F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors (zero for a zero vector)."""
    values = vectors.astype(np.float64)
    length = np.sqrt((values * values).sum(1))
    return length, values / np.where(length > 0, length, 1)[:, None]


def angles(units: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ centre, -1, 1))


def clusters_of(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """The cluster of every vector by direction, about as many clusters as members of each."""
    _, units = directions(vectors)
    count = max(1, round(len(units) ** 0.5))
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        for c in np.unique(nearest):
            centres[c] = directions(units[nearest == c].sum(0)[None])[1][0]
    return nearest


@dataclass
class Anchors:
    """The anchors of a pass.  A slot is one search of an anchor: for its positives, or for the
    negatives of one positive, whose scores lie between ``low`` and ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cluster: np.ndarray
    low: np.ndarray   # anchors x slots
    high: np.ndarray
    same_label: bool


class Found:
    """The ``k`` best rows of every slot so far: highest score, then smallest id."""

    def __init__(self, slots: int, k: int):
        self.k, self.least = k, np.full(slots, np.iinfo(np.int64).min)
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        mine = np.isin(self.slot, slot)
        both = [np.concatenate((old[mine], new)) for old, new in (
            (self.slot, slot), (self.score, score), (self.id, row))]
        order = np.lexsort((both[2], -both[1], both[0]))
        slot = both[0][order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        kept = order[place < self.k]
        full = order[place == self.k - 1]
        self.least[both[0][full]] = both[1][full]
        self.slot, self.score, self.id = (np.concatenate((old[~mine], new[kept])) for old, new in zip(
            (self.slot, self.score, self.id), both))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, by floating point where that is exact."""
    most = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1) * a.shape[1]
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def walk(anchors: Anchors, found: Found, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Let the anchors of every cluster walk the shared list of a block of rows."""
    length, units = directions(vectors)
    anchor_length, anchor_units = directions(anchors.vectors)
    slots = anchors.low.shape[1]
    for cluster in np.unique(anchors.cluster):
        members = np.flatnonzero(anchors.cluster == cluster)
        centre = directions(anchor_units[members].sum(0)[None])[1][0]
        reach = angles(anchor_units[members], centre).max()
        bound = length * np.cos(np.maximum(angles(units, centre) - reach - SLACK, 0)) + SLACK * length
        shared = np.argsort(-bound, kind="stable")
        for start in range(0, len(shared), STEP):
            # A bound below zero is the greater the shorter the member: no use as a limit then.
            top = bound[shared[start]]
            limit = np.where(top >= 0, top * anchor_length[members] * (1 + SLACK) + 1, 0.0)
            wanted = np.maximum(found.least.reshape(-1, slots)[members], anchors.low[members])
            going = (wanted <= limit[:, None]).any(1) if top >= 0 else (wanted <= 0).any(1)
            members = members[going]
            if not len(members):
                break
            part = shared[start:start + STEP]
            scores = exact_products(anchors.vectors[members], vectors[part])
            allowed = (anchors.labels[members, None] == labels[part]) == anchors.same_label
            if anchors.same_label:
                allowed &= anchors.ids[members, None] != ids[part]
            for s in range(slots):
                number = members * slots + s
                good = allowed & (scores >= np.maximum(found.least[number], anchors.low[members, s])[:, None])
                good &= scores <= anchors.high[members, s][:, None]
                good = _leading(scores, good, found.k)
                who, which = np.nonzero(good)
                if len(who):
                    found.add(number[who], scores[who, which], ids[part[which]])


def _leading(scores: np.ndarray, good: np.ndarray, k: int) -> np.ndarray:
    """``good`` without the entries below the k-th greatest of their row."""
    if scores.shape[1] <= k:
        return good
    held = np.where(good, scores, np.iinfo(np.int64).min)
    return good & (held >= np.partition(held, -k, axis=1)[:, -k][:, None])


def best_rows(rows: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """slot, score, id and rank of the ``k`` best rows of every slot."""
    told, width = rows.sparkSession.sparkContext.broadcast(anchors), anchors.vectors.shape[1]

    def search(batches):
        anchors = told.value
        found = Found(anchors.low.size, k)
        for block in _blocks(batches):
            walk(anchors, found, block["id"].to_numpy(), block["label"].to_numpy(),
                 matrix(block["vector"].combine_chunks(), width))
        yield pa.record_batch([pa.array(found.slot), pa.array(found.score), pa.array(found.id)],
                              ["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, "slot long, score long, id long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(batches):
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def hard_negatives(rows: DataFrame, is_anchor, *, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100),
                   scale: int = 256, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``is_anchor(id)`` is the condition that makes a row an anchor.  Its positives are its best
    ``positives`` other rows of the same label.  For each, the best ``negatives`` rows of other
    labels follow whose score lies between ``share`` percent of the positive's.  Equal scores
    rank by ascending id.

    Rows without an id, a label or a vector, and those with a null or non-finite component, take
    no part.  A vector shorter than the longest one counts as ending in zeros.  Repeated rows of
    one id are rows of their own, but never positives of each other.  Scores must fit a long.
    Other columns are ignored.
    """
    usable = staged(usable_rows(rows, id_column, label_column, vector_column, scale), "scored-vectors")
    anchors = usable.where(is_anchor(F.col("id")))
    count, = anchors.agg(F.count("*")).first()
    width, = usable.agg(F.max(F.size("vector"))).first()
    passes = max(1, -(-count * (width or 1) * 8 // pass_bytes))
    share_of_pass = F.pmod(F.xxhash64("id"), F.lit(passes))
    found = [_search_pass(usable, anchors.where(share_of_pass == n).toArrow(), width, positives, negatives, share)
             for n in range(passes if count else 0)]
    if not found:
        return rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, found)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _percent(share: int, of: np.ndarray) -> np.ndarray:
    """``share`` percent, rounded down, without products beyond a long."""
    return share * (of // 100) + share * (of % 100) // 100


def _search_pass(usable: DataFrame, table: pa.Table, width: int, positives: int, negatives: int, share) -> DataFrame:
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = matrix(table["vector"].combine_chunks(), max(width, 1))
    cluster = clusters_of(vectors) if len(ids) else np.zeros(0, np.int64)
    most = np.iinfo(np.int64)
    anchors = Anchors(ids, labels, vectors, cluster, np.full((len(ids), 1), most.min), np.full((len(ids), 1), most.max),
                      same_label=True)
    # The positives of one pass: a few rows for each of its anchors.
    best = best_rows(usable, anchors, positives).toArrow()
    slot = best["slot"].to_numpy() * positives + best["rank"].to_numpy() - 1
    score = best["score"].to_numpy()
    # A slot without a positive looks for scores above every other, and finds none.
    low, high = np.full(len(ids) * positives, most.max), np.full(len(ids) * positives, most.min)
    low[slot], high[slot] = -_percent(share[0], -score), _percent(share[1], score)
    anchors = Anchors(ids, labels, vectors, cluster, low.reshape(-1, positives), high.reshape(-1, positives),
                      same_label=False)
    chosen = usable.sparkSession.createDataFrame(pa.table({
        "slot": slot, "anchor_id": ids[best["slot"].to_numpy()], "positive_id": best["id"], "positive_score": score}))
    return best_rows(usable, anchors, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        F.broadcast(chosen), "slot").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                            "negative_score")
