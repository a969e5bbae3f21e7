"""The best documents of a whole corpus for every item of a set of queries.

Every document is cut into terms once and kept as its numbers of occurrences of the query
terms.  In a block of documents each term has a bitmap of the documents that hold it.  The
bitmaps of an item's terms group the documents by the set of terms they match, their mask.  No
document of a mask can score more than the greatest contributions of its terms together, so
masks are evaluated from the greatest such sum down, until none can reach the best documents
found.  Tasks send only their best documents of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.llm.decontaminate import words_of
from kestrel.llm.support import slices, staged, text_bytes

# Text of items whose terms one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 8 << 20
# Memory of the table of terms and documents that a block's bitmaps are made from, about.
BLOCK_BYTES = 64 << 20
# Share of a document's length in the weight of an occurrence, in percent.
LENGTH_SHARE = 90


def item_passes(items: DataFrame, id_column: str, text_column: str, pass_bytes: int) -> Iterator[list[tuple]]:
    """(id, terms) of all items in groups of at most ``pass_bytes`` of text (or one longer item)."""
    part, held = [], 0
    texts = items.where(F.col(text_column).isNotNull()).groupBy(id_column).agg(
        F.concat_ws(" ", F.collect_set(text_column)))
    for item, text in texts.toLocalIterator():
        data = text.encode()
        if part and held + len(data) > pass_bytes:
            yield part
            part, held = [], 0
        part.append((item, sorted(set(words_of(data)))))
        held += len(data)
    if part:
        yield part


def term_vectors(docs: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """doc_id, n (terms of the document, repeats included) and the numbers ``terms`` and
    occurrences ``times`` of those of its terms that ``numbers`` has."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        numbers = known.value
        for batch in slices(batches, 2_000):
            lengths, ends, terms, times = [], [0], [], []
            for text in text_bytes(batch.column(1)):
                found = Counter(words_of(text))
                lengths.append(found.total())
                held = found.keys() & numbers.keys()
                terms.extend(map(numbers.__getitem__, held))
                times.extend(map(found.__getitem__, held))
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([
                batch.column(0), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


class Block:
    """Documents of one Arrow batch of term vectors, with a bitmap per term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        doc_id, n, terms, times = batch.columns
        self.ids = doc_id.to_numpy(zero_copy_only=False)
        self.terms = terms.flatten().to_numpy()
        times = times.flatten().to_numpy().astype(np.int64)
        self.ends = np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy())))
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n.to_numpy() * documents // all_terms
        self.values = weights[self.terms] * (1_000_000_000 * times // (1_000 * times + 8 * length[owner]))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.values)
        # One row of bits for each term that occurs here.
        self.here, row = np.unique(self.terms, return_inverse=True)
        present = np.zeros((len(self.here), len(self.ids)), bool)
        present[row, owner] = True
        self.bitmaps = np.packbits(present, axis=1)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest possible score of every mask of ``terms``, and every document's mask."""
        at = np.searchsorted(self.here, terms)
        at = at[self.here[np.minimum(at, len(self.here) - 1)] == terms] if len(self.here) else at[:0]
        group, bound = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for first in range(0, len(at), 32):
            rows = at[first:first + 32]
            bits = np.unpackbits(self.bitmaps[rows], axis=1, count=len(self.ids))
            key = np.zeros(len(self.ids), np.int64)
            for bit in bits:
                key = key << 1 | bit
            _, one, key = np.unique(key, return_index=True, return_inverse=True)
            own = self.most[self.here[rows]] @ bits[:, one].astype(np.int64)
            both, group = np.unique(group * len(one) + key, return_inverse=True)
            bound = bound[both // len(one)] + own[both % len(one)]
        return bound, group

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for the terms that ``wanted`` marks."""
        size = self.ends[docs + 1] - self.ends[docs]
        at = np.arange(size.sum()) + np.repeat(self.ends[docs] - np.cumsum(size) + size, size)
        total = np.concatenate(([0], np.cumsum(np.where(wanted[self.terms[at]], self.values[at], 0))))
        ends = np.cumsum(size)
        return total[ends] - total[ends - size]


class Best:
    """The ``k`` best documents of one item: greatest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]

    def search(self, block: Block, terms: np.ndarray, wanted: np.ndarray) -> None:
        """Take in a block's documents, masks with the greatest possible score first."""
        bound, group = block.masks(terms)
        rank = np.argsort(-bound, kind="stable")
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        docs = np.argsort(place[group], kind="stable")
        upper = bound[group[docs]]
        done, step = 0, 4 * self.k
        while done < len(docs) and upper[done] >= self.least():
            # Whole masks at a time: up to the last document of the mask that the step reaches.
            end = np.searchsorted(-upper, -upper[min(done + step, len(docs)) - 1], "right")
            part = docs[done:end]
            self.add(block.ids[part], block.scores(part, wanted))
            done, step = int(end), 2 * step


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: item, rank (from 1), doc_id, score.

    Terms are words of digits, letters and non-ASCII characters, A-Z in lower case.  A term
    weighs more the fewer documents hold it, and its occurrences count less in longer
    documents; scores are whole numbers, so equal inputs rank equally everywhere.  Equal scores
    rank by ascending id.

    Null and empty texts have no terms.  Rows of one item count together, those without an id as
    an item of their own; an item without terms, or with terms that no document holds, has no
    rows.  Repeated rows of a document are ranked one by one.  A document without an id counts
    in the frequencies and is not ranked.  Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = StructType([items.schema[item_column], *StructType.fromDDL("rank int, doc_id long, score long").fields])
    ranked = [_rank_pass(docs, part, k, id_column, text_column, schema)
              for part in item_passes(items, item_column, text_column, pass_bytes)]
    if not ranked:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, ranked)


def _rank_pass(docs, part, k, id_column, text_column, schema) -> DataFrame:
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(sorted({t for _, terms in part for t in terms}))}
    vectors = staged(term_vectors(docs, numbers, id_column, text_column), "term-vectors")
    documents, all_terms = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row for each term of this pass.
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding],
                       np.int64)
    told = spark.sparkContext.broadcast(
        (weights, [np.array([numbers[t] for t in terms], np.int64) for _, terms in part]))

    def search(batches):
        weights, items = told.value
        best, wanted = [Best(k) for _ in items], np.zeros(len(weights), bool)
        for batch in slices(batches, max(1, BLOCK_BYTES // max(1, len(weights)))):
            batch = batch.filter(pc.and_(batch.column(0).is_valid(), pc.greater(batch.column(1), 0)))
            if batch.num_rows:
                block = Block(batch, weights, documents, all_terms)
                for terms, found in zip(items, best):
                    wanted[terms] = True
                    found.search(block, terms, wanted)
                    wanted[terms] = False
        size = [len(b.ids) for b in best]
        yield pa.record_batch([
            pa.array(np.repeat(np.arange(len(items)), size)), pa.array(np.concatenate([b.ids for b in best])),
            pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = vectors.mapInArrow(search, "item long, doc_id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = StructType([schema.fields[0], *StructType.fromDDL("item long").fields])
    known = spark.createDataFrame([(item, i) for i, (item, _) in enumerate(part)], names)
    # One small row for each item of this pass.
    return found.join(F.broadcast(known), "item").select(*schema.names)
