"""Exact duplicates by Grace hash partitioning.

Texts are equal when they are identical without the white space of ``WHITESPACE``.
Records are partitioned by a hash of that content; the hash prefix is lengthened
until the distinct texts of every bucket fit one in-memory table.  Spark's shuffle
files are the spill files.  Each bucket is then resolved with a hash table (open
addressing, Python's ``dict``) whose keys are the complete contents, so a hash
collision never merges different texts.

Copies within one batch are merged before the shuffle, so a text that a third of
all rows share reaches its bucket once per batch and not once per row.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import schema_of, slices, staged, text_bytes, unused

WHITESPACE = b" \t\n\x0b\x0c\r"
# Bytes of distinct text that one bucket's table may hold.
TABLE_BYTES = 64 << 20


def text_signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, digest (SHA-256 of the content), size (its bytes)."""

    def sign(batches):
        for batch in slices(batches):
            contents = [t.translate(None, WHITESPACE) for t in text_bytes(batch.column(1))]
            yield pa.record_batch(
                [batch.column(0), pa.array([hashlib.sha256(c).digest() for c in contents], pa.binary()),
                 pa.array([len(c) for c in contents], pa.int64())], ["doc_id", "digest", "size"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(sign, "doc_id long, digest binary, size long")


def bucket_bits(signatures: DataFrame, table_bytes: int = TABLE_BYTES) -> int:
    """The number of leading hash bits that split the distinct texts into buckets
    of at most ``table_bytes``; a bucket of one longer text cannot be split."""
    texts = signatures.groupBy(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long").alias("h")).agg(
        F.max("size").alias("size"))
    bits = 0
    while bits < 32:
        buckets = texts.groupBy(F.shiftright("h", 32 - bits)).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        if not buckets.where((F.col("size") > table_bytes) & (F.col("n") > 1)).limit(1).count():
            break
        bits += 4
    return bits


def task_count(signatures: DataFrame, table_bytes: int = TABLE_BYTES) -> int | None:
    """How many tasks share the distinct texts so that each gets about ``table_bytes``; None where
    the session's number of shuffle partitions is enough."""
    size, = signatures.groupBy("digest").agg(F.max("size").alias("size")).agg(F.sum("size")).first()
    wanted = -(-(size or 0) // table_bytes)
    return wanted if wanted > int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def distinct_documents(docs: DataFrame, bits: int, tasks: int | None = None, id_column: str = "doc_id", text_column: str = "text",
                       columns: list[str] | None = None) -> DataFrame:
    """The row that stays of every group of equal texts, with its ``digest`` and
    ``group_size``.

    Of equal texts the one with the most code points stays, then the smallest id,
    then (nulls last) the first met.  A null text counts as empty.  ``columns`` limits the
    columns returned; others, text aside, then never leave the scan.  ``tasks`` is the number
    of tasks that share the buckets (default: the session's).
    """
    columns = columns or docs.columns
    needed = [c for c in docs.columns if c in {*columns, id_column, text_column}]
    rows = docs.select(*needed)
    bucket, size, digest = (unused(rows, n) for n in ("bucket", "group_size", "digest"))
    at_id, at_text = needed.index(id_column), needed.index(text_column)

    def merge(table: dict, batch: pa.RecordBatch, members) -> list:
        """Take in a batch; returns the table's entries whose row is now one of its rows."""
        contents = [t.translate(None, WHITESPACE) for t in text_bytes(batch.column(at_text))]
        chars = pc.fill_null(pc.utf8_length(batch.column(at_text)), 0).to_pylist()
        ids, own = batch.column(at_id).to_pylist(), {}
        for i, content in enumerate(contents):
            rank = (-chars[i], ids[i] is None, ids[i] or 0)
            entry = table.get(content)
            if entry is None:
                own[content] = table[content] = [rank, members[i], batch, i]
            else:
                entry[1] += members[i]
                if rank < entry[0]:
                    entry[0], entry[2], entry[3] = rank, batch, i
                    own[content] = entry
        return list(own.values())

    def keep(rows: pa.RecordBatch, own: list) -> None:
        """Copy the rows that the entries ``own`` need, so that the rest of their batch is freed."""
        rows = rows.take(pa.array([entry[3] for entry in own], pa.int64()))
        for i, entry in enumerate(own):
            entry[2], entry[3] = rows, i

    def winners(table: dict) -> pa.Table:
        """The staying rows of a table, in the batches they came in."""
        by_batch: dict = {}
        for content, (_, n, batch, i) in table.items():
            by_batch.setdefault(id(batch), (batch, [], [], []))
            _, at, sizes, digests = by_batch[id(batch)]
            at.append(i), sizes.append(n), digests.append(hashlib.sha256(content).digest())
        for batch, at, sizes, digests in by_batch.values():
            yield batch.take(pa.array(at)), sizes, digests

    def combine(batches):
        for batch in slices(batches, 10_000):
            table: dict = {}
            merge(table, batch, [1] * batch.num_rows)
            for part, sizes, digests in winners(table):
                buckets = [int.from_bytes(d[:4], "big") >> (32 - bits) for d in digests]
                yield pa.record_batch([*part.columns, pa.array(sizes, pa.int64()), pa.array(buckets, pa.int64())],
                                      [*needed, size, bucket])

    def resolve(batches):
        table, current = {}, None

        def flush():
            for part, sizes, digests in winners(table):
                yield pa.record_batch(
                    [*(part.column(needed.index(c)) for c in columns), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary())], [*columns, size, digest])

        for batch in batches:
            buckets = batch.column(len(needed) + 1).to_pylist()
            start = 0
            for i in range(1, len(buckets) + 1):
                if i == len(buckets) or buckets[i] != buckets[start]:
                    if buckets[start] != current:
                        yield from flush()
                        table, current = {}, buckets[start]
                    part = batch.slice(start, i - start)
                    keep(part, merge(table, part, part.column(len(needed)).to_pylist()))
                    start = i
        yield from flush()

    merged = rows.mapInArrow(combine, schema_of(rows, needed, f"{size} long, {bucket} long"))
    placed = merged.repartition(tasks, bucket) if tasks else merged.repartition(F.col(bucket))
    return placed.sortWithinPartitions(bucket).mapInArrow(
        resolve, schema_of(rows, columns, f"{size} long, {digest} binary"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts; an empty table stays empty."""
    signatures = staged(text_signatures(docs), "text-signatures")
    return distinct_documents(docs, bucket_bits(signatures), task_count(signatures)).select(*docs.columns)


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the keep_id of the document that stays
    of its group of equal texts, group_size, kept and the content's digest.

    Rows that repeat the staying row's id and text are all reported as kept;
    ``drop_exact_duplicates`` leaves one of them.
    """
    signatures = staged(text_signatures(docs), "text-signatures")
    groups = distinct_documents(docs, bucket_bits(signatures), task_count(signatures), columns=["doc_id"]).select(
        F.col("doc_id").alias("keep_id"), "group_size", "digest")
    return signatures.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
