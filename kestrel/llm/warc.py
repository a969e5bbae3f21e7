"""Web pages in WARC archives, and archives read back by boundary-chain verification.

A reader that starts in the middle of an archive cannot tell a record's first line from
the same characters inside a page.  Here tasks cut the archives at every ``WARC/1.0`` line and
emit each as a candidate with the offset at which its successor would start.  Pointer
jumping from the start of the file then keeps the candidates that the chain of records
reaches; the others are payload.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.support import schema_of, staged

MAGIC, BREAK = "WARC/1.0\r\n", "\r\n\r\n"
# Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, shared_bytes: int = SHARED_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html), one archive per task.

    Of records with equal payloads of at least ``shared_bytes`` bytes the one with the
    largest page_id is a response (with repeated ids, each of them); the others are revisit
    records that refer to it.  All other records are responses.  A null html is an empty
    payload; records without a page_id or url lack the field.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    shared = rows.where(F.octet_length("payload") >= shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1 and response_id is not null")
    # Staged first, so that Spark knows its size and moves the pages only if it is large.
    rows = rows.join(staged(shared.drop("n"), "shared-payloads"), "digest", "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value)

    def page(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    header = F.concat_ws(
        "\r\n", field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", page(F.col("page_id"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", page(F.col("response_id")))),
        F.when(revisit, F.lit("WARC-Profile: " + _PROFILE)),
        F.lit("Content-Type: text/html"), field("Content-Length", F.octet_length(block).cast("string")))
    rows.select(F.concat(F.lit(MAGIC), header, F.lit(BREAK), block).alias("value")).write.option(
        "lineSep", BREAK).text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every magic line: file, split, place in the split and content."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("value"))


def _with_record(pieces: DataFrame) -> DataFrame:
    """The header fields of each piece and, where it holds a whole record, its payload's digest."""
    text = F.substring_index(F.col("value").cast("string"), BREAK, 1)
    header = F.when(F.octet_length(text) < F.octet_length("value"), text)

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("header", rf"(?:^|\r\n){name}: {pattern}(?:\r\n|$)", 1)

    rows = pieces.withColumn("header", header).withColumns({
        "body_at": F.octet_length("header") + F.lit(len(BREAK)),
        "length": F.expr("try_cast(regexp_extract(header, '(?:^|\\r\\n)Content-Length: ([0-9]+)', 1) as long)")})
    whole = F.octet_length("value") == F.col("body_at") + F.col("length") + F.lit(len(BREAK))
    payload = F.substr("value", F.col("body_at") + F.lit(1), F.col("length").cast("int"))
    return rows.select(
        *(c for c in pieces.columns if c != "value"), F.octet_length("value").cast("long").alias("size"),
        F.sha1("value").alias("content"),
        (F.col("body_at") + F.col("length") + F.lit(len(BREAK))).alias("record_size"), "length",
        field("WARC-Type", "([a-z]+)").alias("type"),
        field("WARC-Record-ID", "<urn:page:([0-9-]+)>").try_cast("long").alias("page_id"),
        field("WARC-Refers-To", "<urn:page:([0-9-]+)>").try_cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:([0-9a-f]+)").alias("stated"),
        F.when(whole, F.sha1(payload)).alias("digest"))


def reached(start: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which candidates the chain of records reaches from offset 0.

    ``start`` is sorted; ``successor`` is -1 where a candidate is no record.  Every round
    doubles the length of the jumps.
    """
    n = len(start)
    jump = np.searchsorted(start, successor)
    jump[(successor < 0) | (jump == n) | (start[np.minimum(jump, n - 1)] != successor)] = n
    jump = np.append(jump, n)
    seen = np.append((start == 0) & (successor >= 0), False)
    for _ in range(n.bit_length()):
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n] & (successor >= 0)


def _owners(table: pa.Table) -> pa.Table:
    """The pieces of one archive with ``owner``, the offset of the record each belongs to."""
    table = table.sort_by("start")
    start = table["start"].to_numpy()
    size = table["record_size"].fill_null(-1).to_numpy()
    kept = reached(start, np.where(size < 0, -1, start + len(MAGIC) + size))
    last = np.maximum.accumulate(np.where(kept, np.arange(len(start)), -1))
    table = table.append_column("owner", pa.array(np.where(last < 0, -1, start[last])))
    return table.filter(pa.array(last >= 0))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest (SHA-1), record_type and
    refers_to.  Bytes and digest of a revisit are those of the payload it stands for.

    Only offsets and header fields of an archive meet in one task.  Payloads are digested
    where they are read.  Those that hold magic lines are put together first, from pieces found
    again by their content, as a second scan may split the archives elsewhere.

    A record without a page id has a null one, and records that repeat an id are rows of their
    own.  An empty payload has zero bytes.  A folder of empty archives gives no rows.
    """
    rows = _with_record(_pieces(spark, folder))
    order = Window.partitionBy("file").orderBy("split", "place")
    start = F.sum(F.col("size") + F.lit(len(MAGIC))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("start", start - F.lit(len(MAGIC))).where("start is not null")
    owned = rows.groupBy("file").applyInArrow(_owners, schema_of(rows, rows.columns, "owner long"))
    rows = staged(owned, "archive-pieces")

    records = rows.where("start = owner")
    cut = records.where("digest is null and type = 'response'").select("file", "owner", "length")
    parts = staged(rows.join(cut.withColumnRenamed("length", "payload_size"), ["file", "owner"]).select(
        "file", "start", "owner", "content", "payload_size"), "cut-records")
    contents = _pieces(spark, folder).select(F.sha1("value").alias("content"), "value")
    contents = contents.join(parts.select("content").distinct(), "content", "left_semi").dropDuplicates(["content"])
    joined = contents.join(parts, "content").groupBy("file", "owner", "payload_size").agg(
        F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    content = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(
        all_, F.when(F.octet_length(all_) > 0, F.lit(MAGIC.encode())).otherwise(F.lit(b"")), p["value"]))
    body = F.octet_length(F.substring_index(F.col("content").cast("string"), BREAK, 1)) + F.lit(len(BREAK) + 1)
    rebuilt = joined.withColumn("content", content).select(
        "file", "owner", F.sha1(F.substr("content", body, F.col("payload_size").cast("int"))).alias("rebuilt"))
    records = records.join(rebuilt, ["file", "owner"], "left").withColumn("digest", F.coalesce("digest", "rebuilt"))

    responses = records.where("type = 'response'").select(
        "page_id", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    stored = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = records.where("type = 'revisit'").select(
        "page_id", "refers_to", F.col("stated").alias("payload_digest"), F.col("type").alias("record_type"))
    return responses.unionByName(revisits.join(stored, ["refers_to", "payload_digest"], "left"))
