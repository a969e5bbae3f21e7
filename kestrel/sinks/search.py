"""Search documents, one per reading, with ids derived from the reading so
that a retried or replayed batch updates documents instead of duplicating them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import double_text

INDEX_NAME = "sensor"
DOC_TYPE = "reading_data"


def documents(readings: DataFrame, *, id_cols=("seq",)) -> DataFrame:
    """``doc_id, id, temp, ts`` (+ the id columns): all document fields are text."""
    doc_id = F.concat_ws("-", *[F.col(c).cast("string") for c in id_cols])
    return readings.select(*id_cols, doc_id.alias("doc_id"), "id",
                           double_text(F.col("temperature")).alias("temp"),
                           F.col("timestamp").cast("string").alias("ts"))


def write_folder_index(docs: DataFrame, path: str) -> str:
    """An index kept as JSON documents in a folder, one attempt folder per
    write; ``doc_id`` is the document key."""
    from kestrel.sinks.attempts import write_attempt

    return write_attempt(docs.select("doc_id", F.to_json(F.struct("id", "temp", "ts")).alias("source")),
                         path, fmt="json")


def read_folder_index(spark, path: str) -> DataFrame:
    """The documents of a folder index: of every ``doc_id`` the version written last, however
    many writes (retries, replays, later loads) delivered it."""
    df = spark.read.option("recursiveFileLookup", "true").schema("doc_id string, source string").json(path)
    written = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return df.groupBy("doc_id").agg(F.max_by("source", written).alias("source"))


def raise_rejected(reply: bytes) -> None:
    """Fail, and so have the task retried, when a bulk reply names rejected documents."""
    found = json.loads(reply)
    if found.get("errors"):
        failed = [i["index"] for i in found["items"] if i["index"].get("error")]
        raise RuntimeError(f"{len(failed)} documents were rejected, the first: {failed[0]}")


def write_elasticsearch(docs: DataFrame, *, url: str, index: str = INDEX_NAME, batch: int = 500) -> None:
    """Bulk-index documents from the executors through the HTTP bulk API,
    using ``doc_id`` as the document id."""

    def run(rows):
        import urllib.request

        def flush(lines):
            if not lines:
                return
            body = ("\n".join(lines) + "\n").encode()
            req = urllib.request.Request(f"{url.rstrip('/')}/_bulk", data=body,
                                         headers={"Content-Type": "application/x-ndjson"})
            raise_rejected(urllib.request.urlopen(req).read())

        lines = []
        for r in rows:
            lines.append(json.dumps({"index": {"_index": index, "_id": r["doc_id"]}}))
            lines.append(json.dumps({"id": r["id"], "temp": r["temp"], "ts": r["ts"]}))
            if len(lines) >= 2 * batch:
                flush(lines)
                lines = []
        flush(lines)

    docs.foreachPartition(run)
