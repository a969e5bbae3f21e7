"""Several labelled outputs of one stream, each complete and without repeats.

One query reads the stream once and writes every micro-batch to all targets.  A target has a
mark for each batch it has taken, so a batch that is repeated because another target failed
skips those that have it already.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import routing
from kestrel.operators.ingest import INVALID
from kestrel.session import job
from kestrel.sinks.attempts import complete_attempt, read_batches, write_attempt
from kestrel.streaming import jobs
from kestrel.streaming import topic as tp
from kestrel.streaming.runner import run_batches


def run_outputs(stream: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], output: str, checkpoint: str, *,
                send: dict[str, Callable[[DataFrame], None]] | None = None, available_now: bool = True):
    """Write ``outputs``, label to function of the batch, below ``output/<label>``.

    ``send`` names labels that are also delivered elsewhere, with a function that takes their rows.
    It is called before the batch is marked, so a failure in between sends that one batch again.
    """
    send = send or {}

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            for label, pick in outputs.items():
                folder = f"{output}/{label}/batch_id={batch_id}"
                if complete_attempt(batch.sparkSession, folder) is None:
                    rows = pick(batch)
                    if label in send:
                        send[label](rows)
                    write_attempt(rows, folder)
        finally:
            batch.unpersist()

    return run_batches(stream, write, checkpoint, available_now=available_now)


# --- the sensor topic by temperature -----------------------------------------------------------

ROUTED = ("label string, kafka_partition int, kafka_offset long, id string, timestamp long, temperature double, "
          "value string")


def _route(label: str, wanted) -> Callable[[DataFrame], DataFrame]:
    value = F.when(F.col("status") == INVALID, F.col("value")).alias("value")
    return lambda batch: batch.where(wanted).select(
        F.lit(label).alias("label"), *jobs.RECORD, "id", "timestamp", "temperature", value)


def run_topic_routes(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                     available_now: bool = True, *, threshold: float = 40.0, send=None):
    """Deliver the topic's high, low, all and invalid records to a target each."""
    invalid, high = F.col("status") == INVALID, routing.is_high(F.col("temperature"), threshold)
    labels = {"high": ~invalid & high, "low": ~invalid & ~high, "all": ~invalid, "invalid": invalid}
    return run_outputs(tp.parsed(source.records(spark, tp.SENSOR_TOPIC)),
                       {label: _route(label, wanted) for label, wanted in labels.items()}, output, checkpoint, send=send,
                       available_now=available_now)


def routed(spark: SparkSession, output: str) -> DataFrame:
    """The rows of all targets together."""
    rows = spark.createDataFrame([], ROUTED)
    for label in ("high", "low", "all", "invalid"):
        written = read_batches(spark, f"{output}/{label}")
        rows = rows if written is None else rows.unionByName(written)
    return rows


@job
def topic_routes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming high, low, all and invalid records of the sensor topic, from one read."""
    out, checkpoint = jobs.fresh_folders(spark, "topic_routes_stream")
    run_topic_routes(spark, jobs.export_source(data_dir), out, checkpoint)
    return routed(spark, out)
