"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_to_table(df: DataFrame, output: str, checkpoint: str, *, mode: str = "append",
                 available_now: bool = True, partition_by=None, pace: float | None = None):
    """Append a stream to a Parquet table (exactly once through the sink's
    commit log) and, for a finite run, wait until the input present is read.
    With ``pace`` a continuous run starts a micro-batch every so many seconds."""
    w = df.writeStream.format("parquet").outputMode(mode).option("path", output) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    elif pace is not None:
        w = w.trigger(processingTime=f"{int(pace * 1000)} milliseconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def run_batches(df: DataFrame, fn, checkpoint: str, *, mode: str = "append", available_now: bool = True):
    """Run ``fn(batch_df, batch_id)`` on every micro-batch (``foreachBatch``)."""
    w = df.writeStream.foreachBatch(fn).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_output(spark: SparkSession, output: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(output)
