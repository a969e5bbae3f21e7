"""Jobs over landing folders of text files (the input is the folder itself)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import fresh_path, job
from kestrel.sinks.attempts import read_batches, write_attempt
from kestrel.sinks.console import print_stream
from kestrel.sources.text_files import numbered_lines, read_text_lines, stream_text_lines
from kestrel.streaming.runner import run_batches


@job
def source_text_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: file_name, line_no, value."""
    return read_text_lines(spark, folder)


def run_text_stream(spark: SparkSession, folder: str, output: str, checkpoint: str, *, strip_cr: bool = True,
                    available_now: bool = True):
    """Stream the files arriving in ``folder`` into a line table below ``output``;
    restarting with the same checkpoint reads no file twice and skips none."""
    def write(batch: DataFrame, batch_id: int):
        write_attempt(numbered_lines(batch, folder, strip_cr=strip_cr), f"{output}/batch_id={batch_id}")

    return run_batches(stream_text_lines(spark, folder), write, checkpoint, available_now=available_now)


def streamed_lines(spark: SparkSession, output: str) -> DataFrame:
    """The line table that ``run_text_stream`` wrote."""
    rows = read_batches(spark, output)
    return spark.createDataFrame([], "file_name string, line_no int, value string") if rows is None else rows


@job
def source_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The line table a finite stream over ``folder`` produces."""
    base = fresh_path(spark, "source_text_stream")
    run_text_stream(spark, folder, f"{base}/output", f"{base}/checkpoint")
    return streamed_lines(spark, f"{base}/output")


@job
def file_source_job(spark: SparkSession, folder: str, *, console: bool = False) -> DataFrame:
    """Every raw line of the landing files, read as a finite stream, exactly
    as stored (a trailing CR kept); with ``console`` also printed."""
    base = fresh_path(spark, "file_source_job")
    run_text_stream(spark, folder, f"{base}/output", f"{base}/checkpoint", strip_cr=False)
    if console:
        q = print_stream(stream_text_lines(spark, folder).selectExpr("value AS text"), "file",
                         f"{base}/console-checkpoint")
        q.awaitTermination()
    return streamed_lines(spark, f"{base}/output")
