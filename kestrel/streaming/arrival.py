"""Sliding windows by the time at which readings arrive.

The clock, not the readings, closes a window: in a live run a heartbeat brings a micro-batch
every second, so windows close on time even if nothing more arrives.  Event times play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import job
from kestrel.streaming import closing, jobs
from kestrel.streaming import topic as tp

# The clocks a job can go by: when it received a reading, or when the record was produced.
RECEIVED, PRODUCED = "received", "produced"


def heartbeats(spark: SparkSession) -> DataFrame:
    """One row a second with its time as ``tick``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("tick"))


def run_arrival_counts(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                       available_now: bool = True, *, clock: str = RECEIVED, ticks: DataFrame | None = None,
                       size: int = 15, slide: int = 5):
    """Count topic readings in windows of arrival time and append each once the clock has reached
    its end.

    ``ticks``, a stream of timestamps in a column ``tick``, moves the clock without readings; a
    continuous run by the ``received`` clock has one a second by itself.  A run by the
    ``produced`` clock replays a topic in its order; a reading produced before a window that has
    closed by then goes to ``output/late``.
    """
    if clock not in (RECEIVED, PRODUCED):
        raise ValueError(f"unknown clock {clock!r}")
    readings = tp.readings(source.records(spark, tp.SENSOR_TOPIC))
    # The time of a micro-batch is kept in the checkpoint, so a repeated batch has the same.
    now = F.current_timestamp() if clock == RECEIVED else F.col("msg_ts")
    timed = readings.select(*jobs.RECORD, "id", F.unix_seconds(now).alias("timestamp"), "temperature")
    if ticks is None and clock == RECEIVED and not available_now:
        ticks = heartbeats(spark).select(F.current_timestamp().alias("tick"))
    if ticks is not None:
        timed = timed.unionByName(ticks.select(F.unix_seconds("tick").alias("timestamp")), allowMissingColumns=True)
    return closing.run_windows(timed, closing.SlidingWindows(size, slide, ahead=1), output, checkpoint, delay=0,
                               available_now=available_now)


@job
def window_arrival_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming counts of each sensor's readings in sliding windows of arrival time."""
    out, checkpoint = jobs.fresh_folders(spark, "window_arrival_count_stream")
    run_arrival_counts(spark, jobs.export_source(data_dir), out, checkpoint, clock=PRODUCED)
    kind = closing.SlidingWindows(ahead=1)
    return closing.closed_windows(spark, out, kind).unionByName(closing.open_windows(spark, out, kind, delay=0))
