"""Event-time windows of a stream, each written once when it closes.

The watermark is the greatest event time of all earlier micro-batches less a delay.  A window
closes when the watermark has passed its end, and is never revised.  What arrives for it later
goes to a table of late readings, so every reading is either counted or kept there.

Below the output folder, ``rows`` holds the closed windows, ``late`` the late readings and
``state`` the windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.scan import Agg, bucket_column, prefix_scan
from kestrel.operators.windows import assign_windows, placeable, session_counts, to_utc
from kestrel.sinks.attempts import read_batches, write_attempt
from kestrel.streaming.keyed import RECORD, StateTable, persisting, set_aside
from kestrel.streaming.runner import run_batches

# Seconds that a reading may lie behind the greatest event time and still be counted.
DELAY = 3 * 3600
# Windows and sessions reach at most so many seconds from a reading; beyond, times are set aside.
REACH = 3600

READING = (*RECORD, "id", "timestamp", "temperature")
# ``latest`` is the greatest event time in a window; the greatest of all gives the watermark.
_WINDOW = "id string, start bigint, end bigint, latest bigint, count bigint"


class SlidingWindows:
    """Windows of ``size`` seconds, one every ``slide`` seconds.  A late reading has one row for
    each closed window that misses it; it still counts in its open ones.  Rows without an id only
    move the watermark, which is ``ahead`` seconds before the greatest time."""

    key, state = "place", f"place struct<id:string,start:bigint>, {_WINDOW}"
    names = "window_start", "window_end"

    def __init__(self, size: int = 15, slide: int = 5, ahead: int = 0):
        self.size, self.slide, self.ahead = size, slide, ahead

    def split(self, readings: DataFrame, watermark: int | None):
        placed = assign_windows(readings, size=self.size, slide=self.slide)
        late = _passed("window_end_s", watermark)
        missed = placed.where(late).select(*READING, *[to_utc(f"{n}_s").alias(n) for n in self.names])
        return placed.where(~late), missed

    def merge(self, placed: DataFrame, held: DataFrame, keep) -> DataFrame:
        """The windows after a batch, and whether it ``changed`` them; ``keep`` persists a frame
        for the batch."""
        own = placed.select("id", F.col("window_start_s").alias("start"), F.col("window_end_s").alias("end"),
                            (F.col("timestamp") + self.ahead).alias("latest"),
                            F.col("id").isNotNull().cast("bigint").alias("count"), F.lit(True).alias("changed"))
        both = own.unionByName(held.drop("place").withColumn("changed", F.lit(False)))
        return keep(both.groupBy("id", "start", "end").agg(
            F.max("latest").alias("latest"), F.sum("count").alias("count"), F.max("changed").alias("changed")).withColumn(
                "place", F.struct("id", "start")))


class Sessions:
    """Sessions that end ``gap`` seconds after their last reading.  A reading behind the watermark
    is late: the session it belongs to, or would join to another, may have closed."""

    key, state = "id", _WINDOW
    names = "session_start", "session_end"

    def __init__(self, gap: int = 60):
        self.gap = gap

    def split(self, readings: DataFrame, watermark: int | None):
        late = _passed("timestamp", watermark)
        return readings.where(~late), readings.where(late).select(*READING)

    def merge(self, readings: DataFrame, held: DataFrame, keep) -> DataFrame:
        """The sessions after a batch, and whether it ``changed`` any of their id; ``keep``
        persists a frame for the batch."""
        own = keep(session_counts(readings, gap=self.gap).select(
            "id", F.unix_seconds("session_start").alias("start"), F.unix_seconds("session_end").alias("end"),
            (F.unix_seconds("session_end") - self.gap).alias("latest"), "count", F.lit(True).alias("changed")))
        touched = held.join(own.select("id", "changed").distinct(), "id", "left")
        both = own.unionByName(touched.withColumn("changed", F.coalesce("changed", F.lit(False))))
        scan = dict(keys=["id"], order=[F.col("start"), F.col("end")], bucket=bucket_column(both, "start"))
        reached = prefix_scan(both, inclusive=False, aggs=[Agg("_reached", "max", F.col("end"))], **scan)
        apart = F.when(F.col("start") <= F.col("_reached"), 0).otherwise(1).cast("bigint")
        numbered = prefix_scan(reached, aggs=[Agg("_session", "sum", apart)], **scan)
        return keep(numbered.groupBy("id", "_session").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.max("latest").alias("latest"),
            F.sum("count").alias("count"), F.max("changed").alias("changed")).drop("_session"))


def _passed(column: str, watermark: int | None) -> F.Column:
    return F.lit(False) if watermark is None else F.col(column) < watermark


def _watermark(windows: DataFrame, delay: int) -> int | None:
    greatest = windows.agg(F.max("latest")).first()[0]  # one number for the whole stream
    return None if greatest is None else greatest - delay


def _named(windows: DataFrame, kind) -> DataFrame:
    start, end = kind.names
    return windows.where("id is not null").select("id", to_utc("start").alias(start), to_utc("end").alias(end), "count")


def run_windows(readings: DataFrame, kind, output: str, checkpoint: str, *, delay: int = DELAY,
                available_now: bool = True):
    """Count ``readings`` in windows of a ``kind`` and write each once it has closed.

    Readings in windows that timestamps cannot bound are written to ``output/set_aside``."""
    if delay < 0:
        raise ValueError("the delay must not be negative")

    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        table = StateTable(batch.sparkSession, f"{output}/state", kind.key, kind.state, made)
        carried = table.before(batch_id)
        with persisting() as keep:
            set_aside(keep(batch), output, batch_id, REACH)
            batch = batch.where(placeable("timestamp", REACH))
            before = _watermark(carried, delay)
            held = carried.where(~_passed("end", before))
            counted, late = kind.split(batch, before)
            write_attempt(late, f"{output}/late/batch_id={batch_id}")
            windows = kind.merge(counted, held, keep)
            after = _watermark(windows, delay)
            closed = _passed("end", after)
            # Of the windows that close now, only the one that gives the watermark is needed again.
            needed = ~closed if after is None else ~closed | (F.col("latest") == after + delay)
            table.write(batch_id, windows.where(F.col("changed") & needed).drop("changed"), held)
            write_attempt(_named(windows.where(closed), kind), f"{output}/rows/batch_id={batch_id}")

    return run_batches(readings.select(*READING), write, checkpoint, available_now=available_now)


def closed_windows(spark: SparkSession, output: str, kind) -> DataFrame:
    """The windows written so far."""
    rows = read_batches(spark, f"{output}/rows")
    start, end = kind.names
    return rows if rows is not None else spark.createDataFrame(
        [], f"id string, {start} timestamp, {end} timestamp, count bigint")


def open_windows(spark: SparkSession, output: str, kind, *, delay: int = DELAY) -> DataFrame:
    """The windows that the watermark has not passed; at the end of a finite input they are final."""
    windows = StateTable(spark, f"{output}/state", kind.key, kind.state).before()
    return _named(windows.where(~_passed("end", _watermark(windows, delay))), kind)


def late_readings(spark: SparkSession, output: str) -> DataFrame | None:
    """The readings that came too late for a window (None before the first batch)."""
    return read_batches(spark, f"{output}/late")
