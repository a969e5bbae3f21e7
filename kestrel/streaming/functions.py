"""User functions on the topic's readings: a fold and an accumulator per sensor, and window
functions.

What a function needs from earlier batches is kept with the stream's output: a fold's last
result, an accumulator, or the readings of windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import udf
from kestrel.operators.windows import apply_to_placed, assign_windows, placeable, to_utc
from kestrel.session import job
from kestrel.sinks.attempts import read_batches, write_attempt
from kestrel.streaming import closing, jobs, keyed
from kestrel.streaming import topic as tp
from kestrel.streaming.runner import run_batches

# --- a fold of two readings ------------------------------------------------------------------

READING = "id string, timestamp bigint, temperature double"
# A reading's place in its sensor's order; what was carried over comes first.
_PLACE = "struct(kafka_partition, kafka_offset)"
_CARRIED = "named_struct('kafka_partition', -1, 'kafka_offset', -1L)"


def fold(g=udf.keep_max_reduce):
    """A step that emits ``g(previous output, reading)`` at every reading of a sensor.  The state
    is each sensor's last output."""
    fields = ("id", "timestamp", "temperature")

    def step(batch, carried):
        earlier = carried.join(batch.select("id").distinct(), "id", "left_semi")
        rows = batch.select(F.expr(_PLACE).alias("place"), *fields).unionByName(earlier.withColumn("place", F.expr(_CARRIED)))
        folded = udf.fold_by_key(rows, g, seq="place", fields=fields).where("place.kafka_offset >= 0")

        def last(written):
            newest = F.max_by(F.struct("timestamp", "temperature"), F.expr(_PLACE)).alias("last")
            return written.groupBy("id").agg(newest).select("id", "last.*")

        return folded.select("place.*", *fields), last

    return step


def run_fold(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str, available_now: bool = True, *,
             g=udf.keep_max_reduce):
    """At every topic reading, the sensor's readings so far folded with ``g``."""
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), fold(g), output, checkpoint, key="id",
                           state=READING, available_now=available_now)


@job
def udf_reduce_stream(spark: SparkSession, data_dir: str, g=udf.keep_max_reduce) -> DataFrame:
    """Streaming fold of each sensor's topic readings with a user function of two readings."""
    out, checkpoint = jobs.fresh_folders(spark, "udf_reduce_stream")
    run_fold(spark, jobs.export_source(data_dir), out, checkpoint, g=g)
    return keyed.read_rows(spark, out, f"kafka_partition int, kafka_offset long, {READING}")


# --- an accumulator ----------------------------------------------------------------------------

ACCUMULATED = "id string, rows long, partial binary"

# Default accumulator: the sum of the temperatures and their number; its result is their mean.
MEAN = udf.Accumulator(
    create=lambda: (0.0, 0),
    add=lambda held, reading: (held[0] + reading["temperature"], held[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda held: {"result": held[0] / held[1] if held[1] else None},
)


def run_accumulator(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                    available_now: bool = True, *, acc: udf.Accumulator = MEAN):
    """Keep one accumulator per sensor below ``output``.  A batch adds to the state before it, so
    a repeated batch changes nothing."""
    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        table = keyed.StateTable(batch.sparkSession, output, "id", ACCUMULATED, made)
        carried = table.before(batch_id)
        own = udf.partial_accumulators(batch, ["id"], acc).persist()
        try:
            touched = carried.join(own.select("id").distinct(), "id", "left_semi")
            table.write(batch_id, udf.merge_accumulators(own.unionByName(touched), ["id"], acc), carried)
        finally:
            own.unpersist()

    return run_batches(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), write, checkpoint,
                       available_now=available_now)


def accumulated(spark: SparkSession, output: str, acc: udf.Accumulator = MEAN,
                result: str = "result double") -> DataFrame:
    """``id, readings`` and the accumulator's result for every sensor so far."""
    held = keyed.StateTable(spark, output, "id", ACCUMULATED).before()
    return udf.accumulated_results(held, ["id"], acc, f"id string, rows long, {result}").withColumnRenamed(
        "rows", "readings")


@job
def udaf_accumulator_stream(spark: SparkSession, data_dir: str, acc: udf.Accumulator = MEAN) -> DataFrame:
    """Streaming accumulator per sensor (default: the mean temperature)."""
    out, checkpoint = jobs.fresh_folders(spark, "udaf_accumulator_stream")
    run_accumulator(spark, jobs.export_source(data_dir), out, checkpoint, acc=acc)
    return accumulated(spark, out, acc)


# --- a function of whole windows ------------------------------------------------------------------

HELD = f"kafka_partition int, kafka_offset long, {READING}"
MEMBERS = ("id string, window_start_s long, window_end_s long, count long, "
           "members array<struct<kafka_partition:int,kafka_offset:bigint>>")


def window_members(key, start, end, rows):
    """Default window function: the window's size and the places of its readings in the topic."""
    places = sorted((r["kafka_partition"], r["kafka_offset"]) for r in rows)
    return [{"id": key, "window_start_s": start, "window_end_s": end, "count": len(places),
             "members": [{"kafka_partition": p, "kafka_offset": o} for p, o in places]}]


def run_window_function(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                        available_now: bool = True, *, fn=window_members, schema: str = MEMBERS, size: int = 15,
                        slide: int = 5, delay: int = closing.DELAY):
    """Hand every sliding window, with all its readings, to ``fn`` (see ``apply_to_windows``) once,
    ``delay`` seconds of event time after its end, and append the rows that it returns.

    The readings of open windows are kept, and released once their last window has closed.
    Readings that come later are written to ``output/late`` for each window that missed them.
    """
    kind, columns = closing.SlidingWindows(size, slide), closing.READING
    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        table = keyed.StateTable(batch.sparkSession, f"{output}/state", None, HELD, made)
        carried = table.before(batch_id)
        held = batch.persist()
        try:
            keyed.set_aside(batch, output, batch_id, closing.REACH)
            before = newest(carried, delay)
            placed, late = kind.split(batch.where(placeable("timestamp", closing.REACH)), before)
            write_attempt(late, f"{output}/late/batch_id={batch_id}")
            added = placed.select(*columns).distinct()
            table.write(batch_id, added, carried.where(~over(before, size, slide)))
            now = table.before(batch_id + 1)
            after = newest(now, delay)
            if after is not None:
                due = assign_windows(now.where(~over(before, size, slide) & (F.col("timestamp") < after)),
                                     size=size, slide=slide).where(F.col("window_end_s") < after)
                due = due if before is None else due.where(F.col("window_end_s") >= before)
                write_attempt(apply_to_placed(due, fn, schema, columns), f"{output}/rows/batch_id={batch_id}")
        finally:
            held.unpersist()

    return run_batches(jobs.timed_readings(spark, source).select(*columns), write, checkpoint,
                       available_now=available_now)


def newest(readings: DataFrame, delay: int) -> int | None:
    """The watermark: the greatest event time, whose windows are always open, less the delay."""
    greatest = readings.agg(F.max("timestamp")).first()[0]  # one number for the whole stream
    return None if greatest is None else greatest - delay


def over(watermark: int | None, size: int, slide: int) -> F.Column:
    """Whether the watermark has passed all windows of a reading."""
    t = F.col("timestamp")
    return F.lit(False) if watermark is None else t - F.pmod(t, F.lit(slide)) + size < watermark


def applied_windows(spark: SparkSession, output: str, *, fn=window_members, schema: str = MEMBERS, size: int = 15,
                    slide: int = 5, delay: int = closing.DELAY, finished: bool = True) -> DataFrame:
    """The rows of all closed windows and, where the input has ``finished``, of the open ones."""
    rows = read_batches(spark, f"{output}/rows")
    rows = spark.createDataFrame([], schema) if rows is None else rows
    if not finished:
        return rows
    held = keyed.StateTable(spark, f"{output}/state", None, HELD).before()
    watermark = newest(held, delay)
    left = assign_windows(held, size=size, slide=slide)
    left = left if watermark is None else left.where(F.col("window_end_s") >= watermark)
    return rows.unionByName(apply_to_placed(left, fn, schema, closing.READING))


@job
def window_sliding_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming window function over each sensor's closed windows (default: size and members)."""
    out, checkpoint = jobs.fresh_folders(spark, "window_sliding_apply_stream")
    run_window_function(spark, jobs.export_source(data_dir), out, checkpoint)
    return applied_windows(spark, out).select(
        "id", to_utc("window_start_s").alias("window_start"), to_utc("window_end_s").alias("window_end"), "count",
        "members")
