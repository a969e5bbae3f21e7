"""Sliding windows of a stream that fire again for late readings.

A window fires when the event-time watermark reaches its end, and once more for each reading
that comes within the allowed lateness.  The rules are those of ``kestrel.operators.lateness``;
readings count in the topic's order (producer time, partition, offset), so the result does not
depend on how the topic is cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.lateness import EXPIRED, LATE, ON_TIME, first_reaching, lateness_pairs
from kestrel.operators.windows import placeable, to_utc
from kestrel.session import job
from kestrel.streaming import jobs, keyed
from kestrel.streaming import topic as tp

# One row for each window that may still fire, and one without a place in the calendar that
# carries the greatest event time.
STATE = ("place struct<id:string,start:bigint>, end bigint, on_time bigint, late bigint, greatest bigint")
_CLOCK = -(1 << 63)
_COUNTED = ((ON_TIME, "on_time"), (LATE, "late"))
FIRING = "id string, window_start timestamp, window_end timestamp, fire_partition int, fire_offset long, count long"


def _greatest(carried: DataFrame) -> int | None:
    clock = carried.where(F.col("place.start") == _CLOCK)  # by its key, so that other rows need not be read
    return clock.agg(F.max("greatest")).first()[0]  # one number for the whole stream


def _firing(rows: DataFrame) -> DataFrame:
    return rows.select(
        "place.id", to_utc("place.start").alias("window_start"), to_utc("end").alias("window_end"),
        F.col("at.kafka_partition").alias("fire_partition"), F.col("at.kafka_offset").alias("fire_offset"), "count")


def allowed_lateness(size: int = 15, slide: int = 5, lateness: int = 60):
    """``prepare`` and ``step`` for ``run_keyed``: the firings of every batch."""
    def may_fire(watermark):
        return F.col("end") + lateness > (_CLOCK if watermark is None else watermark)

    def prepare(batch, batch_id, carried):
        ordered = keyed.in_arrival_order(batch.drop("temperature"), _greatest(carried))
        return ordered.select("id", "timestamp", "arrival", "watermark")

    def step(batch, carried):
        before = _greatest(carried)
        pairs = lateness_pairs(batch, size=size, slide=slide, lateness=lateness).where(F.col("status") != EXPIRED)
        pairs = pairs.select(F.struct("id", F.col("window_start_s").alias("start")).alias("place"),
                             F.col("window_end_s").alias("end"), "status", "arrival")
        clock = batch.agg(F.greatest(F.max("watermark"), F.max(F.when(placeable("timestamp"), F.col("timestamp"))),
                                     F.lit(before).cast("bigint"))).first()[0]
        held = carried.where(may_fire(before))

        # Each window once, with its pairs of this batch and those that it had before.
        own = pairs.select("place", "end", *[(F.col("status") == s).cast("bigint").alias(n) for s, n in _COUNTED],
                           F.lit(0).cast("bigint").alias("earlier"), F.lit(True).alias("changed"))
        kept = held.select("place", "end", "on_time", F.lit(0).cast("bigint").alias("late"),
                           F.col("late").alias("earlier"), F.lit(False).alias("changed"))
        windows = own.unionByName(kept).groupBy("place", "end").agg(
            *[F.sum(c).alias(c) for c in ("on_time", "late", "earlier")], F.max("changed").alias("changed")).persist()

        # On-time pairs all come before the reading that reaches their window's end.
        due = windows.where((F.col("on_time") > 0) & (F.col("end") <= clock))
        if before is not None:
            due = due.where(F.col("end") > before)
        reached = first_reaching(batch, due.select(F.col("end").alias("q")).distinct(), seq="arrival")
        first = due.join(reached, due["end"] == reached["q"]).select(
            "place", "end", F.col("fire_seq").alias("at"), F.col("on_time").alias("count"))

        so_far = F.count(F.lit(1)).over(Window.partitionBy("place").orderBy("arrival").rowsBetween(
            Window.unboundedPreceding, Window.currentRow))
        again = pairs.where(F.col("status") == LATE).withColumn("so_far", so_far).join(
            windows.where(F.col("late") > 0).select("place", "on_time", "earlier"), "place").select(
            "place", "end", F.col("arrival").alias("at"),
            (F.col("on_time") + F.col("earlier") + F.col("so_far")).alias("count"))

        # Windows whose lateness has passed by the end of the batch never fire again, so they are not kept.
        changed = windows.where(F.col("changed") & may_fire(clock)).select(
            "place", "end", "on_time", (F.col("late") + F.col("earlier")).alias("late"),
            F.lit(None).cast("bigint").alias("greatest"))
        row = batch.sparkSession.createDataFrame([(("", _CLOCK), None, 0, 0, clock)], STATE)
        return _firing(first.unionByName(again)), changed.unionByName(row), held.where(may_fire(clock)), windows

    return prepare, step


def run_allowed_lateness(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                         available_now: bool = True, *, size: int = 15, slide: int = 5, lateness: int = 60):
    """Append each firing of the topic's sliding windows as it happens.  Micro-batches must come
    in the topic's order; a window's counts are kept until its lateness has passed."""
    prepare, step = allowed_lateness(size, slide, lateness)
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), step, output, checkpoint, key="place",
                           state=STATE, prepare=prepare, reach=3600, available_now=available_now)


def firings(spark: SparkSession, output: str) -> DataFrame:
    """All firings so far, and the windows that first fire at the end of the input."""
    left = keyed.StateTable(spark, f"{output}/state", "place", STATE).before()
    left = left.where((F.col("on_time") > 0) & (F.col("end") > F.lit(_greatest(left)).cast("bigint")))
    at = F.lit(None).cast("struct<msg_ts:timestamp,kafka_partition:int,kafka_offset:bigint>")
    return keyed.read_rows(spark, output, FIRING).unionByName(
        _firing(left.select("place", "end", at.alias("at"), F.col("on_time").alias("count"))))


@job
def window_allowed_lateness_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sliding-window counts that fire again for readings within the allowed lateness."""
    out, checkpoint = jobs.fresh_folders(spark, "window_allowed_lateness_stream")
    run_allowed_lateness(spark, jobs.export_source(data_dir), out, checkpoint)
    return firings(spark, out)
