"""Sliding windows under a watermark that waits for the slowest partition of a topic.

A partition's mark is the greatest event time of its readings so far; the watermark is the
least mark of all partitions that are not idle, and never falls.  So a partition that lags by
a day loses no counts, and one that has gone quiet holds nothing up for long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.lateness import global_bucket
from kestrel.operators.scan import Agg, prefix_scan
from kestrel.operators.windows import assign_windows, placeable, to_utc
from kestrel.session import job
from kestrel.sinks.attempts import read_batches, write_attempt
from kestrel.streaming import closing, jobs, keyed
from kestrel.streaming import topic as tp
from kestrel.streaming.runner import run_batches

# One row per partition: its mark, and when its last reading was produced (microseconds).  The
# topic's first reading and the watermark are the same in all rows.
MARKS = "kafka_partition int, mark bigint, last bigint, first bigint, watermark bigint"
_NONE, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_COLUMNS = (*closing.READING, "produced")


def _before(values: np.ndarray, carried: int) -> np.ndarray:
    """The greatest value before every place."""
    return np.maximum.accumulate(np.concatenate(([carried], values)))[:-1]


def least_marks(partition: np.ndarray, time: np.ndarray, produced: np.ndarray, marks: dict[int, tuple[int, int]],
                first: int, idle: int) -> tuple[np.ndarray, np.ndarray]:
    """The least mark of the active partitions before every reading, and whether there is one.

    Readings are in order.  ``marks`` has every partition's mark and last production before them.
    """
    least, known, active_any = np.full(len(time), _MOST), np.ones(len(time), bool), np.zeros(len(time), bool)
    for p, (mark, last) in marks.items():
        own = partition == p
        mark = _before(np.where(own, time, _NONE), mark)
        last = _before(np.where(own, produced, _NONE), last)
        active = produced - np.where(last == _NONE, first, last) <= idle
        known &= ~active | (mark != _NONE)
        active_any |= active
        least = np.where(active, np.minimum(least, mark), least)
    return least, known & active_any


def with_partition_watermark(readings: DataFrame, marks: dict[int, dict], idle: int,
                             keep) -> tuple[DataFrame, dict[int, dict]]:
    """``readings`` (with ``produced``) and the ``watermark`` before each, and the marks after them.

    ``marks`` maps every partition to the row that earlier batches left, or to an empty one.
    Readings are cut into spans of production time that tasks go through in order, once; the
    driver holds one row for each span and partition.  ``keep`` persists a frame for the batch.
    """
    bucket = global_bucket(readings, "produced", None)  # None without readings
    spanned = readings.withColumn("span", F.lit(0).cast("bigint") if bucket is None else F.coalesce(bucket, F.lit(0)))
    time = F.when(placeable("timestamp"), F.col("timestamp")).otherwise(_NONE)
    totals = spanned.groupBy("span", "kafka_partition").agg(
        F.max(time).alias("mark"), F.max("produced").alias("last"), F.min("produced").alias("first")).collect()
    held = {p: (m.get("mark", _NONE), m.get("last", _NONE)) for p, m in marks.items()}
    held |= {r.kafka_partition: (_NONE, _NONE) for r in totals if r.kafka_partition not in held}
    first = min([m["first"] for m in marks.values() if m] or [r.first for r in totals] or [0])
    start = {}
    for span in sorted({r.span for r in totals}):
        start[span] = dict(held)
        for r in totals:
            if r.span == span:
                mark, last = held[r.kafka_partition]
                held[r.kafka_partition] = max(mark, r.mark), max(last, r["last"])

    def sweep(key, table):
        table = table.sort_by([(c, "ascending") for c in ("produced", "kafka_partition", "kafka_offset")])
        least, known = least_marks(table["kafka_partition"].to_numpy(), table["time"].to_numpy(),
                                   table["produced"].to_numpy(), start[key[0].as_py()], first, idle)
        reached = np.maximum.accumulate(np.where(known, least, _NONE))
        return table.select([*closing.READING, "span"]).append_column("reached", pa.array(reached, mask=reached == _NONE))

    fields = ", ".join(f"{c} {readings.schema[c].dataType.simpleString()}" for c in closing.READING)
    swept = keep(spanned.withColumn("time", time).groupBy("span").applyInArrow(sweep, f"{fields}, span bigint, reached bigint"))
    spans = swept.groupBy("span").agg(F.max("reached").alias("last"))
    earlier = keep(prefix_scan(spans, keys=[], order=[F.col("span")], inclusive=False,
                               aggs=[Agg("earlier", "max", F.col("last"))]).select("span", "earlier"))
    before = next((m["watermark"] for m in marks.values() if m), None)
    watermark = F.greatest("reached", "earlier", F.lit(before).cast("bigint")).alias("watermark")
    rows = swept.join(F.broadcast(earlier), "span").select(*closing.READING, watermark)
    return rows, {p: {"mark": m, "last": last, "first": first} for p, (m, last) in held.items()}


def run_partition_counts(spark: SparkSession, source: jobs.TopicSource, output: str, checkpoint: str,
                         available_now: bool = True, *, partitions=(), idle: float = 3600, size: int = 15, slide: int = 5):
    """Count topic readings in sliding windows and append each once the watermark has reached its end.

    ``partitions`` are the topic's partitions; those not named count from their first reading.
    One without a reading for ``idle`` seconds is not waited for.  Micro-batches must come in the
    topic's order.  Readings that count in no window are written to ``output/late``.
    """
    kind, made, made_marks = closing.SlidingWindows(size, slide), {}, {}

    def write(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        table = keyed.StateTable(session, f"{output}/state", kind.key, kind.state, made)
        clock = keyed.StateTable(session, f"{output}/marks", "kafka_partition", MARKS, made_marks)
        carried, earlier = table.before(batch_id), clock.before(batch_id)
        with keyed.persisting() as keep:
            keyed.set_aside(keep(batch), output, batch_id, closing.REACH)
            marks = {p: {} for p in partitions} | {r.kafka_partition: r.asDict() for r in earlier.collect()}
            before = next((m["watermark"] for m in marks.values() if m), None)
            rows, marks = with_partition_watermark(batch, marks, int(idle * 1_000_000), keep)
            after = rows.agg(F.max("watermark")).first()[0]
            after = before if after is None else after
            states = [(p, m["mark"], m["last"], m["first"], after) for p, m in marks.items()]
            clock.write(batch_id, session.createDataFrame(states, MARKS), earlier)

            last_end = F.col("timestamp") - F.pmod("timestamp", F.lit(slide)) + size
            placed = rows.where(placeable("timestamp", closing.REACH))
            write_attempt(placed.where(last_end <= F.col("watermark")).select(*closing.READING),
                          f"{output}/late/batch_id={batch_id}")
            counted = assign_windows(placed, size=size, slide=slide).where(
                F.col("watermark").isNull() | (F.col("window_end_s") > F.col("watermark")))
            waiting = carried if before is None else carried.where(F.col("end") > before)
            windows = kind.merge(counted, waiting, keep)
            closed = F.lit(False) if after is None else F.col("end") <= after
            table.write(batch_id, windows.where(F.col("changed") & ~closed).drop("changed"), waiting.where(~closed))
            write_attempt(_named(windows.where(closed)), f"{output}/rows/batch_id={batch_id}")

    readings = tp.readings(source.records(spark, tp.SENSOR_TOPIC)).withColumn("produced", F.unix_micros("msg_ts"))
    return run_batches(readings.select(*_COLUMNS), write, checkpoint, available_now=available_now)


def _named(windows: DataFrame) -> DataFrame:
    return windows.select("id", to_utc("start").alias("window_start"), to_utc("end").alias("window_end"), "count")


def counted_windows(spark: SparkSession, output: str) -> DataFrame:
    """All windows that have closed, and those still open at the end of the input."""
    watermark = keyed.StateTable(spark, f"{output}/marks", "kafka_partition", MARKS).before().agg(
        F.max("watermark")).first()[0]
    left = keyed.StateTable(spark, f"{output}/state", "place", closing.SlidingWindows.state).before()
    left = _named(left if watermark is None else left.where(F.col("end") > watermark))
    rows = read_batches(spark, f"{output}/rows")
    return left if rows is None else rows.unionByName(left)


@job
def window_partition_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sliding-window counts under the watermark of the slowest active partition."""
    source = jobs.export_source(data_dir)
    known = tp.readings(tp.topic_stream(spark, export_path=source.export_path, streaming=False, distinct=False))
    out, checkpoint = jobs.fresh_folders(spark, "window_partition_watermark_stream")
    run_partition_counts(spark, source, out, checkpoint,
                         partitions=[r[0] for r in known.select("kafka_partition").distinct().collect()])
    return counted_windows(spark, out)
