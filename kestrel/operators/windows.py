"""Event-time windows over readings: sliding, tumbling and session windows.

Event time is an epoch-seconds column.  Sliding windows ``[s, s+size)`` have
``s`` a multiple of ``slide`` (aligned to the epoch); each reading falls into
``ceil(size/slide)`` of them.  Window assignment is integer arithmetic on the
seconds, so it is exact for any 64-bit value, and counting is a ``groupBy``
on ``(key, window start)`` with map-side partial aggregation: a hot sensor
spreads over its many windows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.scan import Agg, bucket_column, prefix_scan


# The last whole second a timestamp can hold, in either direction.
LAST_SECOND = 9_223_372_036_854


def placeable(time_col: str = "timestamp", reach: int = 3600) -> F.Column:
    """Whether windows that reach ``reach`` seconds from an epoch second still have timestamps."""
    return F.col(time_col).between(-LAST_SECOND + reach, LAST_SECOND - reach)


def unplaceable_readings(readings: DataFrame, *, reach: int = 3600, time_col: str = "timestamp") -> DataFrame:
    """The readings that no window takes because of their time, with the ``reason``."""
    return readings.where(~placeable(time_col, reach)).withColumn("reason", F.lit("time outside the calendar"))


def assign_windows(df: DataFrame, *, size: int, slide: int, time_col: str = "timestamp") -> DataFrame:
    """Add ``window_start_s`` and ``window_end_s`` (epoch seconds), one row per
    reading and window containing it (see ``unplaceable_readings`` for the rest)."""
    df = df.where(placeable(time_col, size + slide))
    t = F.col(time_col)
    k = math.ceil(size / slide)
    base = t - F.pmod(t, F.lit(slide).cast("bigint"))
    out = df.withColumn("_wk", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    out = out.withColumn("window_start_s", base - F.col("_wk").cast("bigint") * slide)
    out = out.where(F.col("window_start_s") + size > t).drop("_wk")
    return out.withColumn("window_end_s", F.col("window_start_s") + size)


def to_utc(seconds_col) -> F.Column:
    """Epoch seconds as a timestamp."""
    c = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return F.timestamp_seconds(c)


def window_counts(readings: DataFrame, *, size: int = 15, slide: int = 5, key: str = "id",
                  time_col: str = "timestamp") -> DataFrame:
    """``id, window_start, window_end, count`` for every non-empty window."""
    w = assign_windows(readings.select(key, time_col), size=size, slide=slide, time_col=time_col)
    agg = w.groupBy(key, "window_start_s", "window_end_s").agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col(key).alias("id"), to_utc("window_start_s").alias("window_start"),
                      to_utc("window_end_s").alias("window_end"), "count")


def window_members(readings: DataFrame, *, size: int = 15, slide: int = 5, key: str = "id",
                   time_col: str = "timestamp", seq: str = "seq") -> DataFrame:
    """``id, window_start, window_end, count, seqs``: each window with the
    ascending arrival sequence numbers of all its readings."""
    w = assign_windows(readings.select(key, time_col, seq), size=size, slide=slide, time_col=time_col)
    agg = w.groupBy(key, "window_start_s", "window_end_s").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list(seq)).alias("seqs"))
    return agg.select(F.col(key).alias("id"), to_utc("window_start_s").alias("window_start"),
                      to_utc("window_end_s").alias("window_end"), "count", "seqs")


def apply_to_windows(readings: DataFrame, fn, schema, *, size: int = 15, slide: int = 5,
                     key: str = "id", time_col: str = "timestamp") -> DataFrame:
    """Hand every window of every key, with all its readings, to
    ``fn(key, window_start_s, window_end_s, rows)`` (``rows`` a list of
    dicts) and emit the dicts it returns.

    Windows are built on the JVM (``groupBy`` plus ``collect_list`` of the
    reading structs); the Python function then runs over Arrow batches of
    whole windows.  A window holds one key's readings over one window length,
    so its size is bounded by that key's rate.
    """
    placed = assign_windows(readings, size=size, slide=slide, time_col=time_col)
    return apply_to_placed(placed, fn, schema, readings.columns, key=key)


def _python_values(column) -> list:
    """An Arrow array as a list; NaN and null stay distinct."""
    import pyarrow.types as kinds

    if column.null_count == 0 and (kinds.is_integer(column.type) or kinds.is_floating(column.type)):
        return column.to_numpy().tolist()
    return column.to_pylist()


def apply_to_placed(placed: DataFrame, fn, schema, columns, *, key: str = "id") -> DataFrame:
    """``apply_to_windows`` for the rows of ``assign_windows``; ``fn`` gets their ``columns``."""
    from kestrel.operators.udf import _arrow_schema, _struct

    grouped = placed.groupBy(key, "window_start_s", "window_end_s").agg(
        F.collect_list(F.struct(*columns)).alias("_rows"))
    st = _struct(schema)
    aschema = _arrow_schema(st)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            # Whole columns become Python values at once: much faster than one nested row at a time.
            held = batch["_rows"]
            rows = [dict(zip(columns, values)) for values in zip(*map(_python_values, held.flatten().flatten()))]
            ends = np.cumsum(held.value_lengths().to_numpy()).tolist()
            places = zip(*(_python_values(batch[c]) for c in (key, "window_start_s", "window_end_s")))
            out = []
            for place, first, end in zip(places, [0, *ends], ends):
                out.extend(fn(*place, rows[first:end]))
            yield pa.RecordBatch.from_pylist(out, schema=aschema)

    return grouped.mapInArrow(run, st)


def session_counts(readings: DataFrame, *, gap: int = 60, key: str = "id", time_col: str = "timestamp",
                   bucket_width="auto") -> DataFrame:
    """``id, session_start, session_end, count``: sessions of each key in
    event-time order, a new one starting where the time exceeds the previous
    reading's by more than ``gap``; ``session_end`` is the last time plus gap.

    Readings are first counted per distinct time, so the many blank lines of time zero become
    one row.  Both steps (previous time, running session number) are prefix scans over time
    buckets, so a hot key with a long history stays parallel.
    """
    base = readings.select(key, time_col).where(placeable(time_col, gap))
    bucket = bucket_column(base, time_col, bucket_width)
    times = base.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_readings"))
    order = [F.col(time_col)]
    prev = prefix_scan(times, keys=[key], order=order, bucket=bucket, inclusive=False,
                       aggs=[Agg("_prev", "max", F.col(time_col))])
    flagged = prev.withColumn(
        "_new", F.when(F.col("_prev").isNull() | ((F.col(time_col) - F.col("_prev")) > gap), 1).otherwise(0)
        .cast("bigint")).drop("_prev")
    numbered = prefix_scan(flagged, keys=[key], order=order, bucket=bucket,
                           aggs=[Agg("_session", "sum", F.col("_new"))])
    agg = numbered.groupBy(key, "_session").agg(
        F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"), F.sum("_readings").alias("count"))
    return agg.select(F.col(key).alias("id"), to_utc("_lo").alias("session_start"),
                      to_utc(F.col("_hi") + gap).alias("session_end"), "count")
