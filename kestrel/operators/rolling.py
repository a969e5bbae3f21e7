"""Rolling aggregates: one output row per reading, per sensor, in arrival order.

* ``rolling_max``: greatest temperature so far; the timestamp stays that of
  the sensor's first reading.
* ``rolling_max_by``: the whole reading holding the greatest temperature so
  far; the earliest reading wins ties.
* ``rolling_reduce``: greatest temperature so far with the current reading's
  own timestamp.

Temperatures order with NaN above every number and -0.0 below 0.0.  All three
are prefix scans (see ``kestrel.operators.scan``), so a hot sensor is split
across tasks by arrival-sequence buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import zero_rank
from kestrel.operators.scan import Agg, bucket_column, prefix_scan


def _scan(readings, key, seq, aggs, bucket_width):
    return prefix_scan(readings, keys=[key], order=[F.col(seq)], aggs=aggs,
                       bucket=bucket_column(readings, seq, bucket_width))


def rolling_max(readings: DataFrame, *, key: str = "id", seq: str = "seq",
                bucket_width="auto") -> DataFrame:
    """``seq, id, timestamp, temperature``: running maximum temperature, with
    the timestamp of the key's first reading."""
    t = F.col("temperature")
    aggs = [
        Agg("_mx", "max", F.struct(t.alias("t"), zero_rank(t).alias("z"))),
        Agg("_first", "min", F.struct(F.col(seq).alias("s"), F.col("timestamp").alias("ts"))),
    ]
    out = _scan(readings, key, seq, aggs, bucket_width)
    return out.select(F.col(seq).alias("seq"), F.col(key).alias("id"),
                      F.col("_first.ts").alias("timestamp"), F.col("_mx.t").alias("temperature"))


def rolling_max_by(readings: DataFrame, *, key: str = "id", seq: str = "seq",
                   bucket_width="auto") -> DataFrame:
    """``seq, id, max_seq, timestamp, temperature``: the reading holding the
    running maximum; on ties the lowest seq stays."""
    t = F.col("temperature")
    best = F.struct(t.alias("t"), zero_rank(t).alias("z"), (-F.col(seq)).alias("ns"),
                    F.col("timestamp").alias("ts"))
    out = _scan(readings, key, seq, [Agg("_best", "max", best)], bucket_width)
    return out.select(F.col(seq).alias("seq"), F.col(key).alias("id"),
                      (-F.col("_best.ns")).alias("max_seq"), F.col("_best.ts").alias("timestamp"),
                      F.col("_best.t").alias("temperature"))


def rolling_reduce(readings: DataFrame, *, key: str = "id", seq: str = "seq",
                   bucket_width="auto") -> DataFrame:
    """``seq, id, timestamp, temperature``: running maximum temperature with
    the current reading's timestamp; the first reading passes through."""
    t = F.col("temperature")
    out = _scan(readings, key, seq,
                [Agg("_mx", "max", F.struct(t.alias("t"), zero_rank(t).alias("z")))], bucket_width)
    return out.select(F.col(seq).alias("seq"), F.col(key).alias("id"), "timestamp",
                      F.col("_mx.t").alias("temperature"))


def running_count(df: DataFrame, *, key: str, order, bucket_col: str, name: str = "total",
                  bucket_width="auto") -> DataFrame:
    """Add ``name`` = number of rows of the key so far, this row included,
    along ``order`` (whose first column is ``bucket_col``)."""
    return prefix_scan(df, keys=[key], order=[F.col(c) for c in order],
                       aggs=[Agg(name, "sum", F.lit(1).cast("bigint"))],
                       bucket=bucket_column(df, bucket_col, bucket_width))
