"""Seeded Gaussian random walks for a set of sensors, as a table or an endless stream.

Every sensor starts at ``Normal(60, 17^2)`` and moves by ``Normal(0, 1)`` each tick; tick ``i``
is stamped ``start_ms + (i - 1) * 1000``.  Normal draws come from Box-Muller over two uniforms,
each a 64-bit hash of (seed, sensor, place, draw).

Any tick can be computed by itself, so neither the number of tasks nor that of micro-batches
changes a value, and nothing is carried from one to the next.  Where a walk stands after every
``BLOCK`` ticks follows from halving a long time span again and again: the middle of a span is
normal around the mean of its ends.  Inside a block the steps are independent draws, shifted so
that they lead from one end to the other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO53 = float(1 << 53)
# Ticks in a block, and how often the whole span (2^LEVELS blocks, over 30,000 years) is halved.
BLOCK, LEVELS = 32, 35


def _uniform(*parts: Column) -> Column:
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def standard_normal(seed: int, key: Column, place: Column, draw) -> Column:
    """A deterministic N(0, 1) draw for (seed, key, place, draw)."""
    u1 = _uniform(F.lit(seed), key, place, F.lit(2 * draw))
    u2 = _uniform(F.lit(seed), key, place, F.lit(2 * draw + 1))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _at_block(seed: int, key: Column, block: Column) -> Column:
    """Where a walk of unit steps stands at the start of a block."""
    def halved(total, level):
        span = F.pow(F.lit(2.0), level)
        number = F.floor(block / span)
        middle = 1 - F.abs(2 * (block / span - number) - 1)
        return total + F.sqrt(span) / 2 * middle * standard_normal(seed, key, number, level + 2)

    whole = block / 2.0 ** (LEVELS / 2) * standard_normal(seed, key, F.lit(0).cast("bigint"), 2)
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), whole, halved) * math.sqrt(BLOCK)


def _positions(seed: int, key: Column, block: Column) -> Column:
    """Where the walk stands after each tick of a block, as an array."""
    steps = F.transform(F.sequence(F.lit(1), F.lit(BLOCK)),
                        lambda k: standard_normal(seed, key, block * BLOCK + k, 1))
    sums = F.aggregate(steps, F.array(F.lit(0.0)), lambda held, step: F.concat(
        held, F.array(F.element_at(held, -1) + step)))
    known = F.struct(_at_block(seed, key, block).alias("start"), _at_block(seed, key, block + 1).alias("end"),
                     sums.alias("sums"))
    # An array of one struct, so that each part is computed once for all ticks of the block.
    return F.flatten(F.transform(F.array(known), lambda b: F.transform(
        F.sequence(F.lit(1), F.lit(BLOCK)), lambda k: b["start"] + F.element_at(b["sums"], k + 1)
        + k / BLOCK * (b["end"] - b["start"] - F.element_at(b["sums"], -1)))))


def _readings(walks: DataFrame, seed: int, start_ms: int, mean: float, sd: float, step_sd: float) -> DataFrame:
    start = F.lit(mean) + F.lit(sd) * standard_normal(seed, F.col("id"), F.lit(0).cast("bigint"), 0)
    return walks.select("id", "tick", (F.lit(int(start_ms)) + (F.col("tick") - 1) * 1000).alias("timestamp"),
                        (start + step_sd * F.col("position")).alias("temperature"))


def random_walks(sensors: DataFrame, *, ticks: int, seed: int = 0, start_ms: int = 0, id_col: str = "id",
                 mean: float = 60.0, sd: float = 17.0, step_sd: float = 1.0) -> DataFrame:
    """``id, tick, timestamp, temperature`` for every sensor and tick 1..ticks."""
    last = F.lit((int(ticks) - 1) // BLOCK).cast("bigint")
    blocks = sensors.select(F.col(id_col).alias("id"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    walks = blocks.select("id", "block", F.posexplode(_positions(seed, F.col("id"), F.col("block"))).alias("k", "position"))
    walks = walks.withColumn("tick", F.col("block") * BLOCK + F.col("k") + 1).where(F.col("tick") <= ticks)
    return _readings(walks, seed, start_ms, mean, sd, step_sd)


def _ticks_by_block(batches):
    """The ticks of a micro-batch as blocks with the places taken in each, so that a block's
    positions are computed once for all its ticks."""
    for batch in batches:
        tick = batch["value"].to_numpy()
        for block in np.unique(tick // BLOCK):
            places = tick[tick // BLOCK == block] % BLOCK
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), pa.array([places.tolist()], pa.list_(pa.int32()))], ["block", "places"])


def walk_stream(spark: SparkSession, sensors: DataFrame, *, ticks_per_batch: int = 1, seed: int = 0, start_ms: int = 0,
                id_col: str = "id", mean: float = 60.0, sd: float = 17.0, step_sd: float = 1.0) -> DataFrame:
    """``random_walks`` without end, as a stream: every micro-batch brings the next
    ``ticks_per_batch`` ticks of all sensors.  The checkpoint of a query keeps the tick reached."""
    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ticks_per_batch).option(
        "numPartitions", 1).load()
    blocks = source.select("value").mapInArrow(_ticks_by_block, "block long, places array<int>")
    # Sensors are dealt into groups, which every block meets; these pairs spread the work over tasks.
    tasks = spark.sparkContext.defaultParallelism
    groups = 4 * tasks
    pairs = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).repartition(tasks)
    dealt = sensors.select(F.col(id_col).alias("id"), F.pmod(F.hash(id_col), F.lit(groups)).alias("group"))
    walks = pairs.join(dealt, "group").select(
        "id", "block", "places", F.posexplode(_positions(seed, F.col("id"), F.col("block"))).alias("k", "position"))
    walks = walks.where(F.array_contains("places", F.col("k"))).withColumn("tick", F.col("block") * BLOCK + F.col("k") + 1)
    return _readings(walks, seed, start_ms, mean, sd, step_sd)
