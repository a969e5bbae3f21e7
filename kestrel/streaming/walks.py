"""An endless feed of made-up sensor readings, to try streaming jobs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans.jobs import WALK_START_MS, WALK_TICKS, walking_sensors
from kestrel.session import job
from kestrel.sources.random_walk import walk_stream
from kestrel.streaming import jobs
from kestrel.streaming.runner import read_output, run_to_table


def run_random_walk(spark: SparkSession, sensors: DataFrame, output: str, checkpoint: str, available_now: bool = True, *,
                    seed: int = 7, start_ms: int = WALK_START_MS, ticks_per_batch: int = 1, pace: float = 1.0):
    """Append the readings of random walks of ``sensors`` (ids), ``ticks_per_batch`` ticks every
    ``pace`` seconds; a finite run appends the next ``ticks_per_batch`` and ends."""
    stream = walk_stream(spark, sensors, ticks_per_batch=ticks_per_batch, seed=seed, start_ms=start_ms)
    return run_to_table(stream, output, checkpoint, available_now=available_now, pace=pace)


@job
def random_walk_source_stream(spark: SparkSession, data_dir: str, ticks: int = WALK_TICKS) -> DataFrame:
    """Streaming random walks for the sensors of the key-value hash, up to a tick."""
    out, checkpoint = jobs.fresh_folders(spark, "random_walk_source_stream")
    run_random_walk(spark, walking_sensors(spark, data_dir), out, checkpoint, ticks_per_batch=ticks)
    return read_output(spark, out)
