import os

import numpy as np

from kestrel.plans import jobs
from kestrel.sources.random_walk import BLOCK, random_walks
from kestrel.streaming import walks
from tests.conftest import data_root


def positions(df):
    return {(r.id, r.tick): (r.timestamp, r.temperature) for r in df.collect()}


def test_steps_are_independent_and_normal(spark):
    ticks, sensors = 40 * BLOCK, 400
    df = random_walks(spark.range(sensors).selectExpr("cast(id as string) id"), ticks=ticks, seed=3)
    rows = np.array(df.orderBy("id", "tick").select("temperature").toArrow()["temperature"]).reshape(sensors, ticks)
    steps = np.diff(rows, axis=1)
    assert abs(steps.mean()) < 4 / steps.size ** 0.5 and abs(steps.std() - 1) < 0.01
    # Neither neighbours nor whole blocks hang together.
    assert abs((steps[:, 1:] * steps[:, :-1]).mean()) < 4 / steps.size ** 0.5
    blocks = np.diff(rows[:, ::BLOCK], axis=1)
    assert abs(blocks.std() / BLOCK ** 0.5 - 1) < 0.05 and abs((blocks[:, 1:] * blocks[:, :-1]).mean()) < BLOCK * 0.05
    assert abs((rows[:, -1] - rows[:, 0]).std() / ticks ** 0.5 - 1) < 0.15
    assert abs(rows[:, 0].mean() - 60) < 4 * 17 / sensors ** 0.5


def test_stream_equals_the_job_however_it_is_stopped(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    want = positions(jobs.random_walk_source_job(spark, d, ticks=3 * 25))
    for _ in range(3):
        walks.run_random_walk(spark, jobs.walking_sensors(spark, d), f"{scratch}/out", f"{scratch}/ck", ticks_per_batch=25)
    out = spark.read.parquet(f"{scratch}/out")
    assert positions(out) == want and out.count() == len(want)


def test_the_sensors_of_a_stream_are_spread_over_tasks(spark, scratch):
    sensors = spark.range(200).selectExpr("concat('s', id) as id")
    walks.run_random_walk(spark, sensors, f"{scratch}/out", f"{scratch}/ck", ticks_per_batch=40)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == 200 * 40
    assert got.select("_metadata.file_path").distinct().count() > 1
