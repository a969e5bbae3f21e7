"""User functions over the topic, stopped and restarted, against their batch forms."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.operators.windows import apply_to_windows
from kestrel.plans import jobs
from kestrel.streaming import closing, functions, keyed
from kestrel.streaming import jobs as sj
from tests.conftest import data_root, rows_of


def in_three_runs(spark, folder, scratch, run, **options):
    """Run a stream over a third of the export at a time, in order of producer time; each run
    continues from the checkpoint of the one before it."""
    rec = spark.read.parquet(f"{folder}/reading_messages.parquet").withColumn("_us", F.unix_micros("msg_ts")).persist()
    lo, top = rec.agg(F.min("_us"), F.max("_us")).first()
    third = (top - lo) // 3 + 1
    for i in range(3):
        rec.where(F.floor((F.col("_us") - lo) / third) == i).drop("_us").coalesce(1).write.mode("append").parquet(
            f"{scratch}/src")
        run(spark, sj.TopicSource(export_path=f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck", **options)
    return f"{scratch}/out"


def test_fold_continues_from_each_sensors_last_result(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")

    def g(state, new):
        # Neither associative nor commutative.
        return {**new, "temperature": state["temperature"] / 2 - new["temperature"]}

    by_id, want = defaultdict(list), {}
    for r in jobs.topic_readings(spark, d).collect():
        by_id[r.id].append(r)
    for rows in by_id.values():
        if len({r.kafka_partition for r in rows}) == 1:  # else there is no order
            held = None
            for r in sorted(rows, key=lambda r: r.kafka_offset):
                held = r.asDict() if held is None else g(held, r.asDict())
                want[r.kafka_partition, r.kafka_offset] = held["timestamp"], held["temperature"]
    out = in_three_runs(spark, d, scratch, functions.run_fold, g=g)
    got = {(r.kafka_partition, r.kafka_offset): (r.timestamp, r.temperature)
           for r in keyed.read_rows(spark, out, "id string").collect()}
    assert len(got) == sum(map(len, by_id.values()))
    assert {k: v for k, v in got.items() if k in want and not math.isnan(v[1])} == {
        k: v for k, v in want.items() if not math.isnan(v[1])}


def test_default_fold_equals_the_running_maximum(spark):
    d = os.path.join(data_root(), "odd")
    single = jobs.topic_readings(spark, d).groupBy("id").agg(F.countDistinct("kafka_partition").alias("n")).where("n = 1")
    assert rows_of(functions.udf_reduce_stream(spark, d).join(single, "id", "left_semi")) == rows_of(
        sj.rolling_reduce_stream(spark, d).join(single, "id", "left_semi"))


def test_accumulators_add_every_reading_once(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    want = rows_of(jobs.topic_readings(spark, d).groupBy("id").agg(F.count("*"), F.avg("temperature")))
    out = in_three_runs(spark, d, scratch, functions.run_accumulator)
    assert rows_of(functions.accumulated(spark, out)) == want
    assert rows_of(functions.udaf_accumulator_stream(spark, d)) == want
    # A repeated batch starts from the state before it.
    table = keyed.StateTable(spark, out, "id", functions.ACCUMULATED)
    table.write(2, table.before(3), table.before(2))
    assert rows_of(functions.accumulated(spark, out)) == want


def test_each_window_is_handed_over_once_and_its_readings_released(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    want = defaultdict(list)
    for r in jobs.topic_readings(spark, d).where("timestamp != 0").collect():
        for start in range(r.timestamp // 5 * 5, r.timestamp - 15, -5):
            want[r.id, start].append((r.kafka_partition, r.kafka_offset))
    out = in_three_runs(spark, d, scratch, functions.run_window_function)
    got = [(r.id, r.window_start_s, [tuple(m) for m in r.members]) for r in functions.applied_windows(spark, out).collect()]
    assert len(got) == len(want) and {(i, s): m for i, s, m in got} == {k: sorted(v) for k, v in want.items()}
    closed = functions.applied_windows(spark, out, finished=False).count()
    assert closed > len(want) / 3
    held = keyed.StateTable(spark, f"{out}/state", None, functions.HELD).before()
    watermark = functions.newest(held, closing.DELAY)
    assert held.where(~functions.over(watermark, 15, 5)).count() < jobs.topic_readings(spark, d).count() / 3
    assert rows_of(functions.window_sliding_apply_stream(spark, d).drop("members")) == rows_of(
        sj.window_sliding_count_stream(spark, d))


def test_window_functions_get_every_field_as_it_is(spark):
    # Made-up readings: a null and a NaN stay distinct, and one sensor has no name.
    rows = [(1, "a", 10, float("nan"), "x"), (2, "a", 11, None, None), (3, None, 11, 0.5, "y")]
    readings = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double, note string")
    got = apply_to_windows(readings, lambda key, start, end, held: [
        {"text": repr((key, start, end, sorted(map(repr, held))))}], "text string", size=5, slide=5)
    names = ["seq", "id", "timestamp", "temperature", "note"]
    want = [repr((key, 10, 15, sorted(repr(dict(zip(names, r))) for r in rows if r[1] == key))) for key in ("a", None)]
    assert sorted(r["text"] for r in got.collect()) == sorted(want)
