"""Queries without SQL checked against plain Python over the same tables."""

import math
import os
import statistics

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kestrel.plans import jobs, sensor
from kestrel.plans.sensor import READINGS_SQL
from tests.conftest import data_root, rows_of
from tests.test_functions import java_double_text


def _duck_readings(d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_lines AS SELECT * FROM read_parquet('{d}/reading_lines.parquet')")
    return con.execute(READINGS_SQL).fetchall()


def _topic(d, topic):
    t = pq.read_table(f"{d}/reading_messages.parquet").to_pylist()
    seen = {}
    for r in t:
        if r["topic"] == topic:
            seen[(r["kafka_partition"], r["kafka_offset"])] = r
    return seen


def _dec(b):
    return None if b is None else b.decode("utf-8", "replace")


def test_export_reading_text(spark):
    d = os.path.join(data_root(), "sf0.01")
    want = sorted((seq, f"CollectionSourceBean{{id='{i}', timestamp={ts}, temperature={java_double_text(t)}}}")
                  for seq, i, ts, t in _duck_readings(d))
    got = sorted(tuple(r) for r in sensor.export_reading_text(spark, d).collect())
    assert got == want


def test_redis_hash(spark):
    d = os.path.join(data_root(), "odd")
    last = {}
    for seq, i, ts, t in sorted(_duck_readings(d)):
        last[i] = java_double_text(t)
    want = {r["field"]: r["value"] for r in pq.read_table(f"{d}/sensor_hash.parquet").to_pylist()}
    want.update(last)
    got = {r["field"]: r["value"] for r in jobs.redis_sink_job(spark, d).collect()}
    assert got == want


def test_topic_sources(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        recs = _topic(d, "sensor-readings")
        want = sorted(((p, o), _dec(r["value"])) for (p, o), r in recs.items())
        got = sorted(((r["kafka_partition"], r["kafka_offset"]), r["value"])
                     for r in jobs.kafka_source_job(spark, d).collect())
        assert got == want
        keys = {(r["kafka_partition"], r["kafka_offset"]): r["key"] for r in jobs.source_kafka(spark, d).collect()}
        assert keys == {k: _dec(r["msg_key"]) for k, r in recs.items()}


def test_basic_transform_labels(spark):
    d = os.path.join(data_root(), "odd")
    out = jobs.basic_transform_job(spark, d)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts["input"] == 45000 and counts["lengthMap"] == 45000
    assert counts["flatMap"] == sensor.flat_map_fields(spark, d).count()
    assert counts["filter"] == sensor.filter_prefix(spark, d).count()


def test_random_walk_distribution(spark):
    d = os.path.join(data_root(), "sf0.1")
    rows = jobs.random_walk_source_job(spark, d, ticks=200, seed=11).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], {})[r["tick"]] = r["temperature"]
    n = len(by_id)
    steps = [w[i + 1] - w[i] for w in by_id.values() for i in range(1, 200)]
    assert len(steps) >= 10_000
    assert abs(statistics.fmean(steps)) < 4 / math.sqrt(len(steps))
    assert abs(statistics.pstdev(steps) - 1) < 0.03
    assert abs(statistics.fmean(w[1] for w in by_id.values()) - 60) < 4 * 17 / math.sqrt(n)
    first = jobs.random_walk_source_job(spark, d, ticks=200, seed=11)
    again = jobs.random_walk_source_job(spark, d, ticks=200, seed=11).repartition(3)
    assert rows_of(again) == rows_of(first)


def test_partition_balance_and_tasks(spark):
    d = os.path.join(data_root(), "sf0.01")
    n = 4
    for q, tol in ((sensor.partition_random, 0.05), (sensor.partition_rebalance, 0.01)):
        sizes = [r["count"] for r in q(spark, d, n=n).groupBy("partition").count().collect()]
        mean = sum(sizes) / n
        assert len(sizes) == n and all(abs(s - mean) <= tol * mean for s in sizes)
    rich = jobs.rich_function_job(spark, d, parallelism=3)
    tasks = rich.select("task_index", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(0 <= t["task_index"] < 3 for t in tasks)
    assert rich.count() == sensor.readings(spark, d).count()


def test_time_window_job_is_its_parts(spark):
    d = os.path.join(data_root(), "odd")
    out = jobs.time_window_job(spark, d)
    late = out.where(F.col("label") == "late").select("seq", "id", "timestamp", "temperature")
    assert rows_of(late) == rows_of(sensor.window_late_rows(spark, d))
    win = out.where(F.col("label") == "window").select("id", "window_start", "window_end",
                                                       F.col("seq").alias("fire_seq"), "count")
    assert rows_of(win) == rows_of(sensor.window_allowed_lateness(spark, d))
