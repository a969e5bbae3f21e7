"""Windows over the topic: late firings, slow partitions, window functions and arrival times."""

import math
import os
import time
from collections import Counter

from pyspark.sql import functions as F

from kestrel.operators import windows
from kestrel.plans import jobs
from kestrel.streaming import arrival, closing, firings, keyed, partitions
from kestrel.streaming import jobs as sj
from kestrel.streaming import topic as tp
from tests.conftest import data_root, rows_of


def numbered(spark, folder):
    """Topic readings with ``seq``, their number in arrival order."""
    rows = sorted(jobs.topic_readings(spark, folder).collect(), key=lambda r: (r.msg_ts, r.kafka_partition, r.kafka_offset))
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, kafka_partition int, kafka_offset long, "
                                 "id string, timestamp long, temperature double, msg_ts timestamp")


def test_late_firings_count_the_windows_of_a_batch_once(spark, scratch):
    # Made-up readings; what the step keeps for its results is released with the batch.
    prepare, step = firings.allowed_lateness()
    made = []

    def watched(batch, carried):
        rows, changed, held, *kept = step(batch, carried)
        made.extend(kept)
        assert [df.is_cached for df in kept] == [True]
        return rows, changed, held, *kept

    spark.createDataFrame([(i, 7 * i) for i in range(20)], "o long, s long").selectExpr(
        "'sensor-readings' topic", "0 kafka_partition", "o kafka_offset", "timestamp_seconds(s) msg_ts",
        "cast(null as binary) msg_key", "cast(concat('a,', s, ',1.0') as binary) value").write.parquet(f"{scratch}/src")
    readings = tp.readings(sj.TopicSource(export_path=f"{scratch}/src").records(spark, tp.SENSOR_TOPIC))
    keyed.run_keyed(readings, watched, f"{scratch}/out", f"{scratch}/ck", key="place", state=firings.STATE, prepare=prepare)
    assert sum(r["count"] for r in firings.firings(spark, f"{scratch}/out").collect()) == 60
    assert [df.is_cached for df in made] == [False]


def append_values(spark, scratch, first, values):
    """Add records with ``values`` to the topic export in ``scratch``, from offset ``first`` on."""
    spark.createDataFrame([(first + i, v) for i, v in enumerate(values)], "o long, v string").selectExpr(
        "'sensor-readings' topic", "0 kafka_partition", "o kafka_offset", "timestamp_seconds(o) msg_ts",
        "cast(null as binary) msg_key", "cast(v as binary) value").coalesce(1).write.mode("append").parquet(
            f"{scratch}/reading_messages.parquet")


def test_sessions_of_several_batches_leave_the_state_when_they_close(spark, scratch):
    # Made-up values, one list a batch: repeated, blank and missing ones, no id, and a time outside the calendar.
    for n, values in enumerate([["a,1000,1.0", "a,1050,1.0", "a,1050,1.0", "", None, ",1000,2.0", f"a,{1 << 62},1.0", "b,1200,1.0"],
                                ["x"], ["a,1110,1.0", "a,940,1.0", ",1061,2.0", "a,1171,1.0"], ["b,90000,1.0", "b,1240,1.0"]]):
        append_values(spark, scratch, 100 * n, values)
        sj.run_session_counts(spark, sj.export_source(scratch), f"{scratch}/out", f"{scratch}/ck")
    kind, out = closing.Sessions(), f"{scratch}/out"
    want = windows.session_counts(jobs.topic_readings(spark, scratch).where("timestamp != 0"))
    got = closing.closed_windows(spark, out, kind).unionByName(closing.open_windows(spark, out, kind))
    assert rows_of(got) == rows_of(want)
    state = keyed.StateTable(spark, f"{out}/state", kind.key, kind.state).before()
    assert [r.start for r in state.where("id = 'b'").collect()] == [90000]


def test_windows_of_arrival_time_close_by_the_clock(spark, scratch):
    # Made-up readings and ticks of a clock that the test sets.
    def at(name, rows, schema):
        spark.createDataFrame(rows, schema).selectExpr("* except (s)", f"timestamp_seconds(s) {name}").coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        ticks = spark.readStream.schema("tick timestamp").parquet(f"{scratch}/tick")
        arrival.run_arrival_counts(spark, sj.TopicSource(export_path=f"{scratch}/msg_ts"), f"{scratch}/out",
                                   f"{scratch}/ck", clock=arrival.PRODUCED, ticks=ticks)
        closed = closing.closed_windows(spark, f"{scratch}/out", closing.SlidingWindows()).collect()
        return sorted((r.id, int(r.window_start.timestamp()), r["count"]) for r in closed)

    record = "topic string, kafka_partition int, kafka_offset long, s long, msg_key binary, value binary"
    at("tick", [(90,)], "s long")
    at("msg_ts", [("sensor-readings", 0, i, s, None, v) for i, (s, v) in enumerate(
        [(100, b"a,5,1.0"), (101, b""), (104, b"a,999999999,2.0")])], record)
    assert run() == []
    at("tick", [(109,)], "s long")
    assert run() == [("a", 90, 2), ("null", 90, 1)]
    at("tick", [(200,)], "s long")
    assert run() == [(i, s, n) for i, n in (("a", 2), ("null", 1)) for s in (90, 95, 100)]


def test_heartbeats_close_windows_of_a_live_run(spark, scratch):
    spark.createDataFrame([("sensor-readings", 0, 0, None, b"a,5,1.0")], "topic string, kafka_partition int, "
                          "kafka_offset long, msg_key binary, value binary").withColumn("msg_ts", F.lit(None).cast(
                              "timestamp")).write.parquet(f"{scratch}/src")
    query = arrival.run_arrival_counts(spark, sj.TopicSource(export_path=f"{scratch}/src"), f"{scratch}/out",
                                       f"{scratch}/ck", available_now=False, size=2, slide=2)
    try:
        for _ in range(120):
            time.sleep(0.5)
            found = closing.closed_windows(spark, f"{scratch}/out", closing.SlidingWindows()).collect()
            if found:
                break
    finally:
        query.stop()
    assert [(r.id, r["count"]) for r in found] == [("a", 1)]


def test_arrival_counts_cover_every_reading(spark):
    d = os.path.join(data_root(), "odd")
    want = Counter()
    for r in jobs.topic_readings(spark, d).collect():
        second = math.floor(r.msg_ts.timestamp())
        want.update((r.id, start) for start in range(second // 5 * 5, second - 15, -5))
    got = {(r.id, int(r.window_start.timestamp())): r["count"]
           for r in arrival.window_arrival_count_stream(spark, d).collect()}
    assert got == want


def counts_by_slowest_partition(rows, idle=3600):
    """Readings one after the other, as (partition, seconds produced, id, timestamp)."""
    known, first = sorted({p for p, *_ in rows}), rows[0][1]
    marks, last, watermark, counts, late = {}, {}, None, Counter(), 0
    for p, produced, key, t in rows:
        active = [q for q in known if produced - last.get(q, first) <= idle]
        if active and all(q in marks for q in active):
            least = min(marks[q] for q in active)
            watermark = least if watermark is None else max(watermark, least)
        mine = [s for s in range(t // 5 * 5, t - 15, -5) if watermark is None or s + 15 > watermark]
        counts.update((key, s) for s in mine)
        late += not mine
        marks[p], last[p] = max(marks.get(p, t), t), produced
    return counts, late


def test_a_lagging_partition_loses_no_counts(spark, scratch):
    # Made-up topic: partition 1 lags by a day, and partition 2 falls silent after a while.
    rows = []
    for i in range(3000):
        p = i % 3 if i < 600 else i % 2
        if not 1500 < i < 2200 or p == 0:
            rows.append((p, 10_000 + 7 * i, f"s{i % 5}", 1_000_000 + 7 * i - 86_400 * (p == 1) - (i * 37 % 400)))
    want, late = counts_by_slowest_partition(rows)
    df = spark.createDataFrame([("sensor-readings", p, i, None, f"{key},{t},1.0".encode(), produced)
                                for i, (p, produced, key, t) in enumerate(rows)],
                               "topic string, kafka_partition int, kafka_offset long, msg_key binary, value binary, s long")
    df = df.withColumn("msg_ts", F.timestamp_seconds("s")).drop("s")
    for n, (start, end) in enumerate([(0, 5000), (0, 900), (900, 2000), (2000, 5000)]):
        folder = f"{scratch}/{'whole' if n == 0 else 'parts'}"
        df.where(F.col("kafka_offset").between(start, end - 1)).write.mode("append").parquet(f"{folder}/src")
        partitions.run_partition_counts(spark, sj.TopicSource(export_path=f"{folder}/src"), f"{folder}/out",
                                        f"{folder}/ck", partitions=[0, 1, 2])
    for folder in ("whole", "parts"):
        got = partitions.counted_windows(spark, f"{scratch}/{folder}/out").collect()
        assert {(r.id, int(r.window_start.timestamp())): r["count"] for r in got} == want and len(got) == len(want)
        assert closing.late_readings(spark, f"{scratch}/{folder}/out").count() == late > 0


def test_slowest_partition_of_the_topic(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = numbered(spark, d).orderBy("seq").collect()
    want, _ = counts_by_slowest_partition([(r.kafka_partition, r.msg_ts.timestamp(), r.id, r.timestamp) for r in rows])
    got = partitions.window_partition_watermark_stream(spark, d).collect()
    assert {(r.id, int(r.window_start.timestamp())): r["count"] for r in got} == want


def test_the_slowest_partition_keeps_only_open_windows(spark, scratch):
    # Made-up values, one list a batch: blank, missing and repeated ones, no id, and a batch without a reading.
    for n, values in enumerate([["a,1000,1.0", "a,1007,1.0", "", None, ",1001,2.0", "a,1100,1.0", "a,1100,1.0"], ["x"],
                                ["a,1090,1.0", "a,1091,1.0", "a,1200,1.0", "a,1000,1.0"]]):
        append_values(spark, scratch, 100 * n, values)
        partitions.run_partition_counts(spark, sj.export_source(scratch), f"{scratch}/out", f"{scratch}/ck", partitions=[0])
        rows = numbered(spark, scratch).orderBy("seq").collect()
        want, _ = counts_by_slowest_partition([(0, r.msg_ts.timestamp(), r.id, r.timestamp) for r in rows])
        got = partitions.counted_windows(spark, f"{scratch}/out").collect()
        assert {(r.id, int(r.window_start.timestamp())): r["count"] for r in got} == want and len(got) == len(want)
        if n == 0:
            state = keyed.StateTable(spark, f"{scratch}/out/state", "place", closing.SlidingWindows.state).before()
            assert min(r.end for r in state.collect()) > 1100
