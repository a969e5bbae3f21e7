"""Streams equal their batch replays, also across a stop and restart."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators.rolling import rolling_reduce
from kestrel.plans import jobs
from kestrel.streaming import jobs as sj
from kestrel.streaming import closing, keyed
from tests.conftest import data_root, rows_of


def test_rolling_reduce_stream_restart(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    # Cut the export into thirds of producer time, as a consumer would see
    # it arrive; offsets rise with time within a partition.
    rec = spark.read.parquet(f"{d}/reading_messages.parquet").withColumn(
        "_us", F.unix_micros(F.col("msg_ts")))
    lo, top = rec.agg(F.min("_us"), F.max("_us")).first()
    hi = top - lo + 1
    src = f"{scratch}/src"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i in range(3):
        lo_o, hi_o = i * hi // 3, (i + 1) * hi // 3
        rec.where((F.col("_us") - lo >= lo_o) & (F.col("_us") - lo < hi_o)).drop("_us").coalesce(1) \
            .write.parquet(f"{src}/p{i}.parquet")
        source = sj.TopicSource(export_path=src, glob="part-*.parquet", max_files_per_trigger=1)
        # Each run stops after the files present; the next one restarts from the checkpoint.
        sj.run_rolling_reduce(spark, source, out, ck)
    stream = keyed.read_rows(spark, out, "id string")
    r = jobs.topic_readings(spark, d)
    r = r.withColumn("seq", F.col("kafka_partition").cast("long") * (1 << 40) + F.col("kafka_offset"))
    batch = rolling_reduce(r, bucket_width=None).select(
        (F.col("seq") / (1 << 40)).cast("int").alias("kafka_partition"),
        (F.col("seq") % (1 << 40)).alias("kafka_offset"), "id", "timestamp", "temperature")
    # An id found in several partitions has no defined order; compare the rest.
    single = r.groupBy("id").agg(F.countDistinct("kafka_partition").alias("np")).where("np = 1").select("id")
    assert rows_of(stream.join(single, "id")) == rows_of(batch.join(single, "id"))


def test_word_count_stream_final_equals_batch(spark):
    d = os.path.join(data_root(), "sf0.01")
    stream = sj.word_count_stream_final(spark, d)
    from kestrel.operators import text as T

    rec = jobs.topic_records(spark, d, "text-lines").where(F.col("value").isNotNull())
    batch = T.word_counts(T.tokens(rec, keys=("kafka_partition", "kafka_offset")))
    assert rows_of(stream) == rows_of(batch)


def test_sliding_window_stream_equals_batch(spark):
    d = os.path.join(data_root(), "sf0.01")
    from kestrel.operators import windows

    r = jobs.topic_readings(spark, d).where("timestamp != 0").withColumnRenamed("kafka_offset", "seq")
    assert rows_of(sj.window_sliding_count_stream(spark, d)) == rows_of(windows.window_counts(r))


def test_session_stream_flushes_open_sessions(spark):
    d = os.path.join(data_root(), "sf0.01")
    from kestrel.operators import windows

    r = jobs.topic_readings(spark, d).where("timestamp != 0").withColumnRenamed("kafka_offset", "seq")
    assert rows_of(sj.window_session_count_stream(spark, d)) == rows_of(windows.session_counts(r))


def test_topic_outputs_to_export_folder(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    src = sj.export_source(d)
    sj.run_kafka_relay(spark, src, checkpoint=f"{scratch}/ck1", export_path=f"{scratch}/relay")
    got = spark.read.parquet(f"{scratch}/relay").select("kafka_partition", "kafka_offset", "value")
    assert rows_of(got) == rows_of(jobs.kafka_relay_job(spark, d))
    sj.run_high_temp_warnings(spark, src, checkpoint=f"{scratch}/ck2", export_path=f"{scratch}/warn")
    assert spark.read.parquet(f"{scratch}/warn").count() == jobs.topic_readings(spark, d).count()


def _topic_seq(spark, d):
    r = jobs.topic_readings(spark, d)
    single = r.groupBy("id").agg(F.countDistinct("kafka_partition").alias("np")).where("np = 1").select("id")
    return r.withColumn("seq", F.col("kafka_partition").cast("long") * (1 << 40) + F.col("kafka_offset")), single


def test_max_by_and_count_window_streams_equal_batch(spark):
    from kestrel.operators.count_windows import count_window
    from kestrel.operators.rolling import rolling_max_by

    d = os.path.join(data_root(), "odd")
    r, single = _topic_seq(spark, d)
    batch = rolling_max_by(r, bucket_width=None).select(
        (F.col("seq") % (1 << 40)).alias("kafka_offset"), "id", (F.col("max_seq") % (1 << 40)).alias("max_offset"),
        "timestamp", "temperature")
    stream = sj.rolling_max_by_stream(spark, d).drop("kafka_partition")
    assert rows_of(stream.join(single, "id")) == rows_of(batch.join(single, "id"))
    cw = count_window(r, size=10, slide=2, aggs={"avg_temperature": F.avg("temperature")}, block_rows=None,
                      bucket_width=None).select("id", "n", "avg_temperature")
    s2 = sj.count_window_avg_stream(spark, d).select("id", "n", "avg_temperature")
    assert rows_of(s2.join(single, "id")) == rows_of(cw.join(single, "id"))


def test_topic_text_stream_equals_batch(spark):
    d = os.path.join(data_root(), "odd")
    assert rows_of(sj.kafka_source_stream(spark, d)) == rows_of(jobs.kafka_source_job(spark, d))


def test_hash_and_table_streams_equal_batch(spark):
    from kestrel.sinks import jdbc, kv_hash

    d = os.path.join(data_root(), "odd")
    r = jobs.topic_readings(spark, d)
    order = ("msg_ts", "kafka_partition", "kafka_offset")
    stored = spark.read.parquet(f"{d}/sensor_hash.parquet")
    want = kv_hash.merge_hash(stored, kv_hash.latest_text(r, order=order))
    assert rows_of(sj.latest_temperature_hash_stream(spark, d)) == rows_of(want)
    table = spark.read.parquet(f"{d}/sensor_temps.parquet")
    want_t = jdbc.upserted_table(table, jdbc.latest_values(r, order=order))
    assert rows_of(sj.jdbc_upsert_stream(spark, d)) == rows_of(want_t)


def _in_thirds_of_time(spark, folder, scratch):
    """The export as three files in order of producer time, and a source reading one a batch."""
    rec = spark.read.parquet(f"{folder}/reading_messages.parquet").withColumn("_us", F.unix_micros("msg_ts"))
    lo, top = rec.agg(F.min("_us"), F.max("_us")).first()
    third = (top - lo) // 3 + 1
    for i in range(3):
        rec.where(F.floor((F.col("_us") - lo) / third) == i).drop("_us").coalesce(1) \
            .write.parquet(f"{scratch}/src/p{i}.parquet")
    return sj.TopicSource(export_path=f"{scratch}/src", glob="part-*.parquet", max_files_per_trigger=1)


def test_late_rows_stream_equals_a_replay_in_producer_order(spark, scratch):
    d = os.path.join(data_root(), "sf0.01")
    want, greatest = [], None
    order = ("msg_ts", "kafka_partition", "kafka_offset")
    for r in sorted(jobs.topic_readings(spark, d).collect(), key=lambda r: tuple(r[c] for c in order)):
        ts = r["timestamp"]
        if greatest is not None and greatest >= ts - ts % 5 + 15 + 60:
            want.append((r["kafka_partition"], r["kafka_offset"]))
        greatest = ts if greatest is None else max(greatest, ts)
    sj.run_late_rows(spark, _in_thirds_of_time(spark, d, scratch), f"{scratch}/out", f"{scratch}/ck")
    for got in (sj.late_rows_stream(spark, d), keyed.read_rows(spark, f"{scratch}/out", "id string")):
        assert sorted(map(tuple, got.select("kafka_partition", "kafka_offset").collect())) == sorted(want)
    assert want


def test_word_totals_over_several_batches_count_every_word_once(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    sj.run_topic_word_totals(spark, _in_thirds_of_time(spark, d, scratch), f"{scratch}/out", f"{scratch}/ck")
    for rows in (keyed.read_rows(spark, f"{scratch}/out", sj.LINE_TOTALS), sj.word_count_kafka_job(spark, d)):
        totals, last = {}, {}
        for r in sorted(rows.collect(), key=lambda r: (r["kafka_partition"], r["kafka_offset"], r["pos"])):
            totals.setdefault(r["word"], []).append(r["total"])
            place = r["kafka_partition"], r["word"]
            assert r["total"] > last.get(place, 0)
            last[place] = r["total"]
        counts = {r["word"]: r["count"] for r in sj.word_count_stream_final(spark, d).collect()}
        assert {w: sorted(t) for w, t in totals.items()} == {w: list(range(1, n + 1)) for w, n in counts.items()}


def test_count_windows_continue_over_batches(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    sj.run_count_window_avg(spark, _in_thirds_of_time(spark, d, scratch), f"{scratch}/out", f"{scratch}/ck")
    _, single = _topic_seq(spark, d)
    got = keyed.read_rows(spark, f"{scratch}/out", "id string").join(single, "id")
    assert rows_of(got) == rows_of(sj.count_window_avg_stream(spark, d).join(single, "id"))


def test_lines_without_numbers_count_across_batches(spark, scratch):
    # Made-up lines, one file a batch.
    for i, text in enumerate(["a b a", "b  a"]):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
        sj.run_arriving_word_totals(spark.readStream.text(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck")
    got = keyed.read_rows(spark, f"{scratch}/out", "word string").select("batch", "pos", "word", "total")
    assert rows_of(got) == sorted([(0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "b", 2), (1, 1, "", 1),
                                   (1, 2, "a", 3)], key=repr)


def test_state_snapshots_hold_the_newest_rows_of_every_key(spark, scratch):
    table = keyed.StateTable(spark, f"{scratch}/state", "word", "word string, state bigint")
    want = {}
    for batch in range(keyed.SNAPSHOT_EVERY + 2):
        changed = {f"w{batch % 3}": batch, f"only{batch}": batch}
        table.write(batch, spark.createDataFrame(list(changed.items()), "word string, state bigint"),
                    table.before(batch))
        want |= changed
    assert {r["word"]: r["state"] for r in table.before().collect()} == want
    assert table.before(1).count() == 2


def test_a_batch_reads_only_the_newest_snapshot_and_what_followed(spark, scratch, monkeypatch):
    looked = []
    monkeypatch.setattr(keyed, "complete_attempt", lambda _, folder: looked.append(folder) or f"{scratch}/any")
    table = keyed.StateTable(spark, f"{scratch}/state", "word", "word string, state bigint")
    spark.createDataFrame([], table.schema).write.parquet(f"{scratch}/any")
    table.before(1_000)
    assert len(looked) == keyed.SNAPSHOT_EVERY and looked[0].endswith("/all=980")


def test_state_that_no_batch_needs_again_is_removed(spark, scratch):
    table = keyed.StateTable(spark, f"{scratch}/state", None, "word string, state bigint")
    for batch in range(2 * keyed.SNAPSHOT_EVERY + 1):
        added = spark.createDataFrame([("w", batch)], "word string, state bigint")
        table.write(batch, added, table.before(batch).where(F.col("state") > batch - 5))
    left = sorted(int(name.split("=")[1]) for name in os.listdir(f"{scratch}/state")
                  if os.listdir(f"{scratch}/state/{name}"))
    assert left == list(range(keyed.SNAPSHOT_EVERY, 2 * keyed.SNAPSHOT_EVERY + 1))
    assert sorted(r["state"] for r in table.before().collect()) == [36, 37, 38, 39, 40]


def test_streams_refuse_a_checkpoint_without_its_output(spark, scratch):
    runs = [sj.run_rolling_reduce, sj.run_word_count_final, sj.run_latest_temperature_hash, sj.run_sliding_counts]
    for n, run in enumerate(runs):
        # Made-up records of both topics, one file a batch.
        for topic in ("sensor-readings", "text-lines"):
            spark.sql(f"select '{topic}' topic, 0 kafka_partition, {n}L kafka_offset, timestamp_seconds(0) msg_ts, "
                      "cast(null as binary) msg_key, cast('s1,100,20.5' as binary) value").write.mode(
                "append").parquet(f"{scratch}/src{n}")
        source = sj.TopicSource(export_path=f"{scratch}/src{n}")
        run(spark, source, f"{scratch}/out{n}", f"{scratch}/ck{n}")
        spark.read.parquet(f"{scratch}/src{n}").withColumn("kafka_offset", F.lit(99).cast("long")).limit(1).write.mode(
            "append").parquet(f"{scratch}/src{n}")
        with pytest.raises(Exception, match="lacks the state of batch 0"):
            run(spark, source, f"{scratch}/elsewhere{n}", f"{scratch}/ck{n}")


def test_partitions_delivered_one_after_the_other_lose_no_record(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    rec = spark.read.parquet(f"{d}/reading_messages.parquet")
    source, folder = sj.export_source(scratch), f"{scratch}/reading_messages.parquet"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for p in sorted(r[0] for r in rec.select("kafka_partition").distinct().collect()):
        # The table is a folder of part files that grows between runs from one checkpoint.
        rec.where(F.col("kafka_partition") == p).coalesce(1).write.mode("append").parquet(folder)
        sj.run_topic_text(spark, source, out, ck)
    stream = spark.read.parquet(out).select("kafka_partition", "kafka_offset")
    batch = rec.where("topic = 'sensor-readings'").select("kafka_partition", "kafka_offset").distinct()
    assert rows_of(stream) == rows_of(batch)


def _window_batches(spark, scratch, run, **options):
    """Made-up readings of one sensor, one file a batch: the second lies far in the future."""
    for i, times in enumerate([[100_000, 100_050], [900_000], [100_060, 100_200, 900_010], [990_000]]):
        rows = [("sensor-readings", 0, 10 * i + j, f"s1,{t},20.5") for j, t in enumerate(times)]
        spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string").selectExpr(
            "topic", "kafka_partition", "kafka_offset", "timestamp_seconds(0) msg_ts", "cast(null as binary) msg_key",
            "cast(value as binary) value").coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        run(spark, sj.TopicSource(export_path=f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ck", **options)


def _spans(df):
    _, start, end, _ = df.columns
    return sorted(map(tuple, df.select(F.unix_seconds(start), F.unix_seconds(end), "count").collect()))


def test_sessions_keep_late_readings_and_take_a_delay(spark, scratch):
    kind, first, last = closing.Sessions(), (900_000, 900_070, 2), (990_000, 990_060, 1)
    _window_batches(spark, f"{scratch}/a", sj.run_session_counts)
    assert _spans(closing.closed_windows(spark, f"{scratch}/a/out", kind)) == [(100_000, 100_110, 2), first]
    assert _spans(closing.open_windows(spark, f"{scratch}/a/out", kind)) == [last]
    late = closing.late_readings(spark, f"{scratch}/a/out")
    assert sorted(r.timestamp for r in late.collect()) == [100_060, 100_200]
    _window_batches(spark, f"{scratch}/b", sj.run_session_counts, delay=890_000 - 60)
    assert _spans(closing.closed_windows(spark, f"{scratch}/b/out", kind)) == []
    assert _spans(closing.open_windows(spark, f"{scratch}/b/out", kind, delay=890_000 - 60)) == [
        (100_000, 100_120, 3), (100_200, 100_260, 1), first, last]
    assert closing.late_readings(spark, f"{scratch}/b/out").count() == 0


def test_sliding_windows_count_or_keep_every_reading(spark, scratch):
    kind = closing.SlidingWindows()
    _window_batches(spark, scratch, sj.run_sliding_counts)
    closed = closing.closed_windows(spark, f"{scratch}/out", kind)
    counted = _spans(closed.unionByName(closing.open_windows(spark, f"{scratch}/out", kind)))
    late = closing.late_readings(spark, f"{scratch}/out")
    assert sorted({r.timestamp for r in late.collect()}) == [100_060, 100_200]
    assert late.count() == 6 and sum(n for *_, n in counted) == 3 * 5
    assert len({start for start, *_ in counted}) == len(counted)
    assert (900_000, 900_015, 2) in counted


def test_count_windows_of_a_large_batch(spark):
    # Made-up readings.  Without broadcasts the step joins as it does on a large batch.
    rows = [(0, i, f"s{i % 3}", float(i)) for i in range(30)]
    batch = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, id string, temperature double")
    carried = spark.createDataFrame([], keyed.COUNT_WINDOW_STATE)
    joins = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in joins:
        spark.conf.set(name, "-1")
    try:
        fired, state = keyed.count_window_avg()(batch, carried)
        assert fired.count() == 15
        assert rows_of(state.where("id = 's0'").select("n", "temperature")) == sorted(
            [(n, 3.0 * (n - 1)) for n in range(2, 11)], key=repr)
    finally:
        for name in joins:
            spark.conf.unset(name)
