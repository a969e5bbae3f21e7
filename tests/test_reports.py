"""Reports against SQL, their own sums and small invented inputs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from kestrel.plans import archive, feed, jobs, reports
from kestrel.sinks import jdbc, kv_hash
from tests.conftest import data_root, duck_rows, rows_of

CASES = [
    (reports.sensor_hourly_summary_job, reports.SENSOR_HOURLY_SUMMARY_SQL),
    (reports.high_temp_episodes_job, reports.HIGH_TEMP_EPISODES_SQL),
    (reports.landing_file_quality_job, reports.LANDING_FILE_QUALITY_SQL),
    (reports.lateness_profile_job, reports.LATENESS_PROFILE_SQL),
    (reports.temperature_spikes_job, reports.TEMPERATURE_SPIKES_SQL),
    (archive.readings_archive_job, archive.READINGS_ARCHIVE_SQL),
    (archive.topic_snapshot_job, archive.TOPIC_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    d = os.path.join(data_root(), folder)
    assert rows_of(query(spark, d)) == duck_rows(sql, d, ["reading_lines", "reading_messages"])


def test_episodes_do_not_depend_on_how_the_scan_is_split(spark, sf001):
    r = feed.sensor_readings(spark, sf001)
    assert rows_of(reports.high_episodes(r, bucket_width=50)) == rows_of(reports.high_episodes(r, bucket_width=None))


def shuffle_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]


def test_large_episode_scans_are_not_left_to_a_few_tasks(spark):
    readings = spark.range(1000).selectExpr(
        "id AS seq", "concat('s', id % 7) AS id", "id AS timestamp", "double(id % 90) AS temperature")
    dealt = shuffle_partitions(reports.high_episodes(readings, bucket_width=100))
    assert dealt and min(dealt) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_many_landing_lines_are_not_left_to_a_few_tasks(spark, scratch):
    spark.range(50).selectExpr("id AS line_id", "concat('f', id % 3) AS file_name", "int(id div 3 + 1) AS line_no",
                               "concat('s,', id % 40, ',20.5') AS value").write.parquet(f"{scratch}/reading_lines.parquet")
    quality = reports.landing_file_quality_job(spark, scratch)
    dealt = shuffle_partitions(quality)
    assert dealt and min(dealt) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.file_name, r.lines, r.resent, r.missing) for r in quality.collect()) == [
        ("f0", 17, 3, 0), ("f1", 17, 4, 0), ("f2", 16, 3, 0)]


def test_landing_lines_are_dealt_out_before_they_are_sorted(spark, scratch):
    # Made-up lines 1 to 200 of one file, without every 50th; the last one is sent twice.
    spark.range(1, 201).where("id % 50 > 0 or id = 200").selectExpr(
        "id AS line_id", "'f' AS file_name", "int(id) AS line_no",
        "concat('s,', least(id, 199), ',20.5') AS value").write.parquet(f"{scratch}/reading_lines.parquet")
    quality = reports.landing_file_quality_job(spark, scratch)
    plan = quality._jdf.queryExecution().executedPlan().toString()
    sorts = plan[plan.index("SortAggregate"):]
    assert re.search(r"hashpartitioning\(line_id#\d+L, \d+\)", sorts)
    assert [(r.lines, r.readings, r.resent, r.missing) for r in quality.collect()] == [(197, 197, 1, 3)]


def test_spikes_do_not_depend_on_how_sensors_are_split(spark, sf001):
    r = feed.sensor_readings(spark, sf001, blank_sentinel=False)
    spikes = rows_of(reports.temperature_spikes(r, block_rows=20, bucket_width=3600))
    assert spikes == rows_of(reports.temperature_spikes(r)) and spikes


def test_archive_takes_loads_in_any_order_and_again(spark, scratch):
    # Made-up readings; the second load has an earlier line of one, and another form of zero.
    nan, schema = float("nan"), "seq long, id string, timestamp long, temperature double"
    loads = [[(5, "a", -1, 1.0), (6, "a", 86400, nan), (7, "b", 0, 0.0)],
             [(2, "a", -1, 1.0), (8, "a", 86400, nan), (3, "b", 0, -0.0), (9, "B", 0, 0.0)], [(5, "a", -1, 1.0)]]
    for name, order in {"x": loads, "y": loads[::-1], "z": [sum(loads, [])]}.items():
        for rows in order:
            archive.load_archive(spark.createDataFrame(rows, schema), f"{scratch}/{name}")
        got = archive.read_archive(spark, f"{scratch}/{name}")
        assert rows_of(got.select("seq", "day", "id", "timestamp")) == [
            (2, -1, "a", -1), (3, 0, "b", 0), (6, 1, "a", 86400), (9, 0, "B", 0)]
    written = spark.read.parquet(f"{scratch}/x/load=1").count(), spark.read.parquet(f"{scratch}/x").count()
    archive.load_archive(spark.createDataFrame(loads[0], schema), f"{scratch}/x")
    assert written == (3, 6) and spark.read.parquet(f"{scratch}/x").count() == 6


def test_a_day_with_many_readings_is_written_by_several_tasks(spark, scratch):
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for name in sizes:
        spark.conf.set(name, "10kb")
    try:
        readings = spark.range(20000).selectExpr("id as seq", "concat('s', id) as id", "id as timestamp",
                                                 "double(id) as temperature")
        archive.load_archive(readings, scratch)
    finally:
        for name in sizes:
            spark.conf.unset(name)
    written = spark.read.parquet(scratch)
    assert written.count() == 20000 and len(written.inputFiles()) > 1


def test_snapshot_and_later_records_reduce_to_the_whole_topic(spark, odd):
    rows = spark.read.parquet(f"{odd}/reading_messages.parquet").where("topic = 'sensor-readings'").drop("topic")
    middle = rows.approxQuantile("kafka_offset", [0.5], 0.01)[0]
    early = archive.newest_records(rows.where(F.col("kafka_offset") < middle))
    both = early.unionByName(rows.where(F.col("kafka_offset") >= middle))
    assert rows_of(archive.newest_records(both)) == rows_of(archive.newest_records(rows))
    keyless = archive.keyless_records(spark, odd).count()
    assert keyless == rows.where("msg_key is null").select("kafka_partition", "kafka_offset").distinct().count()


def test_topic_totals_agree_with_the_rows_and_the_parsed_readings(spark, odd):
    totals = {r["kafka_partition"]: r for r in reports.topic_control_totals_job(spark, odd).collect()}
    rows = spark.read.parquet(f"{odd}/reading_messages.parquet").where("topic = 'sensor-readings'")
    for p, n, records, first, last in rows.groupBy("kafka_partition").agg(
            F.count("*"), F.countDistinct("kafka_offset"), F.min("kafka_offset"), F.max("kafka_offset")).collect():
        t = totals[p]
        assert (t["deliveries"], t["records"], t["first_offset"], t["last_offset"]) == (n, records, first, last)
        assert t["deletions"] + t["blank"] + t["readings"] + t["invalid"] == records
    parsed = {r[0]: r[1] for r in jobs.topic_readings(spark, odd).groupBy("kafka_partition").count().collect()}
    assert {p: t["blank"] + t["readings"] for p, t in totals.items()} == parsed


def test_reconciliation_names_each_kind_of_difference(spark):
    # Made-up readings and targets.
    r = spark.createDataFrame([(1, "a", 1, 20.0), (2, "a", 2, 21.0), (3, "b", 3, 30.0), (4, "b", 4, float("nan")),
                               (5, "c", 5, 1.0)], "seq long, id string, timestamp long, temperature double")
    table = spark.createDataFrame([("a", 21.0), ("a", 20.0), ("a", None), ("b", 30.0), ("z", 5.0)], "f1 string, f2 double")
    hashed = spark.createDataFrame([("a", "21.0"), ("b", "30.0")], "field string, value string")
    got = {tuple(x) for x in reports.reconciled(r, table, hashed).collect()}
    assert got == {("table", "a", 2, 3, 2, "stale"), ("table", "b", 3, 1, 0, "match"), ("table", "c", 5, 0, 0, "missing"),
                   ("table", "z", None, 1, 1, "orphan"), ("hash", "a", 2, 1, 0, "match"),
                   ("hash", "b", 4, 1, 1, "stale"), ("hash", "c", 5, 0, 0, "missing")}


def test_delivered_targets_reconcile(spark, odd):
    r = feed.sensor_readings(spark, odd)
    table = jdbc.upserted_table(spark.read.parquet(f"{odd}/sensor_temps.parquet").select("f1", "f2"), jdbc.latest_values(r))
    hashed = kv_hash.merge_hash(spark.read.parquet(f"{odd}/sensor_hash.parquet"), kv_hash.latest_text(r))
    found = {x[0] for x in reports.reconciled(r, table, hashed).select("status").distinct().collect()}
    assert found <= {"match", "orphan"} and "match" in found


def test_trending_words_rank_the_rise_over_the_hour_before(spark):
    # Made-up words by hour of one day.
    hours = {8: "a a b", 9: "a b b b c c A", 11: "a"}
    words = spark.createDataFrame([(f"2024-01-01 {h:02}:00:00", w) for h, t in hours.items() for w in t.split()],
                                  "h string, word string").select(F.col("h").cast("timestamp").alias("hour_start"), "word")
    got = reports.trending_words(words, 2).select(F.hour("hour_start"), "rank", "word", "count", "rise")
    assert sorted(map(tuple, got.collect())) == [
        (8, 1, "a", 2, 2), (8, 2, "b", 1, 1), (9, 1, "b", 3, 2), (9, 2, "c", 2, 2), (11, 1, "a", 1, 1)]


def test_trending_words_of_the_topic(spark, sf001):
    assert reports.trending_words_job(spark, sf001).where("rank > 10 OR rise < 1").count() == 0
    assert reports.trending_words_job(spark, sf001).count() > 0
