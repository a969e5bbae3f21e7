"""Sink writers against embedded or file-backed targets."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.sinks import jdbc, kv_hash, search
from kestrel.sinks.custom import RowSink, deliver
from kestrel.streaming import jobs as sj
from tests.conftest import rows_of
from tests.fixtures import READINGS, readings


def test_jdbc_merge_on_embedded_derby(spark, scratch):
    # An in-memory Derby database lives only inside this JVM: no server, no port.
    url = "jdbc:derby:memory:kestrel_upsert;create=true"
    table = spark.createDataFrame([("boiler", 1.0), ("boiler", 2.0), ("gone", None)], "f1 string, f2 double")
    table.write.mode("overwrite").option("createTableColumnTypes", "f1 VARCHAR(2000)").jdbc(url, "table_1")
    r = readings(spark).unionByName(spark.createDataFrame(
        [(99, "attic", 1, float("nan"))], "seq long, id string, timestamp long, temperature double"))
    latest = jdbc.latest_values(r)
    for _ in range(2):  # a replayed batch leaves the same table
        jdbc.write_jdbc_upsert(spark, latest, url=url, table="table_1")
    got = spark.read.jdbc(url, "table_1")
    assert rows_of(got) == rows_of(jdbc.upserted_table(table, latest))
    _, bad = jdbc.split_storable(r)
    assert [x["seq"] for x in bad.collect()] == [99]


def test_a_failed_load_leaves_no_staging_table(spark):
    url = "jdbc:derby:memory:kestrel_failed;create=true"
    spark.createDataFrame([("a", 1.0)], "f1 string, f2 double").write.jdbc(url, "table_1")
    broken = spark.createDataFrame([("a", 2.0), ("b", 3.0)], "f1 string, f2 double").withColumn(
        "f2", F.expr("if(f1 = 'b', raise_error('made-up fault'), f2)").cast("double"))
    with pytest.raises(Exception, match="made-up fault"):
        jdbc.write_jdbc_upsert(spark, broken, url=url)
    tables = spark.read.format("jdbc").options(url=url, query="SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'")
    assert [r[0] for r in tables.load().collect()] == ["TABLE_1"]
    assert rows_of(spark.read.jdbc(url, "table_1")) == [("a", 1.0)]


def test_folder_index_returns_the_version_written_last(spark, scratch):
    for version in range(4):
        docs = spark.createDataFrame([(str(i), "a", str(version), "0") for i in range(20)], "doc_id string, id string, "
                                     "temp string, ts string")
        search.write_folder_index(docs, f"{scratch}/index")
    got = search.read_folder_index(spark, f"{scratch}/index").select(F.get_json_object("source", "$.temp")).collect()
    assert [r[0] for r in got] == ["3"] * 20


def test_hash_and_index_replay(spark, scratch):
    r = readings(spark)
    stored = spark.createDataFrame([("boiler", "1.0"), ("old", "NaN")], "field string, value string")
    once = kv_hash.merge_hash(stored, kv_hash.latest_text(r))
    twice = kv_hash.merge_hash(once, kv_hash.latest_text(r))
    assert rows_of(once) == rows_of(twice)
    assert {x["field"]: x["value"] for x in once.collect()}["old"] == "NaN"
    docs = search.documents(r)
    path = os.path.join(scratch, "index")
    search.write_folder_index(docs, path)
    search.write_folder_index(docs, path)  # a replay adds an attempt, never a duplicate document
    back = search.read_folder_index(spark, path)
    assert back.count() == back.select("doc_id").distinct().count() == len(READINGS)


class Collect(RowSink):
    def __init__(self, folder):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        self.fh = open(os.path.join(self.folder, f"{epoch_id}-{partition_id}"), "w")
        return True

    def process(self, row):
        self.fh.write(f"{row['seq']}\n")

    def close(self, error):
        self.fh.close()


def test_custom_sink_opens_per_task(spark, scratch):
    deliver(readings(spark).repartition(3), Collect(scratch))
    files = os.listdir(scratch)
    assert len(files) == 3
    seqs = sorted(int(x) for f in files for x in open(os.path.join(scratch, f)).read().split())
    assert seqs == [x[0] for x in READINGS]


def test_delivery_runners(spark, scratch):
    from tests.conftest import data_root

    from kestrel.plans import delivery, jobs

    d = os.path.join(data_root(), "odd")
    url = "jdbc:derby:memory:kestrel_delivery;create=true"
    table = spark.read.parquet(f"{d}/sensor_temps.parquet")
    table.write.mode("overwrite").option("createTableColumnTypes", "f1 VARCHAR(2000)").jdbc(url, "table_1")
    delivery.deliver_jdbc_upsert(spark, d, url=url, quarantine_path=os.path.join(scratch, "q"))
    assert rows_of(spark.read.jdbc(url, "table_1")) == rows_of(jobs.jdbc_upsert_job(spark, d))
    hash_path = os.path.join(scratch, "hash")
    delivery.deliver_latest_hash(spark, d, table_path=hash_path)
    assert rows_of(kv_hash.read_table_hash(spark, hash_path)) == rows_of(jobs.redis_sink_job(spark, d))
    delivery.deliver_documents(spark, d, folder=os.path.join(scratch, "index"))
    assert search.read_folder_index(spark, os.path.join(scratch, "index")).count() == \
        jobs.search_index_job(spark, d).count()
    delivery.deliver_relay(spark, d, export_path=os.path.join(scratch, "relay"),
                           quarantine_path=os.path.join(scratch, "rejects"))
    relay = spark.read.parquet(os.path.join(scratch, "relay")).select(
        "kafka_partition", "kafka_offset", F.decode("value", "UTF-8").alias("value"))
    assert rows_of(relay) == rows_of(jobs.kafka_relay_job(spark, d))
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(scratch, "rejects"))
    texts = jobs.topic_records(spark, d, "sensor-readings").where("value is not null").count()
    assert rejects.count() == texts - relay.count() > 0
    source = sj.export_source(d)
    sj.run_kafka_relay(spark, source, checkpoint=f"{scratch}/ck", export_path=f"{scratch}/streamed",
                       quarantine_path=f"{scratch}/streamed_rejects")
    assert rows_of(spark.read.parquet(f"{scratch}/streamed_rejects")) == rows_of(rejects)
