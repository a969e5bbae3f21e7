"""Runners that deliver the sensor-feed results to their targets.

The query functions in ``kestrel.plans.jobs`` return the state a target
holds after a job; these runners write it: a key-value hash (Redis, or a
table), a search index (HTTP bulk API, or a folder of JSON documents), a SQL
table (JDBC with ``MERGE``), a topic (Kafka, or an export folder) and the
console.  All writes happen on the executors or inside the target database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.export import record_text
from kestrel.plans.feed import sensor_readings
from kestrel.plans.jobs import topic_readings, topic_rejects
from kestrel.session import job
from kestrel.sinks import console, jdbc, kv_hash, search, topic
from kestrel.sinks.attempts import write_attempt
from kestrel.sources.tables import read_table


@job
def deliver_latest_hash(spark: SparkSession, data_dir: str, *, redis_host: str | None = None,
                        redis_port: int = 6379, table_path: str | None = None) -> DataFrame:
    """Store each sensor's last temperature text in the hash ``sensor_temp``;
    returns the updates written."""
    updates = kv_hash.latest_text(sensor_readings(spark, data_dir))
    if redis_host:
        kv_hash.write_redis(updates, host=redis_host, port=redis_port)
    if table_path:
        stored = read_table(spark, data_dir, "sensor_hash", ["field", "value"])
        kv_hash.write_table_hash(spark, updates, table_path, stored)
    return updates


@job
def deliver_documents(spark: SparkSession, data_dir: str, *, es_url: str | None = None,
                      folder: str | None = None, index: str = search.INDEX_NAME) -> DataFrame:
    """Index one document per reading; document ids come from the reading, so
    a rerun updates the same documents instead of adding copies."""
    docs = search.documents(sensor_readings(spark, data_dir))
    if es_url:
        search.write_elasticsearch(docs, url=es_url, index=index)
    if folder:
        search.write_folder_index(docs, folder)
    return docs


@job
def deliver_jdbc_upsert(spark: SparkSession, data_dir: str, *, url: str, table: str = jdbc.TABLE_NAME,
                        quarantine_path: str | None = None, properties: dict | None = None) -> DataFrame:
    """Upsert each sensor's last storable temperature into ``table``;
    unstorable readings (NaN, infinities) go to ``quarantine_path``."""
    r = sensor_readings(spark, data_dir)
    _, bad = jdbc.split_storable(r)
    if quarantine_path:
        write_attempt(bad, quarantine_path)
    latest = jdbc.latest_values(r)
    jdbc.write_jdbc_upsert(spark, latest, url=url, table=table, properties=properties)
    return latest


@job
def deliver_relay(spark: SparkSession, data_dir: str, *, bootstrap_servers: str | None = None,
                  topic_name: str = "sink_test", export_path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Produce the record text of every parsed sensor-topic reading (no key); values that
    do not parse go to ``quarantine_path``."""
    if quarantine_path:
        write_attempt(topic_rejects(spark, data_dir), quarantine_path)
    r = topic_readings(spark, data_dir)
    out = r.select("kafka_partition", "kafka_offset",
                   record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))
    if bootstrap_servers:
        topic.write_kafka(out, bootstrap_servers=bootstrap_servers, topic=topic_name)
    if export_path:
        topic.write_export(out, export_path, topic=topic_name, keep=("kafka_partition", "kafka_offset"))
    return out


@job
def print_readings(spark: SparkSession, data_dir: str, label: str = "data") -> None:
    """Print every reading's record text with ``label`` from the executors."""
    r = sensor_readings(spark, data_dir)
    console.print_rows(r.select(record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("text")),
                       label)
