"""Lasting tables built from the feed and the topic: a readings archive and a topic snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.feed import sensor_readings
from kestrel.plans.sensor import INGEST_STRICT_SQL
from kestrel.session import fresh_path, job
from kestrel.sinks.attempts import numbered_children, read_batches, write_attempt
from kestrel.sources.topic import read_export
from kestrel.streaming.topic import SENSOR_TOPIC

# --- readings archive -----------------------------------------------------------------------------

# Each distinct reading with the first line that brought it.
READINGS_ARCHIVE_SQL = f"""
WITH r AS ({INGEST_STRICT_SQL})
SELECT CAST(floor("timestamp"::HUGEINT / 86400) AS BIGINT) AS day, id, "timestamp",
       arg_min(temperature, seq) AS temperature, min(seq) AS seq
FROM r GROUP BY id, "timestamp", temperature + 0.0
"""

READING = ["day", "id", "timestamp", "temperature"]


def distinct_readings(readings: DataFrame) -> DataFrame:
    """``day, id, timestamp, temperature, seq``: each distinct reading with its least ``seq``.

    Temperatures are compared as numbers: zeros of either sign are equal, and so are all NaN.
    """
    ts = F.col("timestamp")
    day = F.expr("timestamp div 86400") - F.when(ts % 86400 < 0, 1).otherwise(0)
    first = F.min(F.struct("seq", F.col("temperature").alias("written")))
    return readings.groupBy("id", "timestamp", "temperature").agg(first.alias("first")).select(
        day.alias("day"), "id", "timestamp", F.col("first.written").alias("temperature"), "first.seq")


def load_archive(readings: DataFrame, path: str) -> None:
    """Add ``readings`` to the archive at ``path``, divided by day.

    A load writes only what the archive lacks, or has from a later line, so loading the same
    readings again adds no row.  Earlier files are never changed; ``read_archive`` reads all loads.
    """
    new, spark = distinct_readings(readings), readings.sparkSession
    loads = numbered_children(spark, path, "load=")
    held = read_archive(spark, path)
    if held is not None:
        known = held.select(*READING, F.col("seq").alias("known_seq"))
        new = new.join(known, READING, "left").where("known_seq is null or seq < known_seq").drop("known_seq")
    # A day's readings share few files, but a day with many is written by several tasks.
    write_attempt(new.hint("rebalance", "day"), f"{path}/load={max(loads, default=-1) + 1}", partition_by=["day"])


def read_archive(spark: SparkSession, path: str) -> DataFrame | None:
    """The archive at ``path`` (None before the first load)."""
    rows = read_batches(spark, path, "load=", divided=True,
                        schema="id string, timestamp long, temperature double, seq long, day long")
    if rows is None:
        return None
    first = F.min(F.struct("seq", F.col("temperature").alias("written"))).alias("first")
    return rows.groupBy(*READING).agg(first).select(
        "day", "id", "timestamp", F.col("first.written").alias("temperature"), "first.seq")


@job
def readings_archive_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lasting table of all distinct readings by day; ``path`` names one to add the feed to."""
    path = path or fresh_path(spark, "readings_archive")
    load_archive(sensor_readings(spark, data_dir, blank_sentinel=False), path)
    return read_archive(spark, path)


# --- topic snapshot --------------------------------------------------------------------------------

# The newest record of each key that is not a deletion marker.
TOPIC_SNAPSHOT_SQL = """
SELECT kafka_partition, kafka_offset, msg_key, value, CAST(msg_ts AS TIMESTAMP) AS msg_ts FROM (
  SELECT DISTINCT * FROM reading_messages WHERE topic = 'sensor-readings' AND msg_key IS NOT NULL
  QUALIFY kafka_offset = max(kafka_offset) OVER (PARTITION BY kafka_partition, msg_key))
WHERE value IS NOT NULL
"""


def newest_records(records: DataFrame) -> DataFrame:
    """The newest record of each partition and key; keys whose newest one is a deletion marker have
    none, and records without a key are left out (see ``keyless_records``)."""
    newest = F.max_by(F.struct("value", "msg_ts"), "kafka_offset").alias("newest")
    kept = records.where("msg_key is not null").groupBy("kafka_partition", "msg_key").agg(
        F.max("kafka_offset").alias("kafka_offset"), newest)
    return kept.where("newest.value is not null").select("kafka_partition", "kafka_offset", "msg_key", "newest.*")


@job
def topic_snapshot_job(spark: SparkSession, data_dir: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """The newest record of each key of a topic, from which a new consumer can start."""
    return newest_records(_records(spark, data_dir, topic))


def _records(spark, data_dir, topic):
    return read_export(spark, f"{data_dir}/reading_messages.parquet").where(F.col("topic") == topic)


def keyless_records(spark: SparkSession, data_dir: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """The topic's records that belong to no key, each once."""
    return _records(spark, data_dir, topic).where("msg_key is null").drop("topic", "msg_key").dropDuplicates(
        ["kafka_partition", "kafka_offset"])
