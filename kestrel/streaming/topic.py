"""The sensor topic as a stream of parsed readings.

Records of an export are de-duplicated on ``(topic, partition, offset)`` however
late a copy arrives (Kafka never repeats an offset to a checkpointed query), decoded as UTF-8 and parsed with
the same rules as the landing files.  Deletion markers are skipped; values
that do not parse go to a quarantine stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ingest import INVALID, tag_lines
from kestrel.sources.topic import decode_utf8, distinct_records, read_export, read_kafka

SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"


def topic_stream(spark: SparkSession, *, export_path: str | None = None, glob: str | None = None,
                 bootstrap_servers: str | None = None, topic: str = SENSOR_TOPIC,
                 max_files_per_trigger: int | None = None, distinct: bool = True, group_id: str | None = None,
                 starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Decoded records of ``topic``: partition, offset, msg_ts, key, value.

    With ``distinct`` later copies of an export's records are dropped; the keys seen stay
    in the query's state.  Without ``streaming`` the records present are read as a table.
    """
    if bootstrap_servers:
        # Kafka never hands a checkpointed query the same offset twice, so no
        # de-duplication (and no watermark) is needed.
        rec = read_kafka(spark, bootstrap_servers=bootstrap_servers, topic=topic, group_id=group_id,
                         starting_offsets=starting_offsets, streaming=streaming)
    else:
        rec = read_export(spark, export_path, streaming=streaming, glob=glob,
                          max_files_per_trigger=max_files_per_trigger)
        rec = rec.where(F.col("topic") == topic)
        if distinct:
            rec = distinct_records(rec)
    return rec.select("kafka_partition", "kafka_offset", "msg_ts",
                      decode_utf8(F.col("msg_key")).alias("key"), decode_utf8(F.col("value")).alias("value"))


def parsed(records: DataFrame) -> DataFrame:
    """Records with ``status, id, timestamp, temperature`` (deletion markers dropped)."""
    return tag_lines(records.where(F.col("value").isNotNull()))


def readings(records: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, id, timestamp, temperature, msg_ts``."""
    return parsed(records).where(F.col("status") != INVALID).select(
        "kafka_partition", "kafka_offset", "id", "timestamp", "temperature", "msg_ts")


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose value does not parse: partition, offset and raw text."""
    return parsed(records).where(F.col("status") == INVALID).select(
        "kafka_partition", "kafka_offset", "msg_ts", "value")
