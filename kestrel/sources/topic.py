"""Message topics: records with partition, offset, key, value and time.

Two inputs give the same columns (``topic, kafka_partition, kafka_offset,
msg_key, value, msg_ts``): a Kafka topic through Spark's Kafka source, or an
export of a topic as Parquet files.  An export is delivered at least once, so
records are de-duplicated on ``(topic, partition, offset)``; Kafka itself
never repeats an offset to a checkpointed query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schemas import TOPIC_RECORD

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def decode_utf8(c: Column) -> Column:
    """Binary as UTF-8 text, invalid byte sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(c.cast("string"))


def read_kafka(spark: SparkSession, *, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
               streaming: bool = True, group_id: str | None = None, **options) -> DataFrame:
    """Records of a Kafka topic in the topic-record columns.

    Needs the ``spark-sql-kafka`` connector on the classpath.  Offsets are
    tracked by the streaming checkpoint; ``group_id`` only names the consumer
    group for monitoring.
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(F.col("topic"), F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"), F.col("key").alias("msg_key"),
                     F.col("value"), F.col("timestamp").alias("msg_ts"))


def read_export(spark: SparkSession, path: str, *, streaming: bool = False, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic export (Parquet files with the topic-record columns)."""
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(path)
    else:
        reader = spark.read
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        df = reader.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD.fields])


def distinct_records(records: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once.

    A stream keeps every key it has seen in its state: partitions may arrive one after the
    other, so no time limit tells a copy from a first delivery.
    """
    return records.dropDuplicates(RECORD_KEY)


def topic_text(records: DataFrame, topic: str) -> DataFrame:
    """``topic, kafka_partition, kafka_offset, msg_ts, key, value`` of one
    topic, key and value decoded as UTF-8 text."""
    return records.where(F.col("topic") == topic).select(
        "topic", "kafka_partition", "kafka_offset", "msg_ts",
        decode_utf8(F.col("msg_key")).alias("key"), decode_utf8(F.col("value")).alias("value"))
