"""Explicit schemas.  Nothing in this package infers a schema from data."""

from pyspark.sql import types as T

# A typed sensor reading: arrival sequence, sensor id, epoch seconds, degrees.
READING = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("temperature", T.DoubleType(), True),
])

# One raw line of a landing file.
TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])

# One record of a message topic, as a Kafka source or a topic export delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("msg_ts", T.TimestampType(), False),
])

SENSOR_TEMPS = T.StructType([
    T.StructField("f1", T.StringType(), False),
    T.StructField("f2", T.DoubleType(), True),
])

SENSOR_HASH = T.StructType([
    T.StructField("field", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
])
