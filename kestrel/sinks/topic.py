"""Producing text records to a message topic (no key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_kafka(df: DataFrame, *, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Produce ``value_col`` as the record value; needs the Kafka connector."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def write_export(df: DataFrame, path: str, *, topic: str, value_col: str = "value", keep=()) -> None:
    """Append the records a producer would send to a topic export folder."""
    df.select(F.lit(topic).alias("topic"), *keep, F.lit(None).cast("binary").alias("msg_key"),
              F.encode(F.col(value_col), "UTF-8").alias("value")).write.mode("append").parquet(path)
