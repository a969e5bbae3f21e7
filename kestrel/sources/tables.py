"""Parquet tables of a data folder, read with an explicit column list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings derived from the ``events`` table.

    seq = event_id, id = ``source_<user_id>``, timestamp = whole UTC epoch
    seconds (rounded down), temperature = value.  Rows with a null user,
    time or value are skipped.
    """
    ev = read_table(spark, data_dir, "events", ["event_id", "ts", "user_id", "value"])
    ev = ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    micros = F.unix_micros(F.col("ts").cast("timestamp"))
    seconds = F.floor((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    return ev.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("source_"), F.col("user_id").cast("string")).alias("id"),
        seconds.alias("timestamp"),
        F.col("value").cast("double").alias("temperature"),
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks (default:
    the cluster's parallelism) when the scan yields fewer splits.

    A small file of large rows (whole documents) may come in a handful of
    row groups and so in a handful of tasks; on large inputs the scan already
    has more splits than cores and nothing is added.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
