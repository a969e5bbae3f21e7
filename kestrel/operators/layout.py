"""Redistributing rows over partitions before a write or an expensive step.

None of these change the bag of rows; each returns the frame with a
``partition`` column telling which partition holds every row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id())


def by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Hash-partition on ``key``: equal keys share a partition."""
    return _tag(df.repartition(n, F.col(key)))


def random_spread(df: DataFrame, n: int, seed: int = 0, seq: str = "seq") -> DataFrame:
    """Spread rows uniformly whatever the key skew; the target depends only on
    the row's sequence number and the seed, so retries place rows the same."""
    target = F.pmod(F.xxhash64(F.col(seq), F.lit(seed)), F.lit(n)).cast("int")
    return df.repartitionById(n, target).withColumn("partition", target)


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` evenly filled partitions."""
    return _tag(df.repartition(n))


def single(df: DataFrame) -> DataFrame:
    """Everything in one partition -- for small results only."""
    return _tag(df.repartition(1))


def custom(df: DataFrame, n: int, fn, key: str = "id") -> DataFrame:
    """Partition ``fn(key) mod n`` (taken non-negative).

    ``fn`` maps a key Column to an integer Column; a plain Python function of
    one string is also accepted and runs as an Arrow-batched pandas UDF.
    """
    col = F.col(key)
    try:
        target = fn(col)
        if not isinstance(target, Column):
            raise TypeError
    except Exception:
        @F.pandas_udf(T.IntegerType())
        def call(s: pd.Series) -> pd.Series:
            return s.map(lambda v: None if v is None else int(fn(v)) & 0xFFFFFFFF).map(
                lambda v: None if v is None else (v - (1 << 32) if v >= (1 << 31) else v)).astype("Int32")

        target = call(col)
    part = F.pmod(target.cast("int"), F.lit(n)).cast("int")
    return df.withColumn("partition", part).repartitionById(n, F.col("partition"))


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row once in every one of ``n`` partitions (``n`` times the rows).

    Replication multiplies the data by ``n``; use it for small reference sets
    that every task must see whole.
    """
    out = df.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return out.repartitionById(n, F.col("partition"))
