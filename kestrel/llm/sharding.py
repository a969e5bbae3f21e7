"""Reproducible shuffle of a table into shards by a Feistel permutation.

Rows are numbered from 0 without gaps.  A Feistel network permutes the square of the
least side that holds all numbers; a number that lands outside the table walks on along
its cycle until it is inside, which makes the network a permutation of the row numbers
themselves.  Dealing the permuted numbers out in turn gives shards whose sizes differ by one row at
most, and a row's shard and slot follow from its number alone.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.support import unused

ROUNDS = 6
# Rows are numbered within this many groups at once.
GROUPS = 4096
# Steps along a cycle.  Each lands outside with a chance of about 2 / sqrt(rows), and a
# table of under a thousand rows has no more numbers outside than this.
STEPS = 64


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in the shuffled order."""
    side = max(2, isqrt(max(rows, 1) - 1) + 1)
    keys = F.array(*(F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)))

    def network(value: Column) -> Column:
        halves = F.struct(F.floor(value / side).cast("long").alias("a"), F.pmod(value, F.lit(side)).alias("b"))
        mixed = F.aggregate(keys, halves, lambda h, k: F.struct(
            h["b"].alias("a"), F.pmod(h["a"] + F.pmod(F.xxhash64(h["b"], k), F.lit(side)), F.lit(side)).alias("b")))
        return mixed["a"] * side + mixed["b"]

    first = network(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), first,
                         lambda value, _: F.when(value < rows, value).otherwise(network(value)))
    return F.when(first < rows, first).when(walked < rows, walked).otherwise(
        F.raise_error(F.lit("the permutation left the table; use another seed")).cast("long"))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with gapless row numbers from 0 in the column ``name``.

    The order follows a hash of all columns and so does not depend on files or
    partitions; only rows that are equal in every column can change places.
    """
    mark, group, before = (unused(df, n) for n in ("row_hash", "row_group", "rows_before"))
    hashed = df.withColumn(mark, F.xxhash64(*df.columns)).withColumn(group, F.pmod(F.col(mark), F.lit(GROUPS)))
    sizes = hashed.groupBy(group).agg(F.count("*").alias(before))
    # One row per group, GROUPS at most, whatever the size of the table.
    earlier = sizes.select(group, (F.sum(before).over(Window.orderBy(group)) - F.col(before)).alias(before))
    order = Window.partitionBy(group).orderBy(mark, *(c for c, t in df.dtypes if not t.startswith("map")))
    placed = hashed.withColumn(name, F.row_number().over(order) - F.lit(1))
    return placed.join(F.broadcast(earlier), group).withColumn(
        name, (F.col(name) + F.col(before)).cast("long")).drop(mark, group, before)


def with_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard); columns of these names are replaced.

    Shard sizes differ by one row at most.  Nulls, equal and repeated rows are rows like
    any other; an empty table stays empty.
    """
    df = df.drop("shard", "slot")
    number = unused(df, "row_number")
    place = permuted(F.col(number), df.count(), seed)
    return numbered(df, number).withColumn(number, place).select(
        *df.columns, F.pmod(F.col(number), F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col(number) / shards).cast("long").alias("slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write a table with shards as one folder per shard, its rows in slot order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
