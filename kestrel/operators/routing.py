"""Routing readings by temperature and merging streams.

* ``route_split`` tags each reading with a one-element route list;
* ``route_select`` keeps readings whose routes meet the wanted labels;
* ``connect_co_map`` merges two differently shaped sides without matching;
* ``union_all`` concatenates same-shaped inputs, duplicates kept.

All are narrow (no shuffle) and work on batch and streaming frames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH, LOW = "high", "low"
# The two notices of the merged output, exactly as downstream consumers expect them (typo included).
HIGH_MESSAGE = "high temp waring!"
LOW_MESSAGE = "normal"


def is_high(temperature: Column, threshold: float = 40.0) -> Column:
    """Above the threshold; exactly the threshold, NaN and -Infinity are not."""
    return (~F.isnan(temperature)) & (temperature > F.lit(threshold))


def route_split(readings: DataFrame, *, threshold: float = 40.0, high: str = HIGH, low: str = LOW) -> DataFrame:
    """Add ``routes``: ``[high]`` above the threshold, else ``[low]``."""
    t = F.col("temperature")
    return readings.withColumn(
        "routes", F.when(is_high(t, threshold), F.array(F.lit(high))).otherwise(F.array(F.lit(low))))


def route_select(routed: DataFrame, labels) -> DataFrame:
    """Rows whose routes contain any of ``labels`` (exact comparison)."""
    labels = list(labels)
    if not labels:
        return routed.where(F.lit(False))
    return routed.where(F.arrays_overlap(F.col("routes"), F.array(*[F.lit(x) for x in labels])))


def connect_co_map(high: DataFrame, low: DataFrame, *, high_message: str = HIGH_MESSAGE,
                   low_message: str = LOW_MESSAGE, keep=("seq",)) -> DataFrame:
    """High rows as ``(id, temperature, high_message)``, low rows as
    ``(id, null, low_message)``, in one output."""
    keep = list(keep)
    a = high.select(*keep, "id", "temperature", F.lit(high_message).alias("message"))
    b = low.select(*keep, "id", F.lit(None).cast("double").alias("temperature"),
                   F.lit(low_message).alias("message"))
    return a.unionByName(b)


def notices(readings: DataFrame, *, high_message: str = HIGH_MESSAGE, low_message: str = LOW_MESSAGE,
            threshold: float = 40.0, keep=("seq",)) -> DataFrame:
    """What ``connect_co_map`` makes of the two sides of a split, from one read of the readings."""
    high = is_high(F.col("temperature"), threshold)
    return readings.select(*keep, "id", F.when(high, F.col("temperature")).alias("temperature"),
                           F.when(high, F.lit(high_message)).otherwise(F.lit(low_message)).alias("message"))


def union_all(*frames: DataFrame) -> DataFrame:
    """The concatenation of same-shaped inputs, duplicates kept."""
    return reduce(lambda x, y: x.unionByName(y), frames)
