"""Queries over sensor readings derived from the ``events`` table.

These run the keyed, order-sensitive operators on a clean input: seq is
``event_id``, the sensor is ``source_<user_id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.count_windows import count_window
from kestrel.operators.rolling import rolling_max as _rolling_max
from kestrel.operators.rolling import rolling_max_by as _rolling_max_by
from kestrel.operators.rolling import rolling_reduce as _rolling_reduce
from kestrel.session import job
from kestrel.sources.tables import event_readings

# Readings of the events table, as DuckDB SQL; shared by the checks below.
EVENT_READINGS_SQL = """
SELECT event_id AS seq,
       'source_' || CAST(user_id AS VARCHAR) AS id,
       CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS "timestamp",
       CAST(value AS DOUBLE) AS temperature
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
"""

# Running maximum with the current timestamp.
ROLLING_REDUCE_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL})
SELECT seq, id, "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS temperature
FROM r
"""

# Running maximum with the timestamp of the sensor's first reading.
ROLLING_MAX_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL})
SELECT seq, id,
       first("timestamp") OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS temperature
FROM r
"""

# The reading holding the running maximum; the earliest wins ties.
ROLLING_MAX_BY_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL}),
m AS (
  SELECT seq, id,
         max({{'t': temperature, 'ns': -seq, 'ts': "timestamp"}})
           OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS best
  FROM r)
SELECT seq, id, -best.ns AS max_seq, best.ts AS "timestamp", best.t AS temperature FROM m
"""

# Average of the last ten readings at every second reading per sensor.
COUNT_WINDOW_AVG_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL}),
n AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq, "timestamp", temperature) AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq, "timestamp", temperature
                                ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
  FROM r)
SELECT id, CAST(n AS BIGINT) AS n, a AS avg_temperature FROM n WHERE n % 2 = 0
"""

# Size of the last-ten window at every second reading per sensor.
COUNT_WINDOW_APPLY_SQL = f"""
WITH r AS ({EVENT_READINGS_SQL}),
n AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM r)
SELECT id, CAST(n AS BIGINT) AS n, CAST(least(n, 10) AS INTEGER) AS row_count FROM n WHERE n % 2 = 0
"""


# Arrival order of event readings; an event id repeated with other values is
# ordered by its time and value so numbering is deterministic.
_EVENT_ORDER = ("seq", "timestamp", "temperature")


@job
def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the sensor's highest temperature so far, with the
    current reading's timestamp."""
    return _rolling_reduce(event_readings(spark, data_dir))


@job
def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the sensor's highest temperature so far, with the
    timestamp of the sensor's first reading."""
    return _rolling_max(event_readings(spark, data_dir))


@job
def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the sensor's reading with the highest temperature so
    far (earliest on ties)."""
    return _rolling_max_by(event_readings(spark, data_dir))


@job
def count_window_avg(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Per sensor, at every second reading, the average of its last ten."""
    out = count_window(event_readings(spark, data_dir), size=size, slide=slide, order=_EVENT_ORDER,
                       aggs={"avg_temperature": F.avg("temperature")})
    return out.select("id", "n", "avg_temperature")


@job
def count_window_apply(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Per sensor, at every second reading, the number of readings its window
    function sees (2, 4, ..., 10, 10, ...)."""
    out = count_window(event_readings(spark, data_dir), size=size, slide=slide, order=_EVENT_ORDER,
                       aggs={"row_count": F.count(F.lit(1))})
    return out.select("id", "n", F.col("row_count").cast("int").alias("row_count"))
