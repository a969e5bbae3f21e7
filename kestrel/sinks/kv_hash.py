"""A key-value hash of each sensor's latest temperature (as text).

The update for a batch is the last reading per id -- the greatest arrival
sequence, even when its value is below earlier ones -- computed with a
``groupBy``/``max_by`` (partial aggregation, so a hot id is no hot task).
Writes are keyed ``HSET``s, so replaying a batch leaves the same hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import double_text

HASH_NAME = "sensor_temp"


def latest_text(readings: DataFrame, *, key: str = "id", order=("seq",)) -> DataFrame:
    """``field, value``: the temperature text of each id's last reading."""
    order_struct = F.struct(*[F.col(c) for c in order])
    last = readings.groupBy(key).agg(F.max_by(F.col("temperature"), order_struct).alias("_t"))
    return last.select(F.col(key).alias("field"), double_text(F.col("_t")).alias("value"))


def merge_hash(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The whole hash after applying ``updates`` (``field, value``) to ``stored``."""
    s = stored.select("field", F.col("value").alias("_old"))
    u = updates.select("field", F.col("value").alias("_new"))
    j = s.join(u, on="field", how="full_outer")
    return j.select("field", F.coalesce(F.col("_new"), F.col("_old")).alias("value"))


def write_redis(updates: DataFrame, *, host: str, port: int = 6379, name: str = HASH_NAME,
                batch: int = 1000) -> None:
    """HSET every ``field, value`` into the hash ``name`` from the executors,
    pipelined in batches.  Needs the ``redis`` client package on executors."""

    def run(rows):
        import redis

        client = redis.Redis(host=host, port=port)
        try:
            pipe = client.pipeline(transaction=False)
            n = 0
            for r in rows:
                pipe.hset(name, r["field"], r["value"])
                n += 1
                if n % batch == 0:
                    pipe.execute()
            pipe.execute()
        finally:
            client.close()

    updates.foreachPartition(run)


def write_table_hash(spark, updates: DataFrame, path: str, stored: DataFrame | None = None) -> DataFrame:
    """A hash kept as a Parquet table: write the merged state as a new attempt
    below ``path`` and return it.  ``stored`` is the state before the batch."""
    from kestrel.sinks.attempts import write_attempt

    merged = merge_hash(stored, updates) if stored is not None else updates
    return spark.read.parquet(write_attempt(merged, path))


def read_table_hash(spark, path: str) -> DataFrame:
    """The newest committed state of a table-kept hash."""
    from kestrel.sinks.attempts import complete_attempt

    return spark.read.parquet(complete_attempt(spark, path))
