"""Running results per key across micro-batches.

Each micro-batch is an ordinary DataFrame: the prefix scans of the batch operators
compute its rows, starting from what every key carried over from earlier batches.  A key's
rows are never gathered in one place, so a hot sensor or a very common word stays spread
over tasks.

The carried state is a table of write-once folders (see ``StateTable``).  A batch reads only
state of earlier batches, so a batch that is repeated after a failure writes the same rows
again as a new attempt, and readers take one attempt of each.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import zero_rank
from kestrel.operators.count_windows import frames
from kestrel.operators.lateness import global_bucket, too_late
from kestrel.operators.scan import Agg, bucket_column, prefix_scan
from kestrel.operators.windows import placeable, unplaceable_readings
from kestrel.sinks.attempts import complete_attempt, numbered_children, read_batches, remove_made, write_attempt
from kestrel.streaming.runner import run_batches

# Every so many batches the state of all keys is written, else that of the changed ones.
SNAPSHOT_EVERY = 20

RECORD = ("kafka_partition", "kafka_offset")


class StateTable:
    """What a stream carries from batch to batch.

    With a ``key``, a batch writes the new rows of the keys it changed, and they replace the
    key's earlier ones.  Without one (None), it writes rows that are added to the others.
    Every ``SNAPSHOT_EVERY`` batches all rows are written, so a batch reads the newest snapshot
    and what followed it, however long the stream has run.  ``made`` collects the folders that
    this run wrote; those that no batch can need again are removed.
    """

    def __init__(self, spark: SparkSession, base: str, key: str | None, schema: str, made: dict | None = None):
        self.spark, self.base, self.key, self.made = spark, base, key, {} if made is None else made
        self.schema = f"{schema}, _batch long"

    def _folder(self, batch_id: int) -> str:
        return f"{self.base}/{'changed' if batch_id % SNAPSHOT_EVERY else 'all'}={batch_id}"

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The rows as they were before ``batch_id`` (None: the newest).

        Raises where a batch's state is missing: without it a stream would go on as if it had
        seen nothing.
        """
        if batch_id is None:
            batch_id = 1 + max((n for kind in ("all=", "changed=")
                                for n, path in numbered_children(self.spark, self.base, kind).items()
                                if complete_attempt(self.spark, path)), default=-1)
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema).drop("_batch")
        first = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        found = [complete_attempt(self.spark, self._folder(n)) for n in range(first, batch_id)]
        if None in found:
            raise ValueError(f"{self.base} lacks the state of batch {first + found.index(None)}: "
                             "a checkpoint continues only with the output folder it was started with")
        rows = self.spark.read.schema(self.schema).parquet(*found)
        if len(found) > 1 and self.key:
            newest = F.max("_batch").over(Window.partitionBy(self.key))
            rows = rows.withColumn("_newest", newest).where("_batch = _newest").drop("_newest")
        return rows.drop("_batch")

    def write(self, batch_id: int, changed: DataFrame, previous: DataFrame) -> None:
        """Keep what a batch changed or added; ``previous`` are the rows before it that are still
        needed."""
        if batch_id % SNAPSHOT_EVERY == 0:
            kept = previous.join(changed.select(self.key), self.key, "left_anti") if self.key else previous
            changed = changed.unionByName(kept)
            # The batch before this one can no longer be repeated; readers may still use its state.
            for old in [n for n in self.made if n < batch_id - SNAPSHOT_EVERY]:
                remove_made(self.spark, self.made.pop(old))
        folder = self._folder(batch_id)
        self.made[batch_id] = write_attempt(changed.withColumn("_batch", F.lit(batch_id).cast("bigint")), folder)


@contextmanager
def persisting():
    """Gives a function that persists a frame until the block ends."""
    frames: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        frames.append(df.persist())
        return df

    try:
        yield keep
    finally:
        for df in frames:
            df.unpersist()


def set_aside(readings: DataFrame, output: str, batch_id: int, reach: int) -> None:
    """Write the readings of a batch that no timestamp can place, with the reason."""
    write_attempt(unplaceable_readings(readings, reach=reach), f"{output}/set_aside/batch_id={batch_id}")


def run_keyed(stream: DataFrame, step, output: str, checkpoint: str, *, key: str | None, state: str,
              prepare=None, reach: int | None = None, available_now: bool = True):
    """Run ``step(batch, carried) -> (rows, changed)`` on every micro-batch.

    ``rows`` are appended below ``output`` (see ``read_rows``); ``changed`` is written to the
    state, of schema ``state`` (see ``StateTable``).  It may be a function of the rows as they
    were written.  A third result names the carried rows that are still needed (default: all);
    any further ones are frames that the step persisted, released when the batch is done.
    ``prepare(batch, batch_id, carried)`` may derive the batch's rows first.  With ``reach``,
    readings whose windows of so many seconds have no timestamps go to ``output/set_aside``.
    """
    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        table = StateTable(spark, f"{output}/state", key, state, made)
        carried = table.before(batch_id)
        held = [batch.persist()]
        try:
            if reach is not None:
                set_aside(batch, output, batch_id, reach)
            if prepare:
                batch = prepare(batch, batch_id, carried).persist()
                held.append(batch)
            rows, changed, *needed = step(batch, carried)
            held.extend(needed[1:])
            written = write_attempt(rows, f"{output}/rows/batch_id={batch_id}")
            if callable(changed):
                changed = changed(spark.read.schema(rows.schema).parquet(written))
            table.write(batch_id, changed, needed[0] if needed else carried)
        finally:
            for df in held:
                df.unpersist()

    return run_batches(stream, write, checkpoint, available_now=available_now)


def read_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The rows of all finished batches below ``output``."""
    rows = read_batches(spark, f"{output}/rows")
    return spark.createDataFrame([], schema) if rows is None else rows


def _bucket(batch: DataFrame, order):
    """Buckets along ``order``, whose last long sequence splits a large batch."""
    if order[0] != "kafka_partition":
        return bucket_column(batch, order[0])
    offsets = bucket_column(batch, "kafka_offset")
    return None if offsets is None else F.struct("kafka_partition", offsets.alias("offsets"))


def _running(batch, carried, *, key, order, kind, value):
    """Rows with the running ``state`` of their key, and the keys' new states."""
    start = carried.select(key, "state")
    scan = dict(keys=[key], aggs=[Agg("state", kind, value)])
    rows = prefix_scan(batch, order=[F.col(c) for c in order], bucket=_bucket(batch, order), initial=start, **scan)
    # The batch's own total per key joins the carried one in the same aggregate.
    fold = {"max": F.max, "sum": F.sum}[kind]
    own = batch.groupBy(key).agg(fold(value).alias("state"))
    touched = start.join(own.select(key), key, "left_semi")
    return rows, own.unionByName(touched).groupBy(key).agg(fold("state").alias("state"))


def running_max(batch: DataFrame, carried: DataFrame):
    """Each reading with its sensor's greatest temperature so far (NaN highest, 0.0 above -0.0)."""
    t = F.col("temperature")
    rows, changed = _running(batch, carried, key="id", order=RECORD, kind="max",
                             value=F.struct(t.alias("t"), zero_rank(t).alias("z")))
    return rows.select(*RECORD, "id", "timestamp", F.col("state.t").alias("temperature")), changed


RUNNING_MAX_STATE = "id string, state struct<t:double,z:int>"


def running_max_by(batch: DataFrame, carried: DataFrame):
    """For each reading, its sensor's reading with the greatest temperature so far; of equal
    ones the earliest."""
    t = F.col("temperature")
    best = F.struct(t.alias("t"), zero_rank(t).alias("z"), (-F.col("kafka_partition")).alias("p"),
                    (-F.col("kafka_offset")).alias("o"), F.col("timestamp").alias("ts"))
    rows, changed = _running(batch, carried, key="id", order=RECORD, kind="max", value=best)
    return rows.select(*RECORD, "id", (-F.col("state.o")).alias("max_offset"), F.col("state.ts").alias("timestamp"),
                       F.col("state.t").alias("temperature")), changed


RUNNING_MAX_BY_STATE = "id string, state struct<t:double,z:int,p:int,o:bigint,ts:bigint>"


def running_count(order):
    """A step that adds ``total``, the occurrences of a word so far along ``order``."""
    def step(batch, carried):
        rows, changed = _running(batch, carried, key="word", order=order, kind="sum", value=F.lit(1).cast("bigint"))
        return rows.withColumnRenamed("state", "total"), changed

    return step


RUNNING_COUNT_STATE = "word string, state bigint"


def count_window_avg(size: int = 10, slide: int = 2):
    """A step that gives, at every ``slide``-th reading of a sensor, the mean temperature of its
    last ``size``.  The state is the last ``size - 1`` readings with their numbers."""
    def step(batch, carried):
        start = carried.groupBy("id").agg(F.max("n").alias("n"))
        bucket = _bucket(batch, RECORD)
        numbered = prefix_scan(batch.select(*RECORD, "id", "temperature"), keys=["id"],
                               order=[F.col(c) for c in RECORD], bucket=bucket, initial=start,
                               aggs=[Agg("n", "sum", F.lit(1).cast("bigint"))])
        earlier = carried.join(batch.select("id").distinct(), "id", "left_semi")
        both = numbered.withColumn("_ctx", F.lit(False)).unionByName(
            earlier.withColumn("_ctx", F.lit(True)), allowMissingColumns=True)
        rows = frames(both, aggs={"avg_temperature": F.avg("temperature")}, size=size, slide=slide,
                      split=bucket is not None)
        last = both.groupBy("id").agg(F.max("n").alias("_last"))
        tail = both.join(last, "id").where(F.col("n") > F.col("_last") - max(1, size - 1))
        return rows.select(*RECORD, "id", "n", "avg_temperature"), tail.select("id", "n", "temperature")

    return step


COUNT_WINDOW_STATE = "id string, n bigint, temperature double"


ARRIVAL = ("msg_ts", *RECORD)


def in_arrival_order(batch: DataFrame, greatest: int | None) -> DataFrame:
    """Readings with ``arrival``, their place in the topic's order, and ``watermark``: the greatest
    event time of earlier batches (``greatest``) and of what was produced before them in this one.

    Times that no window can hold do not move the watermark.
    """
    timed = batch.withColumn("_produced", F.unix_micros("msg_ts"))
    scanned = prefix_scan(timed, keys=[], order=[F.col("_produced"), *[F.col(c) for c in RECORD]],
                          inclusive=False, bucket=global_bucket(timed, "_produced", None),
                          aggs=[Agg("watermark", "max", F.when(placeable("timestamp"), F.col("timestamp")))])
    return scanned.drop("_produced").withColumns({
        "arrival": F.struct(*ARRIVAL), "watermark": F.greatest("watermark", F.lit(greatest).cast("bigint"))})


def late_rows(size: int = 15, slide: int = 5, lateness: int = 60):
    """A step that keeps the readings too late for all their windows.

    The watermark before a reading is the greatest event time of all readings of earlier
    batches and of those produced before it in its own batch.
    """
    def step(batch, carried):
        greatest = carried.agg(F.max("state")).first()[0]  # one number for the whole stream
        late = in_arrival_order(batch, greatest).where(too_late(size, slide, lateness))
        changed = batch.where(placeable("timestamp")).agg(
            F.greatest(F.max("timestamp"), F.lit(greatest).cast("bigint")).alias("state"))
        return (late.select(*RECORD, "id", "timestamp", "temperature"),
                changed.select(F.lit("all").alias("scope"), "state"))

    return step


LATE_ROWS_STATE = "scope string, state bigint"
