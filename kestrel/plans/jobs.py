"""Whole jobs over the sensor feed and the message-topic export.

Each function takes ``(spark, data_dir)`` and returns the rows the job prints
or delivers; ``kestrel.cli`` runs them with an input folder and an output
target and also writes their quarantine tables.  Jobs with several labelled
outputs read their input once and return one frame with a ``label`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import split_fields, utf16_length
from kestrel.operators import lateness, layout, routing, udf
from kestrel.operators.count_windows import count_window
from kestrel.operators.export import record_text
from kestrel.operators.rolling import rolling_max, rolling_max_by, rolling_reduce
from kestrel.plans.feed import sensor_readings
from kestrel.plans.sensor import READINGS_SQL, WINDOW_ALLOWED_LATENESS_SQL, WINDOW_LATE_ROWS_SQL, watermarked
from kestrel.session import job
from kestrel.sinks import jdbc, kv_hash, search
from kestrel.sources import collections, random_walk
from kestrel.sources.tables import read_table
from kestrel.sources.topic import distinct_records, read_export, topic_text
from kestrel.streaming import topic as streamed

SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"

_READING_COLS = ["seq", "id", "timestamp", "temperature"]

# A temperature's sort key: NaN above every number, -0.0 below 0.0.
_ORDER_SQL = "{'t': temperature, 'z': CASE WHEN temperature = 0 AND CAST(temperature AS VARCHAR) LIKE '-%' THEN 0 ELSE 1 END}"

# Running maximum per sensor with the current timestamp.
ROLLING_REDUCE_JOB_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT seq, id, "timestamp",
       (max({_ORDER_SQL}) OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING)).t AS temperature
FROM r
"""

UDF_REDUCE_SQL = ROLLING_REDUCE_JOB_SQL

# Running maximum two ways: field only and whole maximal reading.
ROLLING_AGGREGATION_JOB_SQL = f"""
WITH r AS ({READINGS_SQL}),
m AS (
  SELECT seq, id,
         first("timestamp") OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS ts0,
         max({_ORDER_SQL}) OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS mx,
         max({{'t': temperature,
               'z': CASE WHEN temperature = 0 AND CAST(temperature AS VARCHAR) LIKE '-%' THEN 0 ELSE 1 END,
               'ns': -seq, 'ts': "timestamp"}}) OVER (PARTITION BY id ORDER BY seq RANGE UNBOUNDED PRECEDING) AS best
  FROM r)
SELECT 'max' AS label, seq, id, ts0 AS "timestamp", mx.t AS temperature FROM m
UNION ALL
SELECT 'maxBy' AS label, seq, id, best.ts AS "timestamp", best.t AS temperature FROM m
"""

# Average and size of the last ten readings at every second reading.
COUNT_WINDOW_JOB_SQL = f"""
WITH r AS ({READINGS_SQL}),
n AS (
  SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
  FROM r)
SELECT id, CAST(n AS BIGINT) AS n, a AS avg_temperature, CAST(least(n, 10) AS INTEGER) AS row_count
FROM n WHERE n % 2 = 0
"""

# The SQL table after upserting each id's last storable temperature.
JDBC_UPSERT_JOB_SQL = f"""
WITH r AS ({READINGS_SQL}),
g AS (SELECT * FROM r WHERE NOT isnan(temperature) AND NOT isinf(temperature)),
l AS (SELECT id AS f1, arg_max(temperature, seq) AS f2 FROM g GROUP BY id)
SELECT t.f1, CASE WHEN l.f1 IS NOT NULL THEN l.f2 ELSE t.f2 END AS f2
FROM sensor_temps t LEFT JOIN l ON t.f1 = l.f1
UNION ALL
SELECT f1, f2 FROM l WHERE f1 NOT IN (SELECT f1 FROM sensor_temps)
"""

# Labelled split, merge and union of the readings.
MULTIPLE_STREAMS_JOB_SQL = f"""
WITH r AS ({READINGS_SQL}),
h AS (SELECT * FROM r WHERE NOT isnan(temperature) AND temperature > 40),
lo AS (SELECT * FROM r WHERE NOT (NOT isnan(temperature) AND temperature > 40))
SELECT 'high' AS label, seq, id, "timestamp", temperature, NULL::VARCHAR AS message FROM h
UNION ALL SELECT 'low', seq, id, "timestamp", temperature, NULL FROM lo
UNION ALL SELECT 'all', seq, id, "timestamp", temperature, NULL FROM r
UNION ALL SELECT 'connect', seq, id, NULL, temperature, 'high temp waring!' FROM h
UNION ALL SELECT 'connect', seq, id, NULL, NULL, 'normal' FROM lo
UNION ALL SELECT 'union', seq, id, "timestamp", temperature, NULL FROM h
UNION ALL SELECT 'union', seq, id, "timestamp", temperature, NULL FROM lo
UNION ALL SELECT 'union', seq, id, "timestamp", temperature, NULL FROM r
"""

# The feed's valid (non-blank) readings with their 0-based list position.
SOURCE_COLLECTION_SQL = rf"""
WITH r AS ({READINGS_SQL}),
v AS (SELECT r.* FROM r JOIN reading_lines l ON l.line_id = r.seq
      WHERE NOT regexp_full_match(l.value, '[\t\n\x0B\f\r \x{{1680}}\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{205F}}\x{{3000}}]*'))
SELECT CAST(row_number() OVER (ORDER BY seq) - 1 AS INTEGER) AS pos, id, "timestamp", temperature FROM v
"""

# Both positioned lists of the feed, labelled.
COLLECTION_SOURCE_JOB_SQL = f"""
WITH c AS ({SOURCE_COLLECTION_SQL}),
e AS (SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS pos, line_no FROM reading_lines)
SELECT 'data' AS label, pos, id, "timestamp", temperature, NULL::INTEGER AS element FROM c
UNION ALL
SELECT 'integer', pos, NULL, NULL, NULL, line_no FROM e
"""

# The four labelled outputs of the raw lines.
BASIC_TRANSFORM_JOB_SQL = r"""
WITH s AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM reading_lines),
fm AS (SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS text FROM s)
SELECT 'input' AS label, line_id, 0 AS pos, value AS text, NULL::INTEGER AS length FROM reading_lines
UNION ALL
SELECT 'lengthMap', line_id, 0, NULL,
       CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER)
FROM reading_lines
UNION ALL
SELECT 'flatMap', line_id, pos, text, NULL FROM fm
UNION ALL
SELECT 'filter', line_id, 0, value, NULL FROM reading_lines WHERE starts_with(value, 'source_1')
"""

# Window firings and too-late readings of the time-window job, labelled.
TIME_WINDOW_JOB_SQL = f"""
WITH a AS ({WINDOW_ALLOWED_LATENESS_SQL}), b AS ({WINDOW_LATE_ROWS_SQL})
SELECT 'window' AS label, id, window_start, window_end, count, fire_seq AS seq,
       NULL::BIGINT AS "timestamp", NULL::DOUBLE AS temperature FROM a
UNION ALL
SELECT 'late', id, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::BIGINT, seq, "timestamp", temperature FROM b
"""

# The readings, unchanged by the discarded redistributions.
PARTITIONER_DEMO_JOB_SQL = READINGS_SQL

# The line numbers of all feed lines with their 0-based list position.
SOURCE_ELEMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS pos, line_no AS value FROM reading_lines
"""


def _readings(spark, data_dir):
    return sensor_readings(spark, data_dir)


@job
def basic_transform_job(spark: SparkSession, data_dir: str, prefix: str = "source_1") -> DataFrame:
    """Four labelled outputs of the raw lines: input, lengthMap, flatMap, filter."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "value"])
    value = F.col("value")

    def out(label, pos, text, length):
        return F.struct(F.lit(label).alias("label"), pos.cast("int").alias("pos"), text.cast("string").alias("text"),
                        length.cast("int").alias("length"))

    none, first = F.lit(None), F.lit(0)
    kept = F.array(out("filter", first, value, none))
    # One array of all outputs per line, so that the lines are read once.
    outputs = F.concat(
        F.array(out("input", first, value, none), out("lengthMap", first, none, utf16_length(value))),
        F.transform(split_fields(value), lambda field, pos: out("flatMap", pos, field, none)),
        F.when(value.startswith(prefix), kept).otherwise(F.slice(kept, 1, 0)))
    return lines.select("line_id", F.explode(outputs).alias("o")).select(
        "o.label", "line_id", "o.pos", "o.text", "o.length")


@job
def rolling_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the running maximum two ways: field only (``max``)
    and whole maximal reading (``maxBy``)."""
    r = _readings(spark, data_dir)
    mx = rolling_max(r).select(F.lit("max").alias("label"), *_READING_COLS)
    mb = rolling_max_by(r).select(F.lit("maxBy").alias("label"), *_READING_COLS)
    return mx.unionByName(mb)


@job
def rolling_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the highest temperature so far with the current timestamp."""
    return rolling_reduce(_readings(spark, data_dir))


@job
def multiple_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """high, low, all, connect and union outputs of the split readings."""
    high = routing.is_high(F.col("temperature"))

    def out(label, timestamp=F.col("timestamp"), temperature=F.col("temperature"), message=F.lit(None)):
        return F.struct(label.alias("label"), timestamp.cast("long").alias("timestamp"),
                        temperature.cast("double").alias("temperature"), message.cast("string").alias("message"))

    merged = out(F.lit("connect"), F.lit(None), F.when(high, F.col("temperature")),
                 F.when(high, F.lit(routing.HIGH_MESSAGE)).otherwise(F.lit(routing.LOW_MESSAGE)))
    # One array of all outputs per reading, so that the readings are read once.  The union has each
    # reading twice: from its own side of the split and from the unsplit stream.
    outputs = F.array(out(F.when(high, F.lit(routing.HIGH)).otherwise(F.lit(routing.LOW))), out(F.lit("all")), merged,
                      out(F.lit("union")), out(F.lit("union")))
    return _readings(spark, data_dir).select("seq", "id", F.explode(outputs).alias("o")).select(
        "o.label", "seq", "id", "o.timestamp", "o.temperature", "o.message")


@job
def rich_function_job(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Each reading's id with the index of the task that mapped it; every task
    runs its setup before its first row and its teardown after its last."""
    r = _readings(spark, data_dir).select("seq", "id").repartition(parallelism)

    def mapper(pdf, idx):
        return pdf.assign(task_index=idx).astype({"task_index": "int32"})

    return udf.map_with_hooks(r, mapper, "seq long, id string, task_index int")


@job
def repartition_demo_job(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """The readings as read, spread at random, grouped by id and gathered into
    one partition, each copy with the partition that held every row."""
    r = _readings(spark, data_dir)
    data = r.coalesce(n).withColumn("partition", F.spark_partition_id())  # joins whole partitions
    outs = [("data", data), ("shuffle", layout.random_spread(r, n, seed)),
            ("keyBy", layout.by_key(r, n)), ("global", layout.single(r))]
    return routing.union_all(*[d.select(F.lit(lbl).alias("label"), *_READING_COLS, "partition")
                               for lbl, d in outs])


@job
def partitioner_demo_job(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The readings unchanged; the redistributed versions are built and
    discarded: a demonstration that redistribution leaves the rows alone."""
    r = _readings(spark, data_dir)
    for _ in (layout.replicate(r, n), layout.random_spread(r, n), layout.round_robin(r, n), layout.single(r),
              layout.custom(r, n, F.hash)):
        pass
    return r


@job
def collection_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two labelled lists from the feed: its valid readings (``data``) and the
    line numbers of all its lines (``integer``), each with its position."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "line_no"])
    valid = sensor_readings(spark, data_dir, blank_sentinel=False).withColumnRenamed("seq", "line_id")
    data = collections.index_rows(valid, "line_id")
    ints = collections.index_rows(lines, "line_id")
    a = data.select(F.lit("data").alias("label"), "pos", "id", "timestamp", "temperature",
                    F.lit(None).cast("int").alias("element"))
    b = ints.select(F.lit("integer").alias("label"), "pos", F.lit(None).cast("string").alias("id"),
                    F.lit(None).cast("bigint").alias("timestamp"), F.lit(None).cast("double").alias("temperature"),
                    F.col("line_no").alias("element"))
    return a.unionByName(b)


@job
def source_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's valid readings as a positioned list (blank lines excluded)."""
    valid = sensor_readings(spark, data_dir, blank_sentinel=False).withColumnRenamed("seq", "line_id")
    return collections.index_rows(valid, "line_id").select("pos", "id", "timestamp", "temperature")


@job
def source_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line numbers of every feed line as a positioned list of integers."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "line_no"])
    return collections.index_rows(lines, "line_id").select("pos", F.col("line_no").alias("value"))


@job
def time_window_job(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5,
                    allowed_lateness: int = 60, delay: int = 0) -> DataFrame:
    """Sliding-window firings with allowed lateness (``window``) and the side
    output of readings too late for all their windows (``late``)."""
    r = watermarked(spark, data_dir, delay)
    fires = lateness.allowed_lateness_firings(r, size=size, slide=slide, lateness=allowed_lateness, delay=delay)
    late = lateness.late_rows(r, size=size, slide=slide, lateness=allowed_lateness)
    nts = F.lit(None).cast("timestamp")
    a = fires.select(F.lit("window").alias("label"), "id", "window_start", "window_end", "count",
                     F.col("fire_seq").alias("seq"), F.lit(None).cast("bigint").alias("timestamp"),
                     F.lit(None).cast("double").alias("temperature"))
    b = late.select(F.lit("late").alias("label"), "id", nts.alias("window_start"), nts.alias("window_end"),
                    F.lit(None).cast("bigint").alias("count"), "seq", "timestamp", "temperature")
    return a.unionByName(b)


@job
def count_window_job(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """Per sensor, at every second reading, the average and count of its last ten."""
    out = count_window(_readings(spark, data_dir), size=size, slide=slide,
                       aggs={"avg_temperature": F.avg("temperature"), "row_count": F.count(F.lit(1))})
    return out.select("id", "n", "avg_temperature", F.col("row_count").cast("int").alias("row_count"))


@job
def redis_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value hash after storing each sensor's last temperature text."""
    stored = read_table(spark, data_dir, "sensor_hash", ["field", "value"])
    updates = kv_hash.latest_text(_readings(spark, data_dir))
    return kv_hash.merge_hash(stored, updates)


@job
def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text document per reading: seq, id, temp, ts."""
    return search.documents(_readings(spark, data_dir)).select("seq", "id", "temp", "ts")


@job
def jdbc_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL table after upserting each sensor's last storable temperature."""
    table = read_table(spark, data_dir, "sensor_temps", ["f1", "f2"])
    return jdbc.upserted_table(table, jdbc.latest_values(_readings(spark, data_dir)))


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Distinct records of one topic of the export, decoded as text."""
    return topic_text(distinct_records(read_export(spark, f"{data_dir}/reading_messages.parquet")), topic)


def topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings of the sensor topic: partition, offset, msg_ts, id,
    timestamp, temperature (deletion markers and invalid values skipped)."""
    return streamed.readings(topic_records(spark, data_dir, SENSOR_TOPIC))


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor topic's values that do not parse: partition, offset, msg_ts and text."""
    return streamed.quarantine(topic_records(spark, data_dir, SENSOR_TOPIC))


@job
def source_kafka(spark: SparkSession, data_dir: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Records of one topic, each once, key and value decoded as text."""
    return topic_records(spark, data_dir, topic)


@job
def kafka_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every distinct record of the sensor topic."""
    return topic_records(spark, data_dir, SENSOR_TOPIC).select("kafka_partition", "kafka_offset", "value")


@job
def kafka_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record text of every parsed sensor-topic reading, as produced to the
    output topic."""
    r = topic_readings(spark, data_dir)
    return r.select("kafka_partition", "kafka_offset",
                    record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


@job
def topic_readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table of the sensor topic (batch replay of the stream)."""
    return topic_readings(spark, data_dir)


WALK_TICKS, WALK_START_MS = 100, 1_772_409_600_000


def walking_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``id`` for each field of the key-value hash."""
    return read_table(spark, data_dir, "sensor_hash", ["field"]).select(F.col("field").alias("id"))


@job
def random_walk_source_job(spark: SparkSession, data_dir: str, ticks: int = WALK_TICKS, seed: int = 7,
                           start_ms: int = WALK_START_MS) -> DataFrame:
    """Seeded Gaussian random walks for the sensors of the key-value hash."""
    return random_walk.random_walks(walking_sensors(spark, data_dir), ticks=ticks, seed=seed, start_ms=start_ms)


@job
def udf_reduce(spark: SparkSession, data_dir: str, g=udf.keep_max_reduce) -> DataFrame:
    """Each sensor's readings folded in arrival order with a two-reading
    function; by default the rolling-reduce fold."""
    return udf.fold_by_key(_readings(spark, data_dir), g)
