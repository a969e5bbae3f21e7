"""Reports on the sensor feed, the message topics and the delivery targets.

Each function takes ``(spark, data_dir)`` and returns one table for people who run the feed:
what collectors and topic partitions delivered, how late readings are, which targets are out
of date, and condensed views of the readings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numbers import parse_long
from kestrel.functions.text import split_fields
from kestrel.operators import text as T
from kestrel.operators.count_windows import count_window
from kestrel.operators.ingest import BLANK, INVALID, VALID, tag_lines
from kestrel.operators.lateness import global_bucket
from kestrel.operators.routing import is_high
from kestrel.operators.scan import Agg, bucket_column, prefix_scan
from kestrel.plans.feed import parse_feed, sensor_readings
from kestrel.plans.sensor import INGEST_STRICT_SQL, READINGS_SQL
from kestrel.session import fresh_path, job
from kestrel.sinks import jdbc, kv_hash
from kestrel.sinks.attempts import write_attempt
from kestrel.sources.tables import read_table
from kestrel.sources.topic import decode_utf8, distinct_records
from kestrel.streaming.topic import SENSOR_TOPIC, TEXT_TOPIC

LONGEST = 9223372036854775807

# Parts that lines are dealt into before they are sorted.  Up to 200, Spark writes a shuffle straight
# to files; with more, it would hold all lines of a file split in memory.
SORTED_PARTS = 200


def _count(condition) -> F.Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


# --- condensed readings ---------------------------------------------------------------------------

SENSOR_HOURLY_SUMMARY_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT id, CAST(floor("timestamp"::HUGEINT / 3600) AS BIGINT) AS hour, count(*) AS count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature,
       arg_max(temperature, {{'t': "timestamp", 's': seq}}) AS last_temperature
FROM r GROUP BY ALL
"""


@job
def sensor_hourly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature figures of every sensor and hour of event time, for charts and reports.

    ``hour`` counts whole hours since 1970.  NaN ranks above every number.
    """
    t, ts = F.col("temperature"), F.col("timestamp")
    hour = F.expr("timestamp div 3600") - F.when(ts % 3600 < 0, 1).otherwise(0)
    scale = 2.0 ** 64
    out = sensor_readings(spark, data_dir).groupBy("id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("count"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(t).alias("_avg"), (F.avg(t / scale) * scale).alias("_scaled"),
        F.max_by(t, F.struct("timestamp", "seq")).alias("last_temperature"))
    # The sum of huge but finite values may overflow where their mean does not.
    finite = (F.col("min_temperature") > float("-inf")) & (F.col("max_temperature") < float("inf"))
    overflow = finite & (F.isnan("_avg") | (F.abs("_avg") == float("inf")))
    return out.select("id", "hour", "count", "min_temperature", "max_temperature",
                      F.when(overflow, F.col("_scaled")).otherwise(F.col("_avg")).alias("avg_temperature"),
                      "last_temperature")


HIGH_TEMP_EPISODES_SQL = f"""
WITH r AS ({READINGS_SQL}),
f AS (SELECT *, NOT isnan(temperature) AND temperature > 40 AS high FROM r),
n AS (SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY id ORDER BY "timestamp", seq) AS lows FROM f)
SELECT id, arg_min(seq, {{'t': "timestamp", 's': seq}}) AS start_seq, min("timestamp") AS start_timestamp,
       max("timestamp") AS end_timestamp, count(*) AS count, max(temperature) AS peak
FROM n WHERE high GROUP BY id, lows
"""


@job
def high_temp_episodes_job(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    """Each sensor's unbroken runs of high readings in event-time order: one alarm a run."""
    return high_episodes(sensor_readings(spark, data_dir), threshold=threshold)


def high_episodes(readings: DataFrame, *, threshold: float = 40.0, bucket_width="auto") -> DataFrame:
    """``id, start_seq, start_timestamp, end_timestamp, count, peak`` of every episode.

    The number of low readings so far names an episode.  Time zero, which all blank lines
    share, is split by arrival as well, so that they do not meet in one task.
    """
    high = is_high(F.col("temperature"), threshold)
    bucket = bucket_column(readings, "timestamp", bucket_width)
    if bucket is not None:
        arrival = bucket_column(readings, "seq", bucket_width)
        bucket = F.struct(bucket.alias("time"), F.signum("timestamp").alias("side"),
                          F.when(F.col("timestamp") == 0, arrival).otherwise(0).alias("arrival"))
    lows = prefix_scan(readings, keys=["id"], order=[F.col("timestamp"), F.col("seq")], bucket=bucket,
                       aggs=[Agg("_lows", "sum", F.when(high, 0).otherwise(1).cast("bigint"))])
    first = F.min(F.struct("timestamp", "seq"))
    return lows.where(high).groupBy("id", "_lows").agg(
        first.alias("_first"), F.max("timestamp").alias("end_timestamp"), F.count(F.lit(1)).alias("count"),
        F.max("temperature").alias("peak")).select(
        "id", F.col("_first.seq").alias("start_seq"), F.col("_first.timestamp").alias("start_timestamp"),
        "end_timestamp", "count", "peak")


# A reading with its sensor's expected temperature, the median of the ten readings before it.
TEMPERATURE_SPIKES_SQL = f"""
WITH r AS ({INGEST_STRICT_SQL}),
w AS (SELECT *, list_sort(list(temperature) OVER (PARTITION BY id ORDER BY "timestamp", seq
                                                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS recent FROM r),
e AS (SELECT seq, id, "timestamp", temperature, recent[(len(recent) + 1) // 2] AS expected FROM w WHERE len(recent) > 0)
SELECT * FROM e WHERE isnan(temperature - expected) OR abs(temperature - expected) > 10
"""


@job
def temperature_spikes_job(spark: SparkSession, data_dir: str, last: int = 10, degrees: float = 10.0) -> DataFrame:
    """Readings that jump away from what their sensor has just reported."""
    return temperature_spikes(sensor_readings(spark, data_dir, blank_sentinel=False), last=last, degrees=degrees)


def temperature_spikes(readings: DataFrame, *, last: int = 10, degrees: float = 10.0, **blocks) -> DataFrame:
    """``seq, id, timestamp, temperature, expected`` of the readings more than ``degrees`` from the
    median of their sensor's ``last`` readings before them in event-time order.

    Of an even number the lower middle one is the median, and NaN ranks last.  Infinite readings
    and NaN always are spikes, a sensor's first reading never is.  ``blocks`` go to ``count_window``.
    """
    framed = count_window(readings, aggs={"_recent": F.collect_list("temperature")}, order=("timestamp", "seq"),
                          size=last + 1, slide=1, **blocks)
    before = F.sort_array(F.slice("_recent", 1, F.size("_recent") - 1))
    expected = F.try_element_at(before, F.floor(F.size("_recent") / 2).cast("int"))
    near = F.abs(F.col("temperature") - F.col("expected")) <= degrees
    return framed.where(F.size("_recent") > 1).withColumn("expected", expected).where(~near).select(
        "seq", "id", "timestamp", "temperature", "expected")


# --- quality of the deliveries ------------------------------------------------------------------

LANDING_FILE_QUALITY_SQL = f"""
WITH r AS ({READINGS_SQL}),
l AS (
  SELECT *, regexp_full_match(value, '[\\t\\n\\x0B\\f\\r \\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{205F}}\\x{{3000}}]*') AS blank,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f,
         line_id IN (SELECT seq FROM r) AS good,
         min(line_id) OVER (PARTITION BY value) AS first_id
  FROM reading_lines),
k AS (SELECT *, regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AS timed FROM l)
SELECT file_name, count(*) AS lines, count(*) FILTER (blank) AS blank,
       count(*) FILTER (NOT blank AND len(f) < 3) AS short,
       count(*) FILTER (NOT blank AND len(f) >= 3 AND NOT timed) AS bad_timestamp,
       count(*) FILTER (NOT blank AND len(f) >= 3 AND timed AND NOT good) AS bad_temperature,
       count(*) FILTER (NOT blank AND good) AS readings,
       count(*) FILTER (NOT blank AND good AND line_id > first_id) AS resent,
       max(line_no) - count(DISTINCT line_no) AS missing
FROM k GROUP BY file_name
"""


@job
def landing_file_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landing file holds: valid, blank, re-sent, missing and faulty lines by fault."""
    lines = parse_feed(spark, data_dir)
    status, invalid = F.col("status"), F.col("status") == INVALID
    fields = F.when(invalid, split_fields("value"))
    short = F.coalesce(F.size(fields), F.lit(0)) < 3
    untimed = parse_long(F.try_element_at(fields, F.lit(2))).isNull()
    # 64 line numbers share one row of bits, so a task that scans millions of lines holds few rows.
    blocks = lines.groupBy("file_name", F.shiftright("line_no", 6).alias("_block")).agg(
        F.count(F.lit(1)).alias("lines"), _count(status == BLANK).alias("blank"),
        _count(invalid & short).alias("short"), _count(invalid & ~short & untimed).alias("bad_timestamp"),
        _count(invalid & ~short & ~untimed).alias("bad_temperature"), _count(status == VALID).alias("readings"),
        F.max("line_no").alias("_last"), F.bit_or(F.expr("shiftleft(1L, line_no & 63)")).alias("_seen"))
    counts = ("lines", "blank", "short", "bad_timestamp", "bad_temperature", "readings")
    files = blocks.groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in counts],
        (F.max("_last") - F.coalesce(F.sum(F.bit_count("_seen")), F.lit(0))).cast("bigint").alias("missing"))
    # Of equal readings only the first is new: counting these per file needs no join of the lines.
    # Finding them sorts the lines, so lines are dealt out first: a file split may hold millions.
    dealt = lines.select("line_id", "file_name", "value", (status == VALID).alias("_valid")).repartition(
        SORTED_PARTS, "line_id")
    # Faulty lines come along: a filter on the status would parse every line once more.
    firsts = dealt.groupBy("value").agg(
        F.min_by("file_name", "line_id").alias("file_name"), F.max("_valid").alias("_valid")).groupBy(
        "file_name").agg(_count(F.col("_valid")).alias("_new"))
    return files.join(firsts, "file_name", "left").select(
        "file_name", "lines", "blank", "short", "bad_timestamp", "bad_temperature", "readings",
        (F.col("readings") - F.coalesce("_new", F.lit(0))).alias("resent"), "missing")


@job
def topic_control_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each partition of the sensor topic delivered, to check the output of its streams."""
    rows = read_table(spark, data_dir, "reading_messages", ["topic", "kafka_partition", "kafka_offset", "value"])
    rows = rows.where(F.col("topic") == SENSOR_TOPIC).select(
        "kafka_partition", "kafka_offset", decode_utf8(F.col("value")).alias("value"))
    parsed = tag_lines(rows).withColumn("status", F.when(F.col("value").isNotNull(), F.col("status")))
    records = parsed.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("status").alias("status"))
    status = F.col("status")
    return records.groupBy("kafka_partition").agg(
        F.sum("_copies").alias("deliveries"), F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        _count(status.isNull()).alias("deletions"), _count(status == BLANK).alias("blank"),
        _count(status == VALID).alias("readings"), _count(status == INVALID).alias("invalid"))


LATENESS_PROFILE_SQL = f"""
WITH r AS ({INGEST_STRICT_SQL}),
w AS (SELECT "timestamp"::HUGEINT AS t,
             max("timestamp"::HUGEINT) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM r),
h AS (SELECT CAST(least(greatest(coalesce(m - t, 0), 0), {LONGEST}) AS BIGINT) AS lateness, count(*) AS readings
      FROM w GROUP BY ALL)
SELECT lateness, readings, CAST(sum(readings) OVER () - sum(readings) OVER (ORDER BY lateness) AS BIGINT) AS later,
       later / sum(readings) OVER () AS later_share
FROM h
"""


@job
def lateness_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far readings arrive behind the newest event time before them, and how many are later
    still: what a watermark with that delay would leave behind."""
    return lateness_profile(sensor_readings(spark, data_dir, blank_sentinel=False).select("seq", "timestamp"))


def lateness_profile(readings: DataFrame, *, bucket_width="auto") -> DataFrame:
    """``lateness, readings, later, later_share`` for every lateness that occurs.  The counts per
    lateness are staged, as the sums over them read these several times."""
    spark, t, newest = readings.sparkSession, F.col("timestamp"), F.col("_newest")
    seen = prefix_scan(readings, keys=[], order=[F.col("seq")], inclusive=False,
                       bucket=global_bucket(readings, "seq", bucket_width), aggs=[Agg("_newest", "max", t)])
    late = F.when(newest > t, F.coalesce(F.try_subtract(newest, t), F.lit(LONGEST))).otherwise(F.lit(0))
    counts = seen.groupBy(late.cast("bigint").alias("lateness")).agg(F.count(F.lit(1)).alias("readings"))
    counts = spark.read.parquet(write_attempt(counts, fresh_path(spark, "lateness_profile")))
    total = counts.agg(F.sum("readings")).first()[0]
    later = prefix_scan(counts, keys=[], order=[F.col("lateness").desc()], descending=True, inclusive=False,
                        bucket=global_bucket(counts, "lateness", None), aggs=[Agg("_later", "sum", F.col("readings"))])
    later = later.select("lateness", "readings", F.coalesce("_later", F.lit(0)).cast("bigint").alias("later"))
    return later.withColumn("later_share", F.col("later") / F.lit(total))


# --- targets -----------------------------------------------------------------------------------------

@job
def delivery_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the SQL table and the key-value hash that match the feed, or are stale, missing or
    unknown to it."""
    return reconciled(sensor_readings(spark, data_dir), read_table(spark, data_dir, "sensor_temps", ["f1", "f2"]),
                      read_table(spark, data_dir, "sensor_hash", ["field", "value"]))


def reconciled(readings: DataFrame, table: DataFrame, hashed: DataFrame) -> DataFrame:
    """``target, id, seq, stored, wrong, status`` for every id stored or expected in a target."""
    latest = F.max_by("temperature", "seq").alias("_want")
    in_table = jdbc.split_storable(readings)[0].groupBy("id").agg(latest, F.max("seq").alias("seq"))
    in_hash = readings.groupBy("id").agg(latest, F.max("seq").alias("seq")) \
        .withColumn("_want", kv_hash.double_text(F.col("_want")))

    def compare(target, stored, expected):
        # Copies of a value are counted before the join, so a much repeated id is one row of it.
        stored = stored.toDF("id", "_have").groupBy("id", "_have").agg(F.count(F.lit(1)).alias("_rows"))
        right = F.coalesce(F.col("_have") == F.col("_want"), F.lit(False))
        both = stored.join(expected, "id", "full_outer").groupBy("id").agg(
            F.max("seq").alias("seq"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("stored"),
            F.coalesce(F.sum(F.when(~right, F.col("_rows"))), F.lit(0)).alias("wrong"))
        status = (F.when(F.col("stored") == 0, "missing").when(F.col("seq").isNull(), "orphan")
                  .when(F.col("wrong") == 0, "match").otherwise("stale"))
        return both.select(F.lit(target).alias("target"), "id", "seq", "stored", "wrong", status.alias("status"))

    return compare("table", table, in_table).unionByName(compare("hash", hashed, in_hash))


# --- words -------------------------------------------------------------------------------------------

@job
def trending_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every hour of the text topic, the ``k`` words whose use rose most against the hour before."""
    rec = distinct_records(read_table(spark, data_dir, "reading_messages").where(F.col("topic") == TEXT_TOPIC))
    lines = rec.select(F.date_trunc("hour", "msg_ts").cast("timestamp").alias("hour_start"),
                       decode_utf8(F.col("value")).alias("value"))
    return trending_words(T.tokens(lines, keys=("hour_start",), with_pos=False), k)


def trending_words(words: DataFrame, k: int = 10) -> DataFrame:
    """``hour_start, rank, word, count, rise`` from ``hour_start, word`` rows."""
    counts = words.where(F.col("word") != "").groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("n"))
    # A count speaks for its own hour and against the next.
    n, hour = F.col("n"), F.col("hour_start")
    change = F.inline(F.array(
        F.struct(hour.alias("hour_start"), n.alias("count"), n.alias("rise")),
        F.struct((hour + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), F.lit(0).cast("bigint").alias("count"),
                 (-n).alias("rise"))))
    rises = counts.select("word", change).groupBy("hour_start", "word").agg(
        F.sum("count").alias("count"), F.sum("rise").alias("rise")).where(F.col("rise") > 0)
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), F.desc("count"), "word")
    ranked = rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "word", "count", "rise")
