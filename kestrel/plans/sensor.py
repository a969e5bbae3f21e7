"""Queries over the sensor feed (``reading_lines``).

Readings come from the staged ingest (``kestrel.plans.feed``): seq is the
line's arrival sequence, blank lines are the sentinel reading, invalid lines
are in the quarantine table.  Raw-line queries read ``reading_lines``
directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import utf16_length
from kestrel.operators import layout, lateness, routing, windows
from kestrel.operators import text as T
from kestrel.operators.export import RECORD_LABEL, record_text
from kestrel.plans.feed import sensor_readings
from kestrel.session import fresh_path, input_fingerprint, job, work_path
from kestrel.sinks.attempts import complete_attempt, write_attempt
from kestrel.sources.tables import read_table, table_path

# Readings of reading_lines in DuckDB SQL: the same parse rules, for checks.
READINGS_SQL = r"""
WITH s AS (
  SELECT line_id, value,
         regexp_full_match(value, '[\t\n\x0B\f\r \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}]*') AS blank,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM reading_lines),
p AS (
  SELECT *, CASE WHEN len(f) >= 3 THEN regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t3
  FROM s),
q AS (
  SELECT *,
         CASE WHEN len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(t3 AS DOUBLE) END AS tp
  FROM p)
SELECT line_id AS seq,
       CASE WHEN blank THEN 'null' ELSE f[1] END AS id,
       CAST(CASE WHEN blank THEN 0 ELSE ts END AS BIGINT) AS "timestamp",
       CAST(CASE WHEN blank THEN 0.0 ELSE tp END AS DOUBLE) AS temperature
FROM q WHERE blank OR (ts IS NOT NULL AND tp IS NOT NULL)
"""

INGEST_BLANK_SENTINEL_SQL = READINGS_SQL

# Readings where blank lines are rejected too.
INGEST_STRICT_SQL = rf"""
WITH r AS ({READINGS_SQL})
SELECT r.* FROM r JOIN reading_lines l ON l.line_id = r.seq
WHERE NOT regexp_full_match(l.value, '[\t\n\x0B\f\r \x{{1680}}\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{205F}}\x{{3000}}]*')
"""

PROJECT_ID_TEMPERATURE_SQL = f"WITH r AS ({READINGS_SQL}) SELECT seq, id, temperature FROM r"

PROJECT_ID_LENGTH_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT seq, id,
       CAST(length(id) + length(regexp_replace(id, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER) AS id_length
FROM r
"""

# A reading is high above 40 degrees; NaN is never high.
_HIGH_SQL = "(NOT isnan(temperature) AND temperature > 40)"

ROUTE_SPLIT_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT seq, id, "timestamp", temperature, CASE WHEN {_HIGH_SQL} THEN ['high'] ELSE ['low'] END AS routes FROM r
"""

ROUTE_SELECT_SQL = f"""WITH r AS ({READINGS_SQL}) SELECT seq, id, "timestamp", temperature FROM r WHERE {_HIGH_SQL}"""

CONNECT_CO_MAP_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT seq, id, CASE WHEN {_HIGH_SQL} THEN temperature END AS temperature,
       CASE WHEN {_HIGH_SQL} THEN 'high temp waring!' ELSE 'normal' END AS message FROM r
"""

UNION_ALL_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT seq, id, "timestamp", temperature FROM r UNION ALL
SELECT seq, id, "timestamp", temperature FROM r
"""

FLAT_MAP_FIELDS_SQL = r"""
WITH s AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM reading_lines)
SELECT line_id, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS field FROM s
"""

FILTER_PREFIX_SQL = "SELECT line_id, value FROM reading_lines WHERE starts_with(value, 'source_1')"

# Start (epoch seconds) of every sliding window of a reading.
_SLIDING_SQL = f"""
WITH r AS ({READINGS_SQL}),
w AS (SELECT r.*, ("timestamp" - ((("timestamp" % 5) + 5) % 5)) - 5 * k AS ws
      FROM r, (SELECT unnest([0, 1, 2]) AS k))
"""

WINDOW_SLIDING_COUNT_SQL = _SLIDING_SQL + """
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       count(*) AS count
FROM w GROUP BY id, ws
"""

WINDOW_SLIDING_APPLY_SQL = _SLIDING_SQL + """
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       count(*) AS count, list_sort(list(seq)) AS seqs
FROM w GROUP BY id, ws
"""

WINDOW_TUMBLING_COUNT_SQL = f"""
WITH r AS ({READINGS_SQL}),
w AS (SELECT id, "timestamp" - ((("timestamp" % 15) + 15) % 15) AS ws FROM r)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       count(*) AS count
FROM w GROUP BY id, ws
"""

WINDOW_SESSION_COUNT_SQL = f"""
WITH r AS ({READINGS_SQL}),
g AS (SELECT id, "timestamp",
             CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) <= 60
                  THEN 0 ELSE 1 END AS new_session,
             seq
      FROM r),
s AS (SELECT id, "timestamp", sum(new_session) OVER (PARTITION BY id ORDER BY "timestamp", seq
                                                    ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp((max("timestamp") + 60) * 1000000) AS session_end, count(*) AS count
FROM s GROUP BY id, sid
"""

# Watermark before each reading: greatest earlier event time (delay 0).
_WATERMARK_SQL = f"""
WITH r AS ({READINGS_SQL}),
m AS (SELECT r.*, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM r)
"""

WINDOW_LATE_ROWS_SQL = _WATERMARK_SQL + """
SELECT seq, id, "timestamp", temperature FROM m
WHERE wm IS NOT NULL AND wm >= "timestamp" - ((("timestamp" % 5) + 5) % 5) + 15 + 60
"""

WINDOW_LATENESS_PAIRS_SQL = _WATERMARK_SQL + """,
w AS (SELECT m.*, ("timestamp" - ((("timestamp" % 5) + 5) % 5)) - 5 * k AS ws
      FROM m, (SELECT unnest([0, 1, 2]) AS k))
SELECT seq, id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       wm AS watermark,
       CASE WHEN wm IS NULL OR wm < ws + 15 THEN 'on_time'
            WHEN wm < ws + 15 + 60 THEN 'late' ELSE 'expired' END AS status
FROM w
"""


# Sliding-window firings with allowed lateness (size 15, slide 5, lateness 60,
# delay 0): one firing per window with on-time pairs at the first reading
# whose running maximum time reaches the window end, and one per late pair.
WINDOW_ALLOWED_LATENESS_SQL = _WATERMARK_SQL + """,
mi AS (SELECT seq, max("timestamp") OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_max FROM r),
p AS (
  SELECT x.seq, x.id, ws,
         CASE WHEN wm IS NULL OR wm < ws + 15 THEN 'on_time'
              WHEN wm < ws + 15 + 60 THEN 'late' ELSE 'expired' END AS status
  FROM (SELECT m.*, ("timestamp" - ((("timestamp" % 5) + 5) % 5)) - 5 * k AS ws
        FROM m, (SELECT unnest([0, 1, 2]) AS k)) x),
w AS (SELECT id, ws, count(*) AS on_cnt FROM p WHERE status = 'on_time' GROUP BY id, ws),
f AS (SELECT w.id, w.ws, w.on_cnt, (SELECT min(mi.seq) FROM mi WHERE mi.run_max >= w.ws + 15) AS fire_seq FROM w),
l AS (
  SELECT p.id, p.ws, p.seq AS fire_seq,
         coalesce(w.on_cnt, 0) + row_number() OVER (PARTITION BY p.id, p.ws ORDER BY p.seq) AS cnt
  FROM p LEFT JOIN w ON w.id = p.id AND w.ws = p.ws WHERE p.status = 'late')
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end,
       fire_seq, on_cnt AS count FROM f
UNION ALL
SELECT id, make_timestamp(ws * 1000000), make_timestamp((ws + 15) * 1000000), fire_seq, cnt FROM l
"""


# Every reading once in partition 0.
PARTITION_SINGLE_SQL = f"""WITH r AS ({READINGS_SQL}) SELECT r.*, 0 AS "partition" FROM r"""

# Every reading once in each of four partitions.
BROADCAST_REPLICATE_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT r.*, CAST(p.range AS INTEGER) AS "partition" FROM r, range(4) p
"""


def _lines(spark: SparkSession, data_dir: str, cols=("line_id", "value")) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines", list(cols))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(spark, data_dir)


@job
def flat_map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated field of every raw sensor line."""
    return T.line_fields(_lines(spark, data_dir))


@job
def filter_prefix(spark: SparkSession, data_dir: str, prefix: str = "source_1") -> DataFrame:
    """Raw sensor lines starting with ``prefix`` (exact, case-sensitive)."""
    return T.with_prefix(_lines(spark, data_dir), prefix)


@job
def export_reading_text(spark: SparkSession, data_dir: str, label: str = RECORD_LABEL) -> DataFrame:
    """Every reading rendered as its one-line record text."""
    r = readings(spark, data_dir)
    return r.select("seq", record_text(F.col("id"), F.col("timestamp"), F.col("temperature"), label).alias("text"))


@job
def project_id_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading reduced to its id and temperature."""
    return readings(spark, data_dir).select("seq", "id", "temperature")


@job
def project_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading mapped to its id and the id's UTF-16 length."""
    return readings(spark, data_dir).select("seq", "id", utf16_length(F.col("id")).alias("id_length"))


@job
def route_split(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    """Every reading tagged ``[high]`` above the threshold, else ``[low]``."""
    return routing.route_split(readings(spark, data_dir), threshold=threshold)


@job
def route_select(spark: SparkSession, data_dir: str, labels=("high",)) -> DataFrame:
    """Readings whose route is among ``labels``."""
    routed = routing.route_split(readings(spark, data_dir))
    return routing.route_select(routed, labels).drop("routes")


@job
def connect_co_map(spark: SparkSession, data_dir: str, high_message: str = routing.HIGH_MESSAGE,
                   low_message: str = routing.LOW_MESSAGE) -> DataFrame:
    """High readings as warnings with temperature, low ones as normal notices."""
    return routing.notices(readings(spark, data_dir), high_message=high_message, low_message=low_message)


@job
def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, low and all readings concatenated: every reading twice."""
    # Each reading comes from its own side of the split and from the unsplit stream, in one read.
    sources = F.explode(F.array(F.lit("side"), F.lit("all"))).alias("_source")
    return readings(spark, data_dir).select("*", sources).drop("_source")


@job
def window_sliding_count(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5) -> DataFrame:
    """Readings per sensor in 15 s event-time windows sliding by 5 s."""
    return windows.window_counts(readings(spark, data_dir), size=size, slide=slide)


@job
def window_tumbling_count(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Readings per sensor in consecutive 15 s event-time windows."""
    return windows.window_counts(readings(spark, data_dir), size=size, slide=size)


@job
def window_sliding_apply(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5) -> DataFrame:
    """Each sensor's sliding window with its size and member sequence numbers."""
    return windows.window_members(readings(spark, data_dir), size=size, slide=slide)


@job
def window_session_count(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Sessions of each sensor separated by more than ``gap`` seconds of
    event-time silence, with their reading counts."""
    return windows.session_counts(readings(spark, data_dir), gap=gap)


@job
def window_late_rows(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5,
                     allowed_lateness: int = 60, delay: int = 0) -> DataFrame:
    """Readings that arrive too late for every sliding window they belong to."""
    return lateness.late_rows(watermarked(spark, data_dir, delay), size=size, slide=slide, lateness=allowed_lateness)


def watermarked(spark: SparkSession, data_dir: str, delay: int = 0, *, force: bool = False) -> DataFrame:
    """The feed's readings with the watermark before each.  It needs a scan over the whole feed,
    so it is written once per input (again with ``force``) and all queries on late readings
    start from that table."""
    fp = input_fingerprint(spark, table_path(data_dir, "reading_lines"))
    base = work_path(spark, "stage", f"watermarked-{fp}-{delay}")
    path = None if force else complete_attempt(spark, base)
    if path is None:
        path = write_attempt(lateness.with_watermark(readings(spark, data_dir), delay=delay), base)
    return spark.read.parquet(path)


@job
def window_lateness_pairs(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5,
                          allowed_lateness: int = 60, delay: int = 0) -> DataFrame:
    """Every reading-window pair tagged on time, late or expired, written as a staging table."""
    pairs = lateness.lateness_pairs(watermarked(spark, data_dir, delay), size=size, slide=slide, lateness=allowed_lateness)
    pairs = pairs.select("seq", "id", windows.to_utc("window_start_s").alias("window_start"),
                         windows.to_utc("window_end_s").alias("window_end"), "watermark", "status")
    return spark.read.parquet(write_attempt(pairs, fresh_path(spark, "lateness_pairs")))


@job
def window_allowed_lateness(spark: SparkSession, data_dir: str, size: int = 15, slide: int = 5,
                            allowed_lateness: int = 60, delay: int = 0) -> DataFrame:
    """Sliding-window counts fired when the watermark passes each window and
    again for every late reading within the allowed lateness."""
    return lateness.allowed_lateness_firings(watermarked(spark, data_dir, delay), size=size, slide=slide,
                                             lateness=allowed_lateness, delay=delay)


@job
def partition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings hash-partitioned by sensor id, with the partition of each."""
    return layout.by_key(readings(spark, data_dir), n)


@job
def partition_random(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Readings spread uniformly and reproducibly over ``n`` partitions."""
    return layout.random_spread(readings(spark, data_dir), n, seed)


@job
def partition_rebalance(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings redistributed round robin over ``n`` partitions."""
    return layout.round_robin(readings(spark, data_dir), n)


@job
def partition_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings gathered into one partition."""
    return layout.single(readings(spark, data_dir))


@job
def partition_custom(spark: SparkSession, data_dir: str, n: int = 8, fn=None) -> DataFrame:
    """Readings placed by ``fn(id) mod n``; the default function is Spark's
    32-bit Murmur3 hash of the id."""
    return layout.custom(readings(spark, data_dir), n, fn or F.hash)


@job
def broadcast_replicate(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every reading copied once into each of ``n`` partitions."""
    return layout.replicate(readings(spark, data_dir), n)


@job
def sink_console(spark: SparkSession, data_dir: str, label: str = "data") -> DataFrame:
    """Readings as labelled record text, as the console sink prints them."""
    r = readings(spark, data_dir)
    return r.select(F.lit(label).alias("label"), "seq",
                    record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("text"))
