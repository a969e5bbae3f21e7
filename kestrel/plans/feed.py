"""The sensor feed: raw landing-file lines parsed once into a staged table.

``reading_lines`` is parsed in one pass into a table under the shared
checkpoint folder, partitioned by parse status: the typed readings (valid
lines, and blank lines as the sentinel reading) and the quarantine of
rejected lines.  Downstream queries read the
staged readings, so the string parsing runs once per input rather than once
per query.  Stages are keyed by a fingerprint of the input file, so a changed
input is parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ingest import BLANK, INVALID, VALID, tag_lines
from kestrel.session import input_fingerprint, job, work_path
from kestrel.sinks.attempts import complete_attempt, write_attempt
from kestrel.sources.tables import read_table, table_path


def _stage_dir(spark: SparkSession, data_dir: str) -> str:
    fp = input_fingerprint(spark, table_path(data_dir, "reading_lines"))
    return work_path(spark, "stage", f"reading_feed-{fp}")


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of ``reading_lines`` with their parse status and fields."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "file_name", "line_no", "value"])
    return tag_lines(lines)


def stage_feed(spark: SparkSession, data_dir: str, *, force: bool = False) -> str:
    """Parse the feed once into a staged table partitioned by parse status,
    unless an up-to-date stage exists; return the table's folder.

    ``status=valid`` and ``status=blank`` hold the readings, ``status=invalid``
    is the quarantine: the raw line with its file and line number.  Raw text
    is kept only for rejected and blank lines.  One write, one parse: the
    status is computed once and the folders split the rows, so no filter has
    to re-evaluate the parser.
    """
    base = f"{_stage_dir(spark, data_dir)}/lines"
    done = complete_attempt(spark, base)
    if done and not force:
        return done
    tagged = parse_feed(spark, data_dir)
    keep_raw = F.col("status") != VALID
    staged = tagged.select(
        "line_id",
        F.when(keep_raw, F.col("file_name")).alias("file_name"),
        F.when(keep_raw, F.col("line_no")).alias("line_no"),
        F.when(keep_raw, F.col("value")).alias("value"),
        "id", "timestamp", "temperature", "status")
    # A new attempt folder per write: an earlier stage is never replaced.
    return write_attempt(staged, base, partition_by=["status"])


def sensor_readings(spark: SparkSession, data_dir: str, *, blank_sentinel: bool = True) -> DataFrame:
    """Readings ``seq, id, timestamp, temperature`` of the sensor feed.

    With ``blank_sentinel`` blank lines are the sentinel reading; without it
    they are rejected like any invalid line.
    """
    df = spark.read.parquet(stage_feed(spark, data_dir))
    keep = [VALID, BLANK] if blank_sentinel else [VALID]
    return df.where(F.col("status").isin(keep)).select(
        F.col("line_id").alias("seq"), "id", "timestamp", "temperature")


def sensor_quarantine(spark: SparkSession, data_dir: str, *, blank_sentinel: bool = True) -> DataFrame:
    """Rejected lines ``line_id, file_name, line_no, value, reason``."""
    df = spark.read.parquet(stage_feed(spark, data_dir))
    bad = [INVALID] if blank_sentinel else [INVALID, BLANK]
    return df.where(F.col("status").isin(bad)).select(
        "line_id", "file_name", "line_no", "value", F.col("status").alias("reason"))


@job
def ingest_blank_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the sensor feed, blank lines as the sentinel reading;
    unparseable lines go to the staged quarantine table."""
    return sensor_readings(spark, data_dir, blank_sentinel=True)


@job
def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the sensor feed where blank lines are rejected too;
    the quarantine then holds blank and invalid lines, so readings plus
    quarantined lines equal the input."""
    return sensor_readings(spark, data_dir, blank_sentinel=False)


def quarantine_count(spark: SparkSession, data_dir: str, *, blank_sentinel: bool = True) -> int:
    """Number of quarantined lines, for job reports."""
    return sensor_quarantine(spark, data_dir, blank_sentinel=blank_sentinel).count()
