"""User-function queries: each runs one hook with a default user function
whose result a built-in query also computes, so the hook path and the
column path check each other."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import udf
from kestrel.operators.windows import apply_to_windows, to_utc
from kestrel.plans.feed import sensor_readings
from kestrel.session import fresh_path, job
from kestrel.sinks.custom import RowSink, deliver
from kestrel.sources.tables import read_table
from kestrel.plans.sensor import FILTER_PREFIX_SQL, READINGS_SQL, WINDOW_SLIDING_APPLY_SQL
from kestrel.plans.words import TOKENIZE_WORDS_SQL

# UTF-16 length of every raw sensor line (what the default map computes).
UDF_MAP_SQL = r"""
SELECT line_id,
       CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM reading_lines
"""

# Lines starting with source_1 (what the default predicate keeps).
UDF_FILTER_SQL = FILTER_PREFIX_SQL

# Space-separated tokens of non-blank text lines (what the default flat map yields).
UDTF_FLAT_MAP_SQL = TOKENIZE_WORDS_SQL

# Each sliding window's size and members (what the default window function reports).
UDF_WINDOW_APPLY_SQL = WINDOW_SLIDING_APPLY_SQL

# What the example per-task sink receives: seq and id of every reading.
SINK_CUSTOM_SQL = f"WITH r AS ({READINGS_SQL}) SELECT seq, id FROM r"

# Blank lines for the batch tokenizer: the same white space as the column rule.
_BLANK = "^[\t\n\x0b\x0c\r \u1680\u2000-\u2006\u2008-\u200a\u205f\u3000]*$"


def utf16_lengths(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Default map: every line's length in UTF-16 code units, two for characters beyond U+FFFF."""
    value = lines["value"]
    length = pc.add(pc.utf8_length(value), pc.count_substring_regex(value, r"[\x{10000}-\x{10FFFF}]"))
    return pa.RecordBatch.from_arrays([lines["line_id"], length], ["line_id", "length"])


def from_sensor_1(lines: pa.RecordBatch) -> pa.Array:
    """Default predicate: the raw line starts with ``source_1``."""
    return pc.starts_with(lines["value"], "source_1")


def space_tokens(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Default flat map: the space-separated tokens of the non-blank lines, without empty
    ones at a line's end."""
    lines = lines.filter(pc.invert(pc.match_substring_regex(lines["value"], _BLANK)))
    tokens = pc.split_pattern(pc.utf8_rtrim(lines["value"], " "), " ")
    line, first = pc.list_parent_indices(tokens), tokens.offsets.to_numpy()
    place = np.arange(len(line)) - (first[:-1] - first[0])[line.to_numpy()]
    return pa.RecordBatch.from_arrays(
        [lines["line_id"].take(line), pa.array(place), tokens.flatten()], ["line_id", "pos", "word"])


# Default accumulator: count and mean temperature (NaN propagates like a sum).
MEAN_TEMPERATURE = udf.Accumulator(
    create=lambda: (0, 0.0),
    add=lambda acc, r: (acc[0] + 1, acc[1] + r["temperature"]),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: {"count": acc[0], "avg_temperature": acc[1] / acc[0] if acc[0] else None},
)


@job
def udf_map(spark: SparkSession, data_dir: str, fn=utf16_lengths) -> DataFrame:
    """A user function applied to the batches of raw sensor lines (default: UTF-16 length)."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "value"])
    return udf.map_batches(lines, fn, "line_id long, length int")


@job
def udf_filter(spark: SparkSession, data_dir: str, predicate=from_sensor_1) -> DataFrame:
    """Raw sensor lines kept by a user predicate (default: prefix ``source_1``)."""
    lines = read_table(spark, data_dir, "reading_lines", ["line_id", "value"])
    return udf.filter_batches(lines, predicate)


@job
def udtf_flat_map(spark: SparkSession, data_dir: str, fn=space_tokens) -> DataFrame:
    """Zero or more rows per text line from a user function on batches (default: tokens)."""
    lines = read_table(spark, data_dir, "word_lines", ["line_id", "value"])
    return udf.map_batches(lines, fn, "line_id long, pos int, word string")


@job
def udaf_accumulator(spark: SparkSession, data_dir: str, acc=MEAN_TEMPERATURE) -> DataFrame:
    """Readings aggregated per sensor with a user accumulator (default: count
    and mean temperature)."""
    r = sensor_readings(spark, data_dir).select("id", "temperature")
    return udf.aggregate_rows(r, ["id"], acc, "id string, count long, avg_temperature double")


def window_members(key, start, end, rows):
    """Default window function: the window's size and its readings' seqs."""
    return [{"id": key, "window_start_s": start, "window_end_s": end, "count": len(rows),
             "seqs": sorted(r["seq"] for r in rows)}]


@job
def udf_window_apply(spark: SparkSession, data_dir: str, fn=window_members) -> DataFrame:
    """A user window function over each sensor's sliding windows (default:
    size and members of the window)."""
    out = apply_to_windows(sensor_readings(spark, data_dir), fn,
                           "id string, window_start_s long, window_end_s long, count long, seqs array<long>")
    return out.select("id", to_utc("window_start_s").alias("window_start"),
                      to_utc("window_end_s").alias("window_end"), "count", "seqs")


class FolderSink(RowSink):
    """Example external system: one file per task and epoch in a folder, which may be a path
    or the URI of any file system that Arrow opens (such as HDFS or an object store)."""

    def __init__(self, folder: str):
        self.folder = re.sub("^file:/(?!/)", "file:///", folder)
        self.out = None

    def open(self, partition_id, epoch_id):
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(self.folder)
        files.create_dir(root, recursive=True)
        self.out = files.open_output_stream(f"{root}/part-{epoch_id}-{partition_id}.txt")
        return True

    def process(self, row):
        self.out.write(f"{row['seq']}\t{row['id']}\n".encode())

    def close(self, error):
        if self.out is not None:
            self.out.close()


@job
def sink_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered through a per-task connection; returns what the
    target received (seq, id)."""
    folder = fresh_path(spark, "sink_custom")
    r = sensor_readings(spark, data_dir).select("seq", "id")
    deliver(r, FolderSink(folder))
    got = spark.read.option("lineSep", "\n").text(folder)
    parts = F.split(F.col("value"), "\t")
    return got.select(parts.getItem(0).cast("bigint").alias("seq"), parts.getItem(1).alias("id"))
