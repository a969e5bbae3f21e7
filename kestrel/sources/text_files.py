"""Landing folders of text files, read as one row per line.

Batch reads keep each line's file (relative to the folder) and its 1-based
line number, even when a large file is split across tasks: every split
numbers its own lines, and the line counts of the earlier splits of the same
file are added as a carry (a prefix scan over the split table, which has one
row per split).  Only LF ends a line; one trailing CR is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.scan import Agg, prefix_scan


def _relative(spark: SparkSession, path_col, folder: str):
    """The path of a file below ``folder``, which may be a plain path or a URI."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # Spark percent-encodes file paths; a plus sign in them is a plus sign.
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.instr(decoded, root) + len(root), 1 << 20)


def read_text_lines(spark: SparkSession, folder: str, *, strip_cr: bool = True) -> DataFrame:
    """``file_name, line_no, value`` for every line of every file below ``folder``."""
    return numbered_lines(_raw_lines(spark.read, folder), folder, strip_cr=strip_cr)


def _raw_lines(reader, folder: str) -> DataFrame:
    return reader.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"))


def numbered_lines(raw: DataFrame, folder: str, *, strip_cr: bool = True) -> DataFrame:
    """``file_name, line_no, value`` of raw lines that come with their file and split."""
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    numbered = prefix_scan(raw, keys=["_path"], order=[F.col("_split"), F.col("_row")],
                           bucket=F.col("_split"), aggs=[Agg("line_no", "sum", F.lit(1).cast("int"))])
    value = F.regexp_replace("value", "\r\\z", "") if strip_cr else F.col("value")
    return numbered.select(_relative(raw.sparkSession, F.col("_path"), folder).alias("file_name"),
                           F.col("line_no").cast("int").alias("line_no"), value.alias("value"))


def stream_text_lines(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw lines of files arriving in ``folder``.

    A file arrives whole in one micro-batch, though in several splits; ``numbered_lines``
    numbers the lines of a micro-batch as it does those of a folder.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _raw_lines(reader, folder)
