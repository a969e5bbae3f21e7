"""Write-once output folders: each write goes to a new ``attempt=<id>``
folder and readers pick a complete attempt, so no write ever deletes or
replaces files in use -- a retried batch adds an attempt instead of overwriting one.

Layout: ``<base>/attempt=<id>/`` with Spark's ``_SUCCESS`` marker once the
write committed.  Attempts of the same deterministic batch hold the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_attempt(df: DataFrame, base: str, *, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` into a new attempt folder below ``base``; return its path."""
    path = f"{base.rstrip('/')}/attempt={uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def remove_made(spark: SparkSession, attempt: str) -> None:
    """Remove an attempt folder that ``write_attempt`` returned in this run."""
    p, fs = _fs(spark, attempt)
    fs.delete(p, True)


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The newest committed attempt below ``base``, or None."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("attempt="):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(marker):
            t = fs.getFileStatus(marker).getModificationTime()
            if best is None or t > best[0]:
                best = (t, st.getPath().toString())
    return best[1] if best else None


def numbered_children(spark: SparkSession, base: str, prefix: str) -> dict[int, str]:
    """``{n: path}`` for the folders ``<base>/<prefix><n>``."""
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix):
            try:
                out[int(name[len(prefix):])] = st.getPath().toString()
            except ValueError:
                continue
    return out


def read_batches(spark: SparkSession, base: str, prefix: str = "batch_id=", schema=None,
                 divided: bool = False) -> DataFrame | None:
    """Union of one committed attempt per ``<base>/<prefix><n>`` folder.  Those ``divided`` into
    folders by a column have the names of their own folders as columns too."""
    paths = [complete_attempt(spark, p) for _, p in sorted(numbered_children(spark, base, prefix).items())]
    paths = [p for p in paths if p]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return (reader.option("basePath", base) if divided else reader).parquet(*paths)
