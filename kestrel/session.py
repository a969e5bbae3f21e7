"""Session settings and the shared working folder.

Jobs that must cut lineage or stage tables write under the folder the cluster
names in ``spark.checkpoint.dir``.  The setting is read from the session; it is
never invented here, because a machine-local folder would break on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import wraps

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC for epoch-second conversions and
# adaptive execution for skewed shuffles and small-partition coalescing.  A union must not
# claim the partitioning of its inputs: adaptive execution may change theirs afterwards, and
# a join that relied on it then fails on unequal numbers of partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


# Defaults applied only where the session names nothing else: stream state in
# RocksDB (state larger than memory, incremental changelog checkpoints), and Arrow
# batches that stay small however long the texts in them are.
DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Adaptive execution joins small shuffle partitions but does not split large ones, so a shuffle
# starts from at least so many: a task's share then stays small however large the input is.
LEAST_PARTITIONS = 400
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session, and
    ship this package to the Python workers that run its pandas functions."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if spark.conf.get(INITIAL_PARTITIONS, None) in (None, ""):
        wanted = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python files once per context, as
    ``--py-files`` would, so executors can import the functions they run."""
    sc = spark.sparkContext
    if getattr(sc, "_kestrel_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="kestrel-pyfiles-"), "kestrel.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._kestrel_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: staging tables and stream
    checkpoints must live on storage every executor can reach, so a missing
    setting raises.  Only a ``local[...]`` session, whose executors share the
    driver's disk, gets a scratch folder when none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(e.g. an object-store or HDFS path) before running this job"
            )
        root = tempfile.mkdtemp(prefix="kestrel-local-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "kestrel", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run's output."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a file or folder's names, sizes and modification
    times, read through the Hadoop file system of the path (local, HDFS or an
    object store alike).

    Used to key staged tables to the exact input they were derived from, so a
    changed input is never served from a stale stage.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    h = hashlib.sha1(str(fs.makeQualified(hpath).toString()).encode())
    if fs.exists(hpath):
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path
    (local, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def job(fn):
    """Mark a query or job entry point: applies ``REQUIRED_CONF`` to the
    session before building the plan."""

    @wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        configure(spark)
        return fn(spark, *args, **kwargs)

    return run
