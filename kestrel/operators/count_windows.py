"""Count windows: per key, at every ``slide``-th reading, a function of the
last ``size`` readings (fewer while the key has fewer).

Readings are numbered ``n = 1, 2, ...`` per key in arrival order with a
prefix scan.  The window over the last ``size`` rows is then a row frame over
``n``.  To keep a hot key parallel, rows are cut into blocks of ``n`` and the
last ``size - 1`` rows of each block are copied into the next block as
context rows, so every frame is complete inside one block; context rows only
feed frames and never fire themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_column, prefix_scan


def number_rows(df: DataFrame, *, key: str = "id", order=("seq",), name: str = "n",
                bucket_width="auto") -> DataFrame:
    """Add ``name`` = 1-based position of the row within its key along ``order``."""
    bucket = bucket_column(df, order[0], bucket_width)
    return prefix_scan(df, keys=[key], order=[F.col(c) for c in order],
                       aggs=[Agg(name, "sum", F.lit(1).cast("bigint"))], bucket=bucket)


def count_window(df: DataFrame, *, aggs, key: str = "id", order=("seq",), size: int = 10,
                 slide: int = 2, block_rows="auto", bucket_width="auto") -> DataFrame:
    """Fire at every ``n`` divisible by ``slide``; ``aggs`` maps output names
    to aggregate expressions (e.g. ``F.avg("temperature")``) evaluated over the
    frame of the last ``size`` rows.  Returns the firing rows with ``n`` and the aggregates
    added."""
    bucket = bucket_column(df, order[0], bucket_width)
    numbered = number_rows(df, key=key, order=order, bucket_width=bucket)
    if block_rows == "auto":
        # Blocks are needed exactly when the input is large enough for the
        # numbering scan to be split.
        block_rows = None if bucket is None else DEFAULT_ROWS_PER_BUCKET
    return frames(numbered.withColumn("_ctx", F.lit(False)), aggs=aggs, key=key, size=size, slide=slide,
                  split=block_rows is not None, block_rows=block_rows or DEFAULT_ROWS_PER_BUCKET)


def frames(numbered: DataFrame, *, aggs, key: str = "id", size: int = 10, slide: int = 2, split: bool = False,
           block_rows: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The firing rows among rows numbered ``n`` per key; rows marked ``_ctx`` only feed the
    frames of others.  ``split`` cuts each key into blocks of ``block_rows``."""
    w_cols = [key]
    if split:
        b = int(block_rows)
        if b < size:
            raise ValueError("block_rows must be at least the window size")
        home = F.floor((F.col("n") - 1) / F.lit(b)).cast("bigint")
        spill = ((F.col("n") - 1) % b) >= (b - (size - 1))
        placements = F.array(
            F.struct(home.alias("blk"), F.col("_ctx").alias("ctx")),
            F.when(spill, F.struct((home + 1).alias("blk"), F.lit(True).alias("ctx"))),
        )
        numbered = (numbered.withColumn("_pl", F.explode(placements))
                    .where(F.col("_pl").isNotNull())
                    .withColumn("_blk", F.col("_pl.blk")).withColumn("_ctx", F.col("_pl.ctx"))
                    .drop("_pl"))
        w_cols.append("_blk")
    frame = Window.partitionBy(*w_cols).orderBy("n").rowsBetween(-(size - 1), Window.currentRow)
    out = numbered.select("*", *[agg.over(frame).alias(name) for name, agg in aggs.items()])
    out = out.where(~F.col("_ctx") & ((F.col("n") % slide) == 0))
    return out.drop("_ctx", "_blk")
