"""Lists turned into rows, and the same at scale: a DataFrame indexed by a
0-based position along an order.

The position is a global running count, computed as a bucketed prefix scan
(per-bucket counts, a running sum over the small bucket table, then a join),
so no step gathers the whole list into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.scan import Agg, bucket_column, prefix_scan


def from_list(spark: SparkSession, rows, schema) -> DataFrame:
    """Rows of a driver-side list, with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def from_elements(spark: SparkSession, values, data_type=T.IntegerType()) -> DataFrame:
    """``pos, value`` for each element of a list, duplicates kept."""
    schema = T.StructType([T.StructField("pos", T.IntegerType(), False),
                           T.StructField("value", data_type, True)])
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema)


def index_rows(df: DataFrame, order: str, *, name: str = "pos", bucket_width="auto",
               stats_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position along the unique column ``order``.

    Bucket sizes come from ``stats_from`` when given (a cheaper frame with
    the same ``order`` column, e.g. the unparsed input), else from ``df``.
    """
    par = df.sparkSession.sparkContext.defaultParallelism
    src = stats_from if stats_from is not None else df
    bucket = bucket_column(src, order, bucket_width, min_buckets=max(64, 4 * par)) \
        if bucket_width == "auto" else bucket_column(src, order, bucket_width)
    out = prefix_scan(df, keys=[], order=[F.col(order)], inclusive=False, bucket=bucket,
                      aggs=[Agg("_before", "sum", F.lit(1).cast("bigint"))])
    return out.withColumn(name, F.coalesce(F.col("_before"), F.lit(0)).cast("int")).drop("_before")
