"""Running (prefix) aggregates per key that stay parallel on hot keys.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts every
row of a key into one task; one sensor holding a third of the feed would then
be one task holding a third of the data.  For associative aggregates (sum,
count, max, min, and max/min of structs) the running value can be split:

1. rows are cut into buckets of the ordering column (``seq // width``) and
   the running aggregate is computed within each ``(key, bucket)``;
2. each ``(key, bucket)`` is reduced to one total (partial aggregation, so no
   key is ever gathered whole);
3. an exclusive running aggregate over the bucket totals of each key gives
   the carry into each bucket -- this table has one row per key and bucket;
4. the carry is joined back on ``(key, bucket)`` and combined.

With ``width=None`` and little data the plain window is used: the split pays
off only when a key no longer fits one task comfortably.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a (key, bucket) group should hold at most when the width is chosen
# automatically; about the most a single sort task handles without spilling.
DEFAULT_ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, ``kind`` in sum/max/min, input ``expr``."""

    name: str
    kind: str
    expr: Column


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind == "sum":
        return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0)))
    if kind == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def bucket_column(df: DataFrame, column: str, spec="auto", *,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int = 1) -> Column | None:
    """A bucket expression monotone in ``column``, or None for an unsplit scan.

    ``spec`` is an integer width (``column // width``), None, a ready bucket
    Column (for stats taken from a cheaper upstream frame), or ``"auto"``:
    one aggregate pass reads the row count and the 0.1% and 99.9% quantiles
    of the column, and buckets of equal width between those quantiles are
    sized to hold about ``rows_per_bucket`` rows (at least ``min_buckets``
    buckets).  Values outside the quantiles are clamped into the end buckets,
    so a few outliers (such as the sentinel time 0) do not stretch the range.
    """
    if spec is None:
        return None
    if isinstance(spec, Column):
        return spec
    if spec != "auto":
        return F.floor(F.col(column) / F.lit(int(spec))).cast("bigint")
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(column, [0.001, 0.999], 10000).alias("q")).first()
    if row is None or row["n"] == 0 or row["q"] is None:
        return None
    wanted = max(min_buckets, math.ceil(row["n"] / rows_per_bucket))
    if wanted <= 1:
        return None
    lo, hi = int(row["q"][0]), int(row["q"][1])
    width = max(1, math.ceil((hi - lo + 1) / wanted))
    clamped = F.least(F.greatest(F.col(column), F.lit(lo)), F.lit(hi))
    return F.floor((clamped - F.lit(lo)) / F.lit(width)).cast("bigint")


def _continued(df: DataFrame, start: DataFrame, keys, columns) -> DataFrame:
    """``df`` with each running column combined with the value its key starts from;
    ``columns`` maps it to the column of ``start`` and the kind of aggregate."""
    names = {name: f"_start_{name}" for name, _ in columns.values()}
    joined = df.join(start.select(*keys, *[F.col(n).alias(s) for n, s in names.items()]), on=keys, how="left")
    return joined.select(*[
        _combine(columns[c][1], F.col(names[columns[c][0]]), F.col(c)).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def prefix_scan(df: DataFrame, *, keys, order, aggs, bucket: Column | None = None,
                inclusive: bool = True, descending: bool = False, initial: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` along ``order``; keys must not be null.

    ``order`` is a list of columns (use ``.desc()`` for a backward scan and set
    ``descending`` so buckets are visited the same way).  ``bucket`` must be
    monotone in ``order``; None scans each key in one window.  ``inclusive``
    decides whether a row's own value is part of its result.  Inclusive maxima and minima
    take in all rows of equal order, so they do not depend on how ties are sorted.
    ``initial`` (the keys and one column per aggregate, one row per key) is what keys start from.
    """
    keys = list(keys)

    def running(window):
        if inclusive and all(a.kind in ("max", "min") for a in aggs):
            return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    if bucket is None:
        w = running(Window.partitionBy(*keys).orderBy(*order))
        own = df.select("*", *[_AGG[a.kind](a.expr).over(w).alias(a.name) for a in aggs])
        return own if initial is None else _continued(own, initial, keys, {a.name: (a.name, a.kind) for a in aggs})

    b = "_scan_bucket"
    staged = df.withColumn(b, bucket)
    for i, a in enumerate(aggs):
        staged = staged.withColumn(f"_scan_v{i}", a.expr)
    w_in = running(Window.partitionBy(*keys, b).orderBy(*order))
    within = staged.select(
        *df.columns, b,
        *[_AGG[a.kind](F.col(f"_scan_v{i}")).over(w_in).alias(f"_scan_in{i}") for i, a in enumerate(aggs)],
    )
    totals = staged.groupBy(*keys, b).agg(
        *[_AGG[a.kind](F.col(f"_scan_v{i}")).alias(f"_scan_t{i}") for i, a in enumerate(aggs)])
    border = F.col(b).desc() if descending else F.col(b).asc()
    w_b = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"_scan_k{j}") for j, k in enumerate(keys)],
        F.col(b).alias("_scan_cb"),
        *[_AGG[a.kind](F.col(f"_scan_t{i}")).over(w_b).alias(f"_scan_c{i}") for i, a in enumerate(aggs)],
    )
    if initial is not None:
        start = initial.withColumnsRenamed({k: f"_scan_k{j}" for j, k in enumerate(keys)})
        carry = _continued(carry, start, [f"_scan_k{j}" for j in range(len(keys))],
                           {f"_scan_c{i}": (a.name, a.kind) for i, a in enumerate(aggs)})
    # Plain equality keeps the partitioning of the window above, so its rows move once.
    cond = [within[k] == carry[f"_scan_k{j}"] for j, k in enumerate(keys)]
    cond.append(within[b] == carry["_scan_cb"])
    joined = within.join(carry, on=cond, how="left")
    return joined.select(
        *[within[c] for c in df.columns],
        *[_combine(a.kind, F.col(f"_scan_c{i}"), F.col(f"_scan_in{i}")).alias(a.name)
          for i, a in enumerate(aggs)],
    )
