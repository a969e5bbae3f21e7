"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.support import staged


def _to_least(links: DataFrame, moved: DataFrame) -> DataFrame:
    """Point every ``a`` of ``links``, and its neighbours ``b`` in ``moved``, at the
    smallest of ``a`` and all its neighbours in ``links``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    neighbours = moved.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return neighbours.union(least.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two integer columns ``a`` and ``b``.  Returns ``id, root``, one row
    per id that has a link to another and is not itself the smallest of its component.
    Each round links larger neighbours, then smaller ones, to the smallest neighbour
    and is written to the shared folder; components of any diameter need a number of
    rounds that grows with its logarithm.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, both.where("b > a"))
        links = staged(_to_least(larger, larger), "links")
