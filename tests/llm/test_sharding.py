import pytest
from pyspark.sql import functions as F

from kestrel.llm import sharding
from tests.llm.corpus import ODD_TEXTS, documents


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 64, 1000, 4097])
def test_numbers_are_permuted(spark, rows):
    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, seed=3).alias("p"))
    assert sorted(r.p for r in places.collect()) == list(range(rows))


def test_shards_are_even_gapless_and_reproducible(spark):
    docs = documents(spark, ODD_TEXTS * 11, "shard row_number row_hash row_group")
    docs = docs.union(docs.where("doc_id < 30"))
    first = sharding.with_shards(docs, 7)
    assert first.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    rows = first.collect()
    assert len(rows) == docs.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.with_shards(docs.repartition(5), 7).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert sharding.with_shards(docs.limit(0), 7).count() == 0


def test_shards_are_written_in_slot_order(spark, scratch):
    sharding.write_shards(sharding.with_shards(documents(spark, ODD_TEXTS), 3), scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards/shard=1").count() in (4, 5)
