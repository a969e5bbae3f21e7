import math
import random

from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import hard_negatives
from kestrel.llm.queries import mined_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def mined(rows, step):
    """Every row compared with every anchor."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [(i, -s) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near[:5], 1)]
    return sorted(out)


def rows_with_ties():
    # Made-up vectors: few directions, many copies, and rows that cannot take part.
    rng = random.Random(4)
    kinds = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(12)]
    rows = [(i, [x + rng.choice([0, 0, 0.1]) for x in rng.choice(kinds)], rng.randrange(3), "x") for i in range(400)]
    odd = [None, [], [None, 1.0, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [0.0] * 4, [3.0]]
    rows += [(400 + i, v, 1, None) for i, v in enumerate(odd)]
    return rows + [(500, kinds[0], None, "x"), (None, kinds[0], 1, "x")]


def test_finds_what_comparing_all_rows_finds(spark):
    rows = rows_with_ties()
    df, want = spark.createDataFrame(rows, SCHEMA).repartition(5), mined(spark.createDataFrame(rows, SCHEMA).collect(), 10)
    assert sorted(map(tuple, hard_negatives(df, lambda i: i % 10 == 0).collect())) == want
    assert sorted(map(tuple, hard_negatives(df, lambda i: i % 10 == 0, pass_bytes=500).collect())) == want
    assert len(want) > 100


def test_long_vectors_are_scored_exactly(spark):
    # Products beyond 53 bits, one apart.
    rows = [(0, [900000.0, 900000.0], 1, ""), (1, [900000.0, 900000.0], 1, ""), (2, [900000.0, 899999.9], 2, ""),
            (3, [900000.0, 899999.8], 2, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, lambda i: i == 0).collect())) == [
        r for r in mined(df.collect(), 10) if r[0] == 0]


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame(rows_with_ties(), SCHEMA)
    assert hard_negatives(df, lambda i: i < 0).count() == 0
    assert hard_negatives(df.limit(0), lambda i: i == 0).count() == 0
    assert hard_negatives(df.where("vec_id = 0"), lambda i: i == 0).count() == 0


def test_mines_the_vectors_of_a_folder(spark, odd):
    label = F.expr("CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", label)
    assert sorted(map(tuple, mined_negatives(spark, odd).collect())) == mined(rows.collect(), 100)
