"""Property tests: bucketed prefix scans equal a plain Python fold for any
bucket width, partition count and input order."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators.count_windows import count_window
from kestrel.operators.rolling import rolling_max_by, rolling_reduce
from pyspark.sql import functions as F

TEMPS = st.one_of(st.sampled_from([40.0, -0.0, 0.0, float("nan"), float("inf"), -float("inf"), 12.5]),
                  st.floats(min_value=-50, max_value=150, allow_nan=False).map(lambda x: round(x, 1)))
ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", " c"]), TEMPS), min_size=1, max_size=60)


def rank(t):
    if math.isnan(t):
        return (1, 0.0, 1)
    return (0, t, 0 if (t == 0.0 and math.copysign(1.0, t) < 0) else 1)


def fold(rows):
    best, out = {}, {}
    for seq, (key, t) in enumerate(rows):
        cur = best.get(key)
        if cur is None or rank(t) > rank(cur[1]):
            best[key] = (seq, t)
        out[seq] = best[key]
    return out


def norm(t):
    return ("nan",) if math.isnan(t) else (t, math.copysign(1.0, t))


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=9), parts=st.integers(min_value=1, max_value=5),
       seed=st.integers(min_value=0, max_value=1000))
def test_running_maxima_match_fold(spark, rows, width, parts, seed):
    data = [(seq, key, 1000 + seq, t) for seq, (key, t) in enumerate(rows)]
    random.Random(seed).shuffle(data)
    df = spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double").repartition(parts)
    want = fold(rows)
    got = {r["seq"]: norm(r["temperature"]) for r in rolling_reduce(df, bucket_width=width).collect()}
    assert got == {s: norm(v[1]) for s, v in want.items()}
    by = {r["seq"]: r["max_seq"] for r in rolling_max_by(df, bucket_width=width).collect()}
    assert by == {s: v[0] for s, v in want.items()}


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, width=st.integers(min_value=1, max_value=9), block=st.integers(min_value=4, max_value=12))
def test_count_window_blocks_match_fold(spark, rows, width, block):
    data = [(seq, key, 0, t) for seq, (key, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")
    out = count_window(df, size=4, slide=2, bucket_width=width, block_rows=block,
                       aggs={"c": F.count(F.lit(1)), "s": F.max("seq")}).collect()
    got = sorted((r["id"], r["n"], r["c"], r["s"]) for r in out)
    want, seen = [], {}
    for seq, (key, _) in enumerate(rows):
        seen.setdefault(key, []).append(seq)
        n = len(seen[key])
        if n % 2 == 0:
            want.append((key, n, min(n, 4), seq))
    assert got == sorted(want)


TIMES = st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(min_value=0, max_value=400)),
                 min_size=1, max_size=50)


@settings(max_examples=10, deadline=None)
@given(rows=TIMES, width=st.integers(min_value=1, max_value=120), gap=st.sampled_from([1, 30, 60]))
def test_sessions_match_fold(spark, rows, width, gap):
    from kestrel.operators.windows import session_counts

    data = [(seq, key, 1_700_000_000 + t, 1.0) for seq, (key, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, timestamp long, temperature double")
    got = sorted((r["id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["count"])
                 for r in session_counts(df, gap=gap, bucket_width=width).collect())
    want = []
    for key in {k for k, _ in rows}:
        ts = sorted(1_700_000_000 + t for k, t in rows if k == key)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                want.append((key, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last + gap, n))
    assert got == sorted(want)


@settings(max_examples=8, deadline=None)
@given(seqs=st.sets(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=80),
       width=st.integers(min_value=1, max_value=500))
def test_positions_match_sorted_order(spark, seqs, width):
    from kestrel.sources.collections import index_rows

    df = spark.createDataFrame([(s,) for s in seqs], "line_id long").repartition(3)
    got = {r["line_id"]: r["pos"] for r in index_rows(df, "line_id", bucket_width=width).collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs))}
