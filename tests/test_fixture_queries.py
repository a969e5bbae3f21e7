"""Operators on the small made-up feed, against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import routing, windows
from kestrel.operators.count_windows import count_window
from kestrel.operators.ingest import tag_lines
from kestrel.operators.rolling import rolling_max, rolling_max_by, rolling_reduce
from kestrel.sinks import jdbc, kv_hash, search
from tests.fixtures import BASE, READINGS, readings, reading_lines

SCHEMA = "seq long, id string, timestamp long, temperature double"


def by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("width", [None, 4])
def test_three_rolling_maxima(spark, width):
    r = readings(spark)
    mx, mb, rr = {}, {}, {}
    for seq, key, t, _ in READINGS:
        own = [x for x in READINGS if x[1] == key and x[0] <= seq]
        best = max(own, key=lambda x: (x[3], -x[0]))
        mx[seq], mb[seq], rr[seq] = (BASE + own[0][2], best[3]), (BASE + best[2], best[3]), (BASE + t, best[3])
    columns = ["timestamp", "temperature"]
    assert by_seq(rolling_max(r, bucket_width=width), columns) == mx
    assert by_seq(rolling_max_by(r, bucket_width=width), columns) == mb
    assert by_seq(rolling_reduce(r, bucket_width=width), columns) == rr


@pytest.mark.parametrize("width", [None, 2])
def test_repeated_sequence_numbers_give_one_result_in_any_order(spark, width):
    rows = [(s, "a", 100 + s * 3 + i, float(t)) for s in range(4) for i, t in enumerate([5 - s, 9 + s, 7])]
    results = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        results.append([sorted(map(tuple, f(df, bucket_width=width).collect()))
                        for f in (rolling_max, rolling_max_by, rolling_reduce)])
    assert results[0] == results[1] == results[2]
    best = {s: max(r[3] for r in rows if r[0] <= s) for s in range(4)}
    assert all(r[3] == best[r[0]] for r in results[0][2]) and {r[2] for r in results[0][0]} == {100}


def test_ingest_parses_fixture(spark):
    assert tag_lines(reading_lines(spark)).where(F.col("status") == "valid").count() == len(READINGS)


def test_routing_and_union(spark):
    routed = routing.route_split(readings(spark))
    high = routing.route_select(routed, ["high"]).drop("routes")
    hot = {x[0] for x in READINGS if x[3] > 40}
    assert {r["seq"] for r in high.collect()} == hot
    low = routing.route_select(routed, ["low"]).drop("routes")
    merged = routing.connect_co_map(high, low)
    assert merged.where(F.col("temperature").isNull()).count() == len(READINGS) - len(hot)
    assert routing.union_all(low, low, routed.drop("routes")).count() == 3 * len(READINGS) - 2 * len(hot)


@pytest.mark.parametrize("slide", [5, 15])
def test_windows(spark, slide):
    expected = Counter((i, start) for _, i, t, _ in READINGS
                       for start in range((BASE + t) // slide * slide, BASE + t - 15, -slide))
    rows = windows.window_counts(readings(spark), size=15, slide=slide).collect()
    assert {(r["id"], int(r["window_start"].timestamp())): r["count"] for r in rows} == expected


@pytest.mark.parametrize("width", [None, 50])
def test_sessions(spark, width):
    expected = []
    for key in {x[1] for x in READINGS}:
        times = sorted(x[2] for x in READINGS if x[1] == key)
        starts = [i for i, t in enumerate(times) if not i or t - times[i - 1] > 60]
        expected += [(key, times[a], z - a) for a, z in zip(starts, [*starts[1:], len(times)])]
    rows = windows.session_counts(readings(spark), gap=60, bucket_width=width).collect()
    assert sorted((r["id"], r["session_start"].timestamp() - BASE, r["count"]) for r in rows) == sorted(expected)


def test_count_windows(spark):
    expected = []
    for key in {x[1] for x in READINGS}:
        own = [x[3] for x in READINGS if x[1] == key]
        for n in range(2, len(own) + 1, 2):
            last = own[max(0, n - 4):n]
            expected.append((key, n, round(sum(last) / len(last), 4), len(last)))
    out = count_window(readings(spark), size=4, slide=2,
                       aggs={"a": F.avg("temperature"), "c": F.count(F.lit(1))}, block_rows=None)
    assert sorted((r["id"], r["n"], round(r["a"], 4), r["c"]) for r in out.collect()) == sorted(expected)


def test_sinks_final_state(spark):
    r = readings(spark)
    latest = {x["field"]: x["value"] for x in kv_hash.latest_text(r).collect()}
    assert latest == {"boiler": "1.0", "attic": "19.0", "cellar": "-8.0"}
    docs = search.documents(r).orderBy("seq").first()
    assert (docs["id"], docs["temp"], docs["ts"]) == ("boiler", "41.5", str(BASE))
    table = spark.createDataFrame([("boiler", 1.0), ("boiler", 2.0), ("gone", None)], "f1 string, f2 double")
    out = Counter(map(tuple, jdbc.upserted_table(table, jdbc.latest_values(r)).collect()))
    assert out == {("boiler", 1.0): 2, ("gone", None): 1, ("attic", 19.0): 1, ("cellar", -8.0): 1}


def test_rejected_search_documents_raise():
    search.raise_rejected(b'{"errors": false, "items": []}')
    with pytest.raises(RuntimeError, match="1 documents"):
        search.raise_rejected(b'{"errors": true, "items": [{"index": {"error": "x"}}, {"index": {"status": 201}}]}')
