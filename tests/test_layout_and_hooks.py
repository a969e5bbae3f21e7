import os

from pyspark.sql import functions as F

from kestrel.operators import layout, udf
from kestrel.functions.text import utf16_length
from kestrel.plans import hooks, jobs, sensor, words
from tests.conftest import data_root, rows_of
from tests.fixtures import READINGS, readings


def test_layout_invariants(spark):
    r = readings(spark)
    base = rows_of(r)
    for out, n in [(layout.by_key(r, 3), 3), (layout.random_spread(r, 4, 1), 4), (layout.round_robin(r, 5), 5),
                   (layout.single(r), 1), (layout.custom(r, 3, lambda c: F.length(c) * 1000003), 3)]:
        assert rows_of(out.drop("partition")) == base
        parts = out.select("partition", F.spark_partition_id().alias("p"), "id").collect()
        assert all(0 <= x["partition"] < n for x in parts)
    keyed = layout.by_key(r, 3).collect()
    assert all(len({x["partition"] for x in keyed if x["id"] == k}) == 1 for k in {x["id"] for x in keyed})
    rep = layout.replicate(r, 3)
    assert rep.count() == 3 * len(READINGS) and rep.where(F.col("partition") != F.spark_partition_id()).count() == 0


def test_repartitioned_copies_hold_every_reading_once(spark):
    d = os.path.join(data_root(), "odd")
    rows = jobs.repartition_demo_job(spark, d, n=3).persist()
    want = rows_of(sensor.readings(spark, d))
    for label in ("data", "shuffle", "keyBy", "global"):
        copy = rows.where(F.col("label") == label)
        assert rows_of(copy.select("seq", "id", "timestamp", "temperature")) == want
        assert {r[0] for r in copy.select("partition").distinct().collect()} <= ({0} if label == "global" else {0, 1, 2})
    keys = rows.where("label = 'keyBy'").groupBy("id").agg(F.countDistinct("partition").alias("n"))
    assert keys.where("n > 1").count() == 0


def test_partials_of_many_keys_are_passed_on(spark):
    rows = spark.range(5000).selectExpr("cast(id % 700 as string) id", "cast(id as double) temperature").coalesce(1)
    partials = udf.partial_accumulators(rows, ["id"], hooks.MEAN_TEMPERATURE, task_keys=100).persist()
    merged = udf.merge_accumulators(partials, ["id"], hooks.MEAN_TEMPERATURE)
    got = udf.accumulated_results(merged, ["id"], hooks.MEAN_TEMPERATURE, "id string, rows long, avg_temperature double")
    assert partials.count() >= 700 and rows_of(got) == rows_of(rows.groupBy("id").agg(F.count("*"), F.avg("temperature")))


def test_custom_python_partitioner_wraps(spark):
    r = readings(spark)
    out = layout.custom(r, 4, lambda s: -1 if s.endswith("r") else 4).collect()
    assert all(0 <= x["partition"] < 4 for x in out)


def test_hooks_agree_with_columns(spark):
    d = os.path.join(data_root(), "odd")
    assert rows_of(hooks.udf_filter(spark, d)) == rows_of(sensor.filter_prefix(spark, d))
    assert rows_of(hooks.udf_window_apply(spark, d)) == rows_of(sensor.window_sliding_apply(spark, d))
    lengths = sensor.read_table(spark, d, "reading_lines").select("line_id", utf16_length("value"))
    assert rows_of(hooks.udf_map(spark, d)) == rows_of(lengths)
    assert rows_of(hooks.udtf_flat_map(spark, d)) == rows_of(words.tokenize_words(spark, d))
    acc = hooks.udaf_accumulator(spark, d).select("id", "count", F.isnan("avg_temperature"))
    r = sensor.readings(spark, d).groupBy("id").agg(F.count("*"), F.isnan(F.avg("temperature")))
    assert rows_of(acc) == rows_of(r)


def test_row_functions_keep_nulls_and_numbers_apart(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (None, 2.5, "a b"), (2**60 + 1, None, "")],
                               "n long, x double, s string")
    same = udf.map_rows(df, lambda r: r, df.schema)
    assert rows_of(same) == rows_of(df)
    assert udf.filter_rows(df, lambda r: r["n"] == 2**60 + 1).count() == 1
    assert udf.filter_rows(df, lambda r: r["x"] is None).count() == 1
    words_ = udf.flat_map_rows(df, lambda r: [{"w": w} for w in (r["s"] or "").split()], "w string")
    assert rows_of(words_) == [("a",), ("b",)]
    assert udf.map_batches(df.limit(0), lambda b: b, df.schema).count() == 0


def test_task_hooks_run_for_every_task(spark, scratch):
    class Marks(udf.TaskHooks):
        def setup(self, i):
            open(os.path.join(scratch, f"setup-{i}"), "w").close()

        def teardown(self, i):
            open(os.path.join(scratch, f"teardown-{i}"), "w").close()

    df = spark.range(3).repartition(6)  # several tasks get no rows
    out = udf.map_with_hooks(df, lambda pdf, i: pdf, "id long", Marks())
    assert out.count() == 3
    names = sorted(os.listdir(scratch))
    assert names == sorted([f"setup-{i}" for i in range(6)] + [f"teardown-{i}" for i in range(6)])
