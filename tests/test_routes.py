"""Labelled outputs of one read of the topic."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import jobs
from kestrel.streaming import jobs as sj
from kestrel.streaming import routes
from tests.conftest import data_root, rows_of

KEY = ["label", "kafka_partition", "kafka_offset"]


def test_each_record_reaches_its_labels(spark):
    d = os.path.join(data_root(), "odd")
    got = routes.topic_routes_stream(spark, d).persist()
    readings = jobs.topic_readings(spark, d).drop("msg_ts")
    high = readings.where("not isnan(temperature) and temperature > 40")
    for label, want in {"all": readings, "high": high, "low": readings.exceptAll(high)}.items():
        assert rows_of(got.where(F.col("label") == label).select(*want.columns)) == rows_of(want)
    invalid = got.where("label = 'invalid'").select("kafka_partition", "kafka_offset", "value")
    assert rows_of(invalid) == rows_of(jobs.topic_rejects(spark, d).select(*invalid.columns))
    assert got.where("(value is null) = (label = 'invalid')").count() == 0


def test_a_failure_between_targets_repeats_and_loses_nothing(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    sent = []

    def send(name, fails):
        def take(rows):
            if fails and not any(n == "refused" for n, _ in sent):
                sent.append(("refused", 0))
                raise OSError("the target is away")
            sent.append((name, rows.count()))
        return take

    def run():
        routes.run_topic_routes(spark, sj.export_source(d), f"{scratch}/out", f"{scratch}/ck",
                                send={"high": send("high", False), "low": send("low", True)})

    with pytest.raises(Exception, match="target is away"):
        run()
    run()
    rows = routes.routed(spark, f"{scratch}/out")
    assert rows_of(rows) == rows_of(routes.topic_routes_stream(spark, d))
    assert rows.select(KEY).distinct().count() == rows.count()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    assert sent == [("high", counts["high"]), ("refused", 0), ("low", counts["low"])]
