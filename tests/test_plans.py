"""How often the jobs read and move their input."""

import re

from pyspark.sql import functions as F

from kestrel.operators.scan import Agg, prefix_scan
from kestrel.plans import feed, jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelled_jobs_scan_their_input_once(spark, sf001):
    for job in (jobs.basic_transform_job, jobs.multiple_streams_job):
        assert len(re.findall("FileScan", plan_of(job(spark, sf001)))) == 1


def test_a_split_scan_moves_its_rows_once(spark, sf001):
    r = feed.sensor_readings(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(prefix_scan(r, keys=["id"], order=[F.col("seq")], bucket=F.floor(F.col("seq") / 100),
                                   aggs=[Agg("m", "max", F.col("temperature"))]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The rows once, their totals per bucket, the totals per key, and these back to their buckets.
    assert len(re.findall("Exchange hashpartitioning", plan)) <= 4
    join_left = plan[plan.index("SortMergeJoin"):].splitlines()[1:4]
    assert not any("Exchange" in line for line in join_left)


def test_search_stream_indexes_each_reading_once(spark, odd):
    from kestrel.functions.numbers import double_text
    from kestrel.streaming import jobs as sj
    from tests.conftest import rows_of

    want = jobs.topic_readings(spark, odd).select("kafka_partition", "kafka_offset", "id", double_text("temperature"),
                                                  F.col("timestamp").cast("string"))
    assert rows_of(sj.search_index_stream(spark, odd)) == rows_of(want)
