import os
import subprocess
import sys

import pytest

from kestrel import cli
from kestrel.plans import jobs
from kestrel.streaming import jobs as stream_jobs
from tests.conftest import REPO, data_root, rows_of


def test_cli_lists_and_runs(scratch):
    env = dict(os.environ, PYTHONPATH=REPO)
    out = subprocess.run([sys.executable, "-m", "kestrel.cli", "list"], capture_output=True, text=True,
                         env=env, timeout=120)
    assert "rolling_reduce_job" in out.stdout and "word_count" in out.stdout
    run = subprocess.run([sys.executable, "-m", "kestrel.cli", "run", "rolling_reduce_job",
                          "--input", os.path.join(data_root(), "sf0.001"), "--output", scratch,
                          "--master", "local[2]"], capture_output=True, text=True, env=env, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
    assert os.path.isdir(os.path.join(scratch, "rolling_reduce_job"))
    assert os.path.isdir(os.path.join(scratch, "rolling_reduce_job_quarantine"))


def test_a_stream_started_again_continues(spark, scratch, sf001):
    args = cli.argparse.Namespace(name="topic_text", export=f"{scratch}/topic", brokers=None, topic="text-lines", group=None,
                                  starting_offsets="earliest", output=f"{scratch}/out", checkpoint=f"{scratch}/ck",
                                  continuous=False)
    rows = spark.read.parquet(f"{sf001}/reading_messages.parquet")
    for parity in (0, 1):
        rows.where(f"kafka_offset % 2 = {parity}").write.mode("append").parquet(args.export)
        cli.run_stream(spark, args)
    want = rows.where("topic = 'text-lines'").select("kafka_partition", "kafka_offset").distinct()
    assert rows_of(spark.read.parquet(args.output).select("kafka_partition", "kafka_offset")) == rows_of(want)


def test_deliveries_take_their_target_as_options(spark, scratch, odd):
    # An in-memory Derby database lives only inside this JVM: no server, no port.
    url = "jdbc:derby:memory:kestrel_cli;create=true"
    table = spark.read.parquet(f"{odd}/sensor_temps.parquet")
    for name in ("table_1", "streamed"):
        table.write.mode("overwrite").option("createTableColumnTypes", "f1 VARCHAR(2000)").jdbc(url, name)
    cli.main(["deliver", "jdbc_upsert", "--input", odd, "--option", f"url={url}"])
    assert rows_of(spark.read.jdbc(url, "table_1")) == rows_of(jobs.jdbc_upsert_job(spark, odd))
    topic = ["--export", f"{odd}/reading_messages.parque[t]", "--checkpoint"]
    cli.main(["stream", "jdbc_upsert", *topic, f"{scratch}/ck1", "--output", f"{scratch}/out1",
              "--option", f"jdbc_url={url}", "--option", "table=streamed"])
    assert rows_of(spark.read.jdbc(url, "streamed")) == rows_of(stream_jobs.jdbc_upsert_stream(spark, odd))
    cli.main(["stream", "relay", *topic, f"{scratch}/ck2", "--output", f"{scratch}/out2"])
    relayed = spark.read.parquet(f"{scratch}/out2").select("kafka_partition", "kafka_offset", "value")
    assert rows_of(relayed) == rows_of(jobs.kafka_relay_job(spark, odd))


def test_options_have_the_types_of_their_functions():
    assert cli.options_for(cli.STREAMS["window_sliding_count"], ["delay=60", "size=20"]) == {"delay": 60, "size": 20}
    assert cli.options_for(cli.DELIVERIES["latest_hash"], ["redis_host=h", "redis_port=1"]) == {
        "redis_host": "h", "redis_port": 1}
    assert cli.options_for(cli.STREAMS["window_partition_watermark"], ["idle=0.5"]) == {"idle": 0.5}
    with pytest.raises(ValueError, match="there are size, slide"):
        cli.options_for(cli.STREAMS["count_window_avg"], ["delay=60"])


def test_window_jobs_write_what_they_set_aside(spark, scratch):
    # Made-up lines; the second time lies outside the calendar.
    lines = [(1, "f", 1, "a,100,1.0"), (2, "f", 2, "a,99999999999999,2.0"), (3, "f", 3, "a,x,2.0")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, value string").write.parquet(
        f"{scratch}/in/reading_lines.parquet")
    cli.main(["run", "window_sliding_count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    aside = spark.read.parquet(f"{scratch}/out/window_sliding_count_set_aside").select("seq", "reason")
    assert rows_of(aside) == [(2, "time outside the calendar")]
    assert spark.read.parquet(f"{scratch}/out/window_sliding_count").count() == 3
