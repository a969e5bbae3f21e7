"""Command line: run a query or job over a folder of Parquet tables.

    python -m kestrel.cli list
    python -m kestrel.cli run NAME --input DIR --output DIR [--master local[*]]
    python -m kestrel.cli stream NAME --output DIR --checkpoint DIR --export DIR
    python -m kestrel.cli stream NAME --output DIR --checkpoint DIR --brokers HOST:PORT [--topic T]
        [--group G] [--starting-offsets earliest] [--continuous]
    python -m kestrel.cli stream window_sliding_count ... --option delay=SECONDS
    python -m kestrel.cli stream jdbc_upsert ... --option jdbc_url=URL --option table=TABLE
    python -m kestrel.cli stream socket_word_totals --output DIR --checkpoint DIR --host H --port P
    python -m kestrel.cli stream text_files --input FOLDER --output DIR --checkpoint DIR
    python -m kestrel.cli deliver latest_hash --input DIR --option redis_host=HOST

A stream started again with the same output and checkpoint continues where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kestrel.operators.windows import unplaceable_readings
from kestrel.plans import archive, delivery, feed, files, hooks, jobs, readings, reports, sensor, words
from kestrel.session import configure
from kestrel.streaming import arrival, firings, functions, partitions, routes, walks
from kestrel.streaming import jobs as stream_jobs

_MODULES = [feed, files, sensor, jobs, readings, reports, archive, words, hooks, stream_jobs, firings, partitions, arrival,
            functions, routes, walks]


def catalogue() -> dict:
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__wrapped__", None) is not None and not name.startswith("_"):
                out[name] = fn
    return out


# Streams over a message topic: each takes (spark, source, output, checkpoint, available_now) and
# options of its own.
STREAMS = {
    "topic_readings_ingest": stream_jobs.run_topic_readings_ingest,
    "rolling_reduce": stream_jobs.run_rolling_reduce,
    "rolling_max_by": stream_jobs.run_rolling_max_by,
    "count_window_avg": stream_jobs.run_count_window_avg,
    "window_sliding_count": stream_jobs.run_sliding_counts,
    "window_session_count": stream_jobs.run_session_counts,
    "window_allowed_lateness": firings.run_allowed_lateness,
    "window_partition_watermark": partitions.run_partition_counts,
    "window_arrival_count": arrival.run_arrival_counts,
    "window_members": functions.run_window_function,
    "late_rows": stream_jobs.run_late_rows,
    "mean_temperature": functions.run_accumulator,
    "word_totals": stream_jobs.run_topic_word_totals,
    "word_count": stream_jobs.run_word_count_final,
    "latest_temperature_hash": stream_jobs.run_latest_temperature_hash,
    "jdbc_upsert": stream_jobs.run_jdbc_upsert,
    "search_index": stream_jobs.run_search_index,
    "topic_text": stream_jobs.run_topic_text,
    "topic_routes": routes.run_topic_routes,
}
# Streams that produce to another topic (option bootstrap_servers) or to an export at the output.
RELAYS = {"relay": stream_jobs.run_kafka_relay, "high_temp_warnings": stream_jobs.run_high_temp_warnings}
SOCKET_STREAM, FILE_STREAM, WALK_STREAM = "socket_word_totals", "text_files", "random_walk"

# Deliveries of the sensor feed; where to is told by their options.
DELIVERIES = {
    "latest_hash": delivery.deliver_latest_hash,
    "documents": delivery.deliver_documents,
    "jdbc_upsert": delivery.deliver_jdbc_upsert,
    "relay": delivery.deliver_relay,
    "console": delivery.print_readings,
}


def options_for(fn, given: list[str]) -> dict:
    """NAME=VALUE texts as arguments of ``fn``, of the type that its annotation or default names."""
    known, out = inspect.signature(fn).parameters, {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known or name in ("spark", "source", "data_dir", "output", "checkpoint", "available_now"):
            raise ValueError(f"no option {name!r}; there are {', '.join(_option_names(fn))}")
        kinds = str(known[name].annotation) + type(known[name].default).__name__
        out[name] = float(value) if "float" in kinds else int(value) if "int" in kinds else value
    return out


def _option_names(fn) -> list[str]:
    """The parameters of ``fn`` that a text or number can set."""
    return [n for n, p in inspect.signature(fn).parameters.items() if p.kind is p.KEYWORD_ONLY and n != "checkpoint"
            and (isinstance(p.default, (str, int, float)) or "str" in str(p.annotation))]


def run_stream(spark: SparkSession, args) -> None:
    """Start or continue a stream; a finite one ends once the input present is read."""
    configure(spark)
    given, now = getattr(args, "option", None) or [], not args.continuous
    if args.name == SOCKET_STREAM:
        query = stream_jobs.run_socket_word_totals(spark, args.host, args.port, args.output, args.checkpoint)
    elif args.name == FILE_STREAM:
        query = files.run_text_stream(spark, args.input, args.output, args.checkpoint, available_now=now)
    elif args.name == WALK_STREAM:
        query = walks.run_random_walk(spark, jobs.walking_sensors(spark, args.input), args.output, args.checkpoint, now,
                                      **options_for(walks.run_random_walk, given))
    else:
        source = stream_jobs.TopicSource(export_path=args.export, bootstrap_servers=args.brokers, topic=args.topic,
                                         group_id=args.group, starting_offsets=args.starting_offsets)
        if args.name in RELAYS:
            run = RELAYS[args.name]
            options = options_for(run, given)
            if "bootstrap_servers" not in options:
                options["export_path"] = args.output
            query = run(spark, source, checkpoint=args.checkpoint, available_now=now, **options)
        else:
            run = STREAMS[args.name]
            query = run(spark, source, args.output, args.checkpoint, available_now=now, **options_for(run, given))
    query.awaitTermination()


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="kestrel")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("name")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--master", default=None)
    s = sub.add_parser("stream")
    s.add_argument("name", choices=[*STREAMS, *RELAYS, SOCKET_STREAM, FILE_STREAM, WALK_STREAM])
    for option in ("--output", "--checkpoint"):
        s.add_argument(option, required=True)
    for option in ("--export", "--brokers", "--topic", "--group", "--host", "--input", "--master"):
        s.add_argument(option)
    s.add_argument("--port", type=int)
    s.add_argument("--starting-offsets", default="earliest")
    s.add_argument("--continuous", action="store_true")
    d = sub.add_parser("deliver")
    d.add_argument("name", choices=list(DELIVERIES))
    d.add_argument("--input", required=True)
    d.add_argument("--master")
    for command in (s, d):
        command.add_argument("--option", action="append", metavar="NAME=VALUE", help="an option of the stream or delivery")
    args = p.parse_args(argv)
    if args.cmd in ("stream", "deliver") and args.option:
        fn = {**STREAMS, **RELAYS, WALK_STREAM: walks.run_random_walk}.get(args.name) if args.cmd == "stream" else \
            DELIVERIES[args.name]
        if fn is None:
            p.error(f"{args.name} takes no options")
        try:
            options_for(fn, args.option)
        except ValueError as wrong:
            p.error(str(wrong))
    cat = catalogue()
    if args.cmd == "list":
        for name in sorted(cat):
            doc = (cat[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    builder = SparkSession.builder.appName(f"kestrel-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.cmd == "stream":
        run_stream(spark, args)
        return 0
    if args.cmd == "deliver":
        deliver = DELIVERIES[args.name]
        deliver(spark, args.input, **options_for(deliver, args.option or []))
        return 0
    df = cat[args.name](spark, args.input)
    df.write.mode("errorifexists").parquet(f"{args.output}/{args.name}")
    if args.name in _FEED_JOBS:
        strict = args.name in ("ingest_strict", "temperature_spikes_job", "readings_archive_job")
        feed.sensor_quarantine(spark, args.input, blank_sentinel=not strict).write.mode("errorifexists").parquet(
            f"{args.output}/{args.name}_quarantine")
    if args.name in _WINDOW_JOBS:
        unplaceable_readings(feed.sensor_readings(spark, args.input)).write.mode("errorifexists").parquet(
            f"{args.output}/{args.name}_set_aside")
    if args.name == "topic_snapshot_job":
        archive.keyless_records(spark, args.input).write.mode("errorifexists").parquet(
            f"{args.output}/{args.name}_keyless")
    return 0


# Jobs whose input is the parsed sensor feed write its quarantine too.
_FEED_JOBS = {
    "ingest_blank_sentinel", "ingest_strict", "rolling_aggregation_job", "rolling_reduce_job",
    "multiple_streams_job", "rich_function_job", "repartition_demo_job", "partitioner_demo_job",
    "time_window_job", "count_window_job", "redis_sink_job", "search_index_job", "jdbc_upsert_job",
    "export_reading_text", "project_id_temperature", "project_id_length", "route_split", "route_select",
    "connect_co_map", "union_all", "window_sliding_count", "window_tumbling_count", "window_session_count",
    "window_allowed_lateness", "window_late_rows", "window_lateness_pairs", "udf_reduce",
    "window_sliding_apply", "temperature_spikes_job", "readings_archive_job",
    "sensor_hourly_summary_job", "high_temp_episodes_job", "lateness_profile_job", "delivery_reconciliation_job",
}


# Jobs that also write the readings whose windows have no timestamps, with the reason.
_WINDOW_JOBS = {"window_sliding_count", "window_tumbling_count", "window_session_count", "window_sliding_apply",
                "window_allowed_lateness", "window_lateness_pairs", "time_window_job"}


if __name__ == "__main__":
    sys.exit(main())
