"""Streaming jobs over the message topic, each a checkpointed query.

Every ``run_*`` function takes the topic source (an export folder and file
pattern, or Kafka servers), an output folder and a checkpoint folder; it runs
until the input present is consumed (``availableNow``) or, with
``available_now=False``, until stopped.  Restarting with the same checkpoint
continues without loss or repeat.  The ``(spark, data_dir)`` functions run a
job over the topic export in ``data_dir`` into a fresh folder under the
shared checkpoint folder and return its final output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import routing
from kestrel.operators import text as T
from kestrel.operators.export import record_text
from kestrel.session import fresh_path, job
from kestrel.sinks import jdbc, kv_hash, search
from kestrel.sources.tables import read_table
from kestrel.streaming import closing, keyed
from kestrel.streaming import topic as tp
from kestrel.sinks.attempts import read_batches, write_attempt
from kestrel.streaming.runner import read_output, run_batches, run_to_table

# A pattern on the path matches a table stored as one file and as a folder of part files.
EXPORT_TABLE = "reading_messages.parque[t]"


@dataclass
class TopicSource:
    """Where a topic comes from: an export folder (with a file pattern) or Kafka."""

    export_path: str | None = None
    glob: str | None = None
    bootstrap_servers: str | None = None
    max_files_per_trigger: int | None = None
    group_id: str | None = None
    starting_offsets: str = "earliest"
    topic: str | None = None  # read instead of the topic that a job reads by default

    def records(self, spark: SparkSession, topic: str, distinct: bool = True) -> DataFrame:
        return tp.topic_stream(spark, export_path=self.export_path, glob=self.glob,
                               bootstrap_servers=self.bootstrap_servers, topic=self.topic or topic,
                               max_files_per_trigger=self.max_files_per_trigger, distinct=distinct,
                               group_id=self.group_id, starting_offsets=self.starting_offsets)


def export_source(data_dir: str) -> TopicSource:
    return TopicSource(export_path=f"{data_dir}/{EXPORT_TABLE}")


def fresh_folders(spark, name):
    base = fresh_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


# --- one row per reading, appended --------------------------------------------------------------

def run_topic_readings_ingest(spark, source: TopicSource, output: str, checkpoint: str, available_now=True):
    """Readings table and quarantine of the sensor topic, written per
    micro-batch into ``batch_id`` folders; a replayed batch adds an attempt
    and readers take one committed attempt per batch."""
    rec = source.records(spark, tp.SENSOR_TOPIC)
    parsed = tp.parsed(rec)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        try:
            write_attempt(batch.where(F.col("status") != "invalid").select(
                "kafka_partition", "kafka_offset", "id", "timestamp", "temperature", "msg_ts"),
                f"{output}/readings/batch_id={batch_id}")
            write_attempt(batch.where(F.col("status") == "invalid").select(
                "kafka_partition", "kafka_offset", "msg_ts", "value"), f"{output}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run_batches(parsed, write, checkpoint, available_now=available_now)


@job
def topic_readings_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table the streaming ingest of the sensor topic writes."""
    out, ck = fresh_folders(spark, "topic_readings_ingest")
    run_topic_readings_ingest(spark, export_source(data_dir), out, ck)
    got = read_batches(spark, f"{out}/readings")
    if got is None:
        return spark.createDataFrame([], "kafka_partition int, kafka_offset long, id string, timestamp long, "
                                         "temperature double, msg_ts timestamp")
    return got


def _append_job(spark, data_dir, name, build):
    out, ck = fresh_folders(spark, name)
    run_to_table(build(spark, export_source(data_dir)), out, ck)
    return read_output(spark, out)


def run_rolling_reduce(spark, source: TopicSource, output: str, checkpoint: str, available_now=True):
    """At every topic reading, the sensor's greatest temperature so far."""
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), keyed.running_max, output, checkpoint,
                           key="id", state=keyed.RUNNING_MAX_STATE, available_now=available_now)


def run_rolling_max_by(spark, source: TopicSource, output: str, checkpoint: str, available_now=True):
    """At every topic reading, the sensor's reading with the greatest temperature so far."""
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), keyed.running_max_by, output,
                           checkpoint, key="id", state=keyed.RUNNING_MAX_BY_STATE, available_now=available_now)


def run_count_window_avg(spark, source: TopicSource, output: str, checkpoint: str, *, size=10, slide=2,
                         available_now=True):
    """At every second topic reading of a sensor, the mean of its last ten."""
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), keyed.count_window_avg(size, slide),
                           output, checkpoint, key="id", state=keyed.COUNT_WINDOW_STATE, available_now=available_now)


def run_late_rows(spark, source: TopicSource, output: str, checkpoint: str, *, size=15, slide=5, lateness=60,
                  available_now=True):
    """Topic readings that arrive too late for all their windows."""
    return keyed.run_keyed(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), keyed.late_rows(size, slide, lateness),
                           output, checkpoint, key="scope", state=keyed.LATE_ROWS_STATE, reach=3600,
                           available_now=available_now)


def run_word_totals(tokens: DataFrame, order, output: str, checkpoint: str, available_now=True):
    """At every word of a stream of ``order, word`` rows, its occurrences so far."""
    return keyed.run_keyed(tokens.select(*order, "word"), keyed.running_count(order), output, checkpoint, key="word",
                           state=keyed.RUNNING_COUNT_STATE, available_now=available_now)


def run_topic_word_totals(spark, source: TopicSource, output: str, checkpoint: str, available_now=True):
    """Running total of each word over the text topic."""
    return run_word_totals(_topic_tokens(spark, source), TOPIC_TOKEN, output, checkpoint, available_now)


def run_socket_word_totals(spark, host: str, port: int, output: str, checkpoint: str, available_now=False):
    """Running total of each word of the lines that a socket sends."""
    return run_arriving_word_totals(socket_lines(spark, host, port), output, checkpoint, available_now)


def run_arriving_word_totals(lines: DataFrame, output: str, checkpoint: str, available_now=True):
    """Running total of each word over ``value`` lines without numbers of their own: they count
    in the order of their batches and, within one, of its partitions."""
    def numbered(batch, batch_id, carried):
        ids = batch.select("value", F.lit(batch_id).cast("bigint").alias("batch"),
                           F.monotonically_increasing_id().alias("line"))
        return T.tokens(ids, keys=("batch", "line"))

    return keyed.run_keyed(lines, keyed.running_count(("batch", "line", "pos")), output, checkpoint, key="word",
                           state=keyed.RUNNING_COUNT_STATE, prepare=numbered, available_now=available_now)


def run_line_word_totals(lines: DataFrame, output: str, checkpoint: str, available_now=True):
    """Running total of each word over a stream of ``line_id, value`` lines."""
    return run_word_totals(T.tokens(lines, keys=("line_id",)), ("line_id", "pos"), output, checkpoint, available_now)


RECORD = ("kafka_partition", "kafka_offset")
TOPIC_TOKEN = (*RECORD, "pos")


def _topic_tokens(spark, source):
    rec = source.records(spark, tp.TEXT_TOPIC).where(F.col("value").isNotNull())
    return T.tokens(rec, keys=("kafka_partition", "kafka_offset"))


def _keyed_job(spark, data_dir, name, run, schema):
    out, ck = fresh_folders(spark, name)
    run(spark, export_source(data_dir), out, ck)
    return keyed.read_rows(spark, out, schema)


def run_search_index(spark, source: TopicSource, output: str, checkpoint: str, *, url: str | None = None,
                     index: str = search.INDEX_NAME, available_now=True):
    """Index one document per topic reading: in a folder index at ``output`` and, with ``url``,
    in Elasticsearch.  Documents are keyed by partition and offset, so a repeated batch
    replaces its own."""
    def write(batch: DataFrame, batch_id: int):
        docs = search.documents(batch, id_cols=RECORD)
        search.write_folder_index(docs, f"{output}/batch_id={batch_id}")
        if url:
            search.write_elasticsearch(docs, url=url, index=index)

    return run_batches(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), write, checkpoint,
                       available_now=available_now)


def warnings_frame(spark, source: TopicSource, high_message=routing.HIGH_MESSAGE,
                   low_message=routing.LOW_MESSAGE) -> DataFrame:
    return routing.notices(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), high_message=high_message,
                           low_message=low_message, keep=RECORD)


def relay_frame(spark, source: TopicSource) -> DataFrame:
    r = tp.readings(source.records(spark, tp.SENSOR_TOPIC))
    return r.select("kafka_partition", "kafka_offset",
                    record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


@job
def rolling_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running maximum per sensor with the current timestamp."""
    return _keyed_job(spark, data_dir, "rolling_reduce_stream", run_rolling_reduce,
                      "kafka_partition int, kafka_offset long, id string, timestamp long, temperature double")


@job
def rolling_max_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming reading with the highest temperature so far per sensor."""
    return _keyed_job(spark, data_dir, "rolling_max_by_stream", run_rolling_max_by,
                      "kafka_partition int, kafka_offset long, id string, max_offset long, timestamp long, "
                      "temperature double")


@job
def count_window_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming average of each sensor's last ten readings at every second one."""
    return _keyed_job(spark, data_dir, "count_window_avg_stream", run_count_window_avg,
                      "kafka_partition int, kafka_offset long, id string, n long, avg_temperature double")


@job
def late_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming side output of topic readings too late for all their windows."""
    return _keyed_job(spark, data_dir, "late_rows_stream", run_late_rows,
                      "kafka_partition int, kafka_offset long, id string, timestamp long, temperature double")


@job
def search_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming search documents, one per topic reading, keyed by partition
    and offset so redelivery leaves one document."""
    out, ck = fresh_folders(spark, "search_index_stream")
    run_search_index(spark, export_source(data_dir), out, ck)
    place, doc = F.split("doc_id", "-"), F.from_json("source", "id string, temp string, ts string")
    return search.read_folder_index(spark, out).select(
        place[0].cast("int").alias("kafka_partition"), place[1].cast("bigint").alias("kafka_offset"),
        doc.alias("doc")).select("kafka_partition", "kafka_offset", "doc.*")


@job
def high_temp_warnings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming warning or normal notice per topic reading, as produced to
    the output topic."""
    return _append_job(spark, data_dir, "high_temp_warnings_stream", warnings_frame)


@job
def kafka_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming record text of every parsed sensor-topic reading."""
    return _append_job(spark, data_dir, "kafka_relay", relay_frame)


@job
def word_count_kafka_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running total of each word over the text topic."""
    return _keyed_job(spark, data_dir, "word_count_kafka", run_topic_word_totals,
                      "kafka_partition int, kafka_offset long, pos int, word string, total long")


# --- windows appended as they close ----------------------------------------------------------

def timed_readings(spark, source: TopicSource) -> DataFrame:
    """Topic readings without those of blank values, which have no time of their own."""
    return tp.readings(source.records(spark, tp.SENSOR_TOPIC)).where(F.col("timestamp") != 0)


def run_sliding_counts(spark, source: TopicSource, output: str, checkpoint: str, available_now=True, *,
                       size=15, slide=5, delay=closing.DELAY):
    """Append the count of each sliding window once it closes, ``delay`` seconds of event time
    after its end; readings that come later are kept in ``output/late``."""
    return closing.run_windows(timed_readings(spark, source), closing.SlidingWindows(size, slide),
                               output, checkpoint, delay=delay, available_now=available_now)


def run_session_counts(spark, source: TopicSource, output: str, checkpoint: str, available_now=True, *,
                       gap=60, delay=closing.DELAY):
    """Append the count of each session once it closes, ``delay`` seconds of event time after
    its end; readings that come later are kept in ``output/late``."""
    return closing.run_windows(timed_readings(spark, source), closing.Sessions(gap),
                               output, checkpoint, delay=delay, available_now=available_now)


def _closing_job(spark, data_dir, name, run, kind):
    out, ck = fresh_folders(spark, name)
    run(spark, export_source(data_dir), out, ck)
    return closing.closed_windows(spark, out, kind).unionByName(closing.open_windows(spark, out, kind))


@job
def window_sliding_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sliding-window counts, each window appended once it closes;
    at the end of the finite input the still-open windows are added."""
    return _closing_job(spark, data_dir, "window_sliding_count_stream", run_sliding_counts, closing.SlidingWindows())


@job
def window_session_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming session counts, each session appended once it closes; at the
    end of the finite input the still-open sessions are added."""
    return _closing_job(spark, data_dir, "window_session_count_stream", run_session_counts, closing.Sessions())


# --- keyed, replay-safe delivery per micro-batch ---------------------------------------------------

def _order():
    """Order of topic readings for "latest": producer time, then partition and offset."""
    return F.struct(F.col("msg_ts"), F.col("kafka_partition"), F.col("kafka_offset"))


LATEST_STATE = ("id string, temperature double, "
                "position struct<msg_ts:timestamp,kafka_partition:int,kafka_offset:bigint>")


def _newer_latest(batch: DataFrame, carried: DataFrame) -> DataFrame:
    """Each id's latest reading of the batch, where none already kept is later."""
    own = batch.groupBy("id").agg(F.max_by("temperature", _order()).alias("temperature"),
                                  F.max(_order()).alias("position"))
    kept = carried.select("id", F.col("position").alias("_kept"))
    return own.join(kept, "id", "left").where(F.col("_kept").isNull() | (F.col("position") > F.col("_kept"))) \
        .drop("_kept")


def _run_latest(readings, output, checkpoint, available_now, *, accept=None, send=None):
    """Keep each id's latest reading below ``output``.  ``accept(batch, batch_id)`` picks the
    readings that count; ``send(newer)`` delivers a batch's newer values, repeated ones too."""
    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        table = keyed.StateTable(batch.sparkSession, output, "id", LATEST_STATE, made)
        batch.persist()
        try:
            carried = table.before(batch_id)
            newer = _newer_latest(accept(batch, batch_id) if accept else batch, carried)
            if send:
                send(newer)
            table.write(batch_id, newer, carried)
        finally:
            batch.unpersist()

    return run_batches(readings, write, checkpoint, available_now=available_now)


def latest_values(spark: SparkSession, output: str) -> DataFrame:
    """``id, temperature``: the latest reading of every id kept below ``output``."""
    return keyed.StateTable(spark, output, "id", LATEST_STATE).before().select("id", "temperature")


def run_latest_temperature_hash(spark, source: TopicSource, output: str, checkpoint: str, *,
                                redis_host: str | None = None, available_now=True):
    """Keep each sensor's latest temperature: the greatest ``(msg_ts, partition, offset)``.

    With ``redis_host`` each batch's newer values are written to the hash as text; a reading
    that arrives late never replaces a newer one.
    """
    def send(newer):
        kv_hash.write_redis(_hash_fields(newer), host=redis_host)

    return _run_latest(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), output, checkpoint, available_now,
                       send=send if redis_host else None)


def _hash_fields(latest: DataFrame) -> DataFrame:
    return latest.select(F.col("id").alias("field"), kv_hash.double_text(F.col("temperature")).alias("value"))


@job
def latest_temperature_hash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key-value hash after streaming the sensor topic into it."""
    out, ck = fresh_folders(spark, "latest_temperature_hash")
    run_latest_temperature_hash(spark, export_source(data_dir), out, ck)
    stored = read_table(spark, data_dir, "sensor_hash", ["field", "value"])
    return kv_hash.merge_hash(stored, _hash_fields(latest_values(spark, out)))


def run_jdbc_upsert(spark, source: TopicSource, output: str, checkpoint: str, *, jdbc_url: str | None = None,
                    table: str = jdbc.TABLE_NAME, available_now=True):
    """Upsert each sensor's latest storable temperature per micro-batch.

    ``output/latest`` keeps the latest storable reading per id; unstorable readings go to
    ``output/quarantine``.  With ``jdbc_url`` each batch's newer values are written to the database.
    """
    def accept(batch, batch_id):
        good, bad = jdbc.split_storable(batch)
        write_attempt(bad, f"{output}/quarantine/batch_id={batch_id}")
        return good

    def send(newer):
        jdbc.write_jdbc_upsert(spark, newer.select(F.col("id").alias("f1"), F.col("temperature").alias("f2")),
                               url=jdbc_url, table=table)

    return _run_latest(tp.readings(source.records(spark, tp.SENSOR_TOPIC)), f"{output}/latest", checkpoint,
                       available_now, accept=accept, send=send if jdbc_url else None)


@job
def jdbc_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL table after streaming each sensor's latest storable
    temperature from the topic into it."""
    out, ck = fresh_folders(spark, "jdbc_upsert")
    run_jdbc_upsert(spark, export_source(data_dir), out, ck)
    latest = latest_values(spark, f"{out}/latest").toDF("f1", "f2")
    return jdbc.upserted_table(read_table(spark, data_dir, "sensor_temps", ["f1", "f2"]), latest)


WORD_COUNTS = "word string, count bigint"


def run_word_count_final(spark, source: TopicSource, output: str, checkpoint: str, available_now=True):
    """Maintain total word counts over the text topic; each batch writes the words it changed."""
    made: dict = {}

    def write(batch: DataFrame, batch_id: int):
        table = keyed.StateTable(batch.sparkSession, output, "word", WORD_COUNTS, made)
        carried = table.before(batch_id)
        own = T.word_counts(batch)
        earlier = carried.select("word", F.col("count").alias("_earlier"))
        changed = own.join(earlier, "word", "left").select(
            "word", (F.col("count") + F.coalesce("_earlier", F.lit(0))).alias("count"))
        table.write(batch_id, changed, carried)

    return run_batches(_topic_tokens(spark, source).select("word"), write, checkpoint, available_now=available_now)


@job
def word_count_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count of each word over the text topic, maintained by a stream."""
    out, ck = fresh_folders(spark, "word_count_final")
    run_word_count_final(spark, export_source(data_dir), out, ck)
    return keyed.StateTable(spark, out, "word", WORD_COUNTS).before()


# --- text lines as a stream ----------------------------------------------------------------------

def table_line_stream(spark: SparkSession, data_dir: str, table: str = "word_lines",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of ``line_id, value`` lines read as a file stream."""
    from kestrel.schemas import TEXT_LINE

    reader = spark.readStream.schema(TEXT_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{table}.parque[t]").select("line_id", "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket (development only: not replayable, so a
    restart cannot recover lines sent while the query was down)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


LINE_TOTALS = "line_id long, pos int, word string, total long"


@job
def word_count_file_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running total of each word over the text landing lines."""
    out, ck = fresh_folders(spark, "word_count_file_stream")
    run_line_word_totals(table_line_stream(spark, data_dir), out, ck)
    return keyed.read_rows(spark, out, LINE_TOTALS)


# --- producing to a topic ------------------------------------------------------------------------

def run_to_topic(frame: DataFrame, value: F.Column, *, checkpoint: str, bootstrap_servers: str | None = None,
                 topic: str | None = None, export_path: str | None = None, available_now: bool = True):
    """Produce ``value`` (text, no key) of every row to a Kafka topic, or, with
    ``export_path``, append the records to a topic-export folder."""
    out = frame.withColumn("value", value.cast("string"))
    if bootstrap_servers:
        w = (out.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        w = w.trigger(availableNow=True) if available_now else w
        q = w.start()
        if available_now:
            q.awaitTermination()
        return q
    return run_to_table(out, export_path, checkpoint, available_now=available_now)


def run_high_temp_warnings(spark, source: TopicSource, *, checkpoint: str, bootstrap_servers: str | None = None,
                           topic: str = "sensor-warnings", export_path: str | None = None, available_now=True):
    """Warning or normal notices per topic reading, produced as text records."""
    w = warnings_frame(spark, source)
    text = F.concat_ws(",", F.col("id"), F.coalesce(F.col("temperature").cast("string"), F.lit("")), F.col("message"))
    return run_to_topic(w, text, checkpoint=checkpoint, bootstrap_servers=bootstrap_servers, topic=topic,
                        export_path=export_path, available_now=available_now)


def run_kafka_relay(spark, source: TopicSource, *, checkpoint: str, bootstrap_servers: str | None = None,
                    topic: str = "sink_test", export_path: str | None = None, quarantine_path: str | None = None,
                    available_now=True):
    """Record text of every parsed sensor reading, produced without a key.  Values that do not
    parse are appended to ``quarantine_path`` by a query with a checkpoint of its own."""
    if quarantine_path:
        run_to_table(tp.quarantine(source.records(spark, tp.SENSOR_TOPIC)), quarantine_path,
                     f"{checkpoint}-quarantine", available_now=available_now)
    return run_to_topic(relay_frame(spark, source), F.col("value"), checkpoint=checkpoint,
                        bootstrap_servers=bootstrap_servers, topic=topic, export_path=export_path,
                        available_now=available_now)


# --- consuming a topic as text -----------------------------------------------------------------

def run_topic_text(spark, source: TopicSource, output: str, checkpoint: str, *, topic: str = tp.SENSOR_TOPIC,
                   console_label: str | None = None, available_now: bool = True):
    """Consume ``topic`` and append each record (partition, offset, time, key
    and value as text) to ``output``; offsets live in the checkpoint, so a
    restart resumes without loss or repeat.  With ``console_label`` the
    values are printed instead."""
    rec = source.records(spark, topic)
    if console_label:
        from kestrel.sinks.console import print_stream

        q = print_stream(rec.select(F.col("value").alias("text")), console_label, checkpoint)
        if available_now:
            q.awaitTermination()
        return q
    return run_to_table(rec, output, checkpoint, available_now=available_now)


@job
def kafka_source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming consumption of the sensor topic: each record's text once."""
    out, ck = fresh_folders(spark, "kafka_source_stream")
    run_topic_text(spark, export_source(data_dir), out, ck)
    return read_output(spark, out).select("kafka_partition", "kafka_offset", "value")
