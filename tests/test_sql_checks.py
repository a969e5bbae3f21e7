"""Each query with DuckDB SQL compared to that SQL at sf0.01 and on the odd tables."""

import os

import pytest

from kestrel.plans import feed, hooks, jobs, readings, sensor, words
from kestrel.streaming import jobs as stream_jobs
from tests.conftest import data_root, duck_rows, rows_of

TABLES = ["reading_lines", "reading_messages", "word_lines", "sensor_temps", "sensor_hash", "events", "documents"]

CASES = [
    (sensor.project_id_temperature, sensor.PROJECT_ID_TEMPERATURE_SQL),
    (sensor.project_id_length, sensor.PROJECT_ID_LENGTH_SQL),
    (sensor.route_split, sensor.ROUTE_SPLIT_SQL),
    (sensor.connect_co_map, sensor.CONNECT_CO_MAP_SQL),
    (sensor.flat_map_fields, sensor.FLAT_MAP_FIELDS_SQL),
    (sensor.filter_prefix, sensor.FILTER_PREFIX_SQL),
    (sensor.window_sliding_count, sensor.WINDOW_SLIDING_COUNT_SQL),
    (sensor.window_sliding_apply, sensor.WINDOW_SLIDING_APPLY_SQL),
    (sensor.window_tumbling_count, sensor.WINDOW_TUMBLING_COUNT_SQL),
    (sensor.union_all, sensor.UNION_ALL_SQL),
    (words.word_running_totals, words.WORD_RUNNING_TOTALS_SQL),
    (stream_jobs.word_count_file_stream_job, words.WORD_RUNNING_TOTALS_SQL),
    (sensor.window_session_count, sensor.WINDOW_SESSION_COUNT_SQL),
    (sensor.window_late_rows, sensor.WINDOW_LATE_ROWS_SQL),
    (sensor.window_lateness_pairs, sensor.WINDOW_LATENESS_PAIRS_SQL),
    (readings.rolling_max_by, readings.ROLLING_MAX_BY_SQL),
    (readings.count_window_avg, readings.COUNT_WINDOW_AVG_SQL),
    (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
    (words.word_count, words.WORD_COUNT_DOCUMENTS_SQL),
    (words.map_line_length, words.MAP_LINE_LENGTH_SQL),
    (jobs.rolling_aggregation_job, jobs.ROLLING_AGGREGATION_JOB_SQL),
    (jobs.udf_reduce, jobs.UDF_REDUCE_SQL),
    (jobs.count_window_job, jobs.COUNT_WINDOW_JOB_SQL),
    (jobs.jdbc_upsert_job, jobs.JDBC_UPSERT_JOB_SQL),
    (jobs.source_collection, jobs.SOURCE_COLLECTION_SQL),
    (hooks.udtf_flat_map, words.TOKENIZE_WORDS_SQL),
    (feed.ingest_strict, sensor.INGEST_STRICT_SQL),
    (sensor.window_allowed_lateness, sensor.WINDOW_ALLOWED_LATENESS_SQL),
    (jobs.time_window_job, jobs.TIME_WINDOW_JOB_SQL),
    (jobs.basic_transform_job, jobs.BASIC_TRANSFORM_JOB_SQL),
    (jobs.collection_source_job, jobs.COLLECTION_SOURCE_JOB_SQL),
    (jobs.partitioner_demo_job, jobs.PARTITIONER_DEMO_JOB_SQL),
    (sensor.partition_single, sensor.PARTITION_SINGLE_SQL),
    (sensor.broadcast_replicate, sensor.BROADCAST_REPLICATE_SQL),
    (hooks.sink_custom, hooks.SINK_CUSTOM_SQL),
]


# Queries whose order is undefined on the odd tables (none at present).
ORDER_BY_EVENT_ID = set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    if folder == "odd" and query.__name__ in ORDER_BY_EVENT_ID:
        pytest.skip("order undefined on repeated event ids")
    d = os.path.join(data_root(), folder)
    assert rows_of(query(spark, d)) == duck_rows(sql, d, TABLES)
