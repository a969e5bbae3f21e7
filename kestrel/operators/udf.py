"""User-function hooks: map, filter, flat map, accumulate, fold and
per-task setup/teardown.

Built-in column expressions are always preferred; these hooks run user Python
through Arrow batches when the logic cannot be written as columns.  Functions take
whole batches (``map_batches``, ``filter_batches``) or, more slowly, one row at a time.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass
from typing import Any, Callable

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(schema) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)


def _arrow_schema(schema: T.StructType):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """``fn(batch)`` for every Arrow batch of rows.  The batch it returns may have any
    number of rows, so one function can map, drop or multiply them with
    ``pyarrow.compute`` and without a Python object per row."""
    st = _struct(schema)
    target = _arrow_schema(st)

    def run(batches):
        for batch in batches:
            yield fn(batch).select(target.names).cast(target)

    return df.mapInArrow(run, st)


def filter_batches(df: DataFrame, predicate: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """Rows for which ``predicate(batch)``, an array of booleans, is true.  Only the
    booleans come back from Python."""

    @F.arrow_udf(T.BooleanType())
    def keep(rows: pa.Array) -> pa.Array:
        return predicate(pa.RecordBatch.from_struct_array(rows))

    return df.where(keep(F.struct(*df.columns)))


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema) -> DataFrame:
    """One output row per input row: ``fn(row_dict) -> row_dict``.  NaN and null stay
    distinct.  ``map_batches`` is the faster way for functions that can take arrays."""
    return flat_map_rows(df, lambda row: (fn(row),), schema)


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Rows for which ``predicate(row_dict)`` is true."""
    return filter_batches(df, lambda batch: pa.array([bool(predicate(r)) for r in batch.to_pylist()], pa.bool_()))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Any], schema) -> DataFrame:
    """Zero or more output rows per input row: ``fn(row_dict)`` yields dicts."""
    target = _arrow_schema(_struct(schema))
    return map_batches(df, lambda batch: pa.RecordBatch.from_pylist(
        [out for row in batch.to_pylist() for out in fn(row)], schema=target), schema)


@dataclass
class Accumulator:
    """A user aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc``, ``result(acc) -> dict``."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], dict]


# Keys whose accumulators a task holds before it passes them on.
TASK_KEYS = 100_000


def partial_accumulators(df: DataFrame, keys, acc: Accumulator, task_keys: int = TASK_KEYS) -> DataFrame:
    """``keys, rows, partial``: the rows of every task folded into one pickled accumulator per key,
    or into a few where a task meets more than ``task_keys`` keys."""
    keys = list(keys)
    schema = T.StructType([*[df.schema[k] for k in keys], *_struct("rows long, partial binary").fields])
    target = _arrow_schema(schema)

    def fold(batches):
        held: dict = {}

        def passed_on():
            rows = [{**dict(zip(keys, k)), "rows": n, "partial": pickle.dumps(v)} for k, (n, v) in held.items()]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, schema=target)

        for batch in batches:
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                n, value = held[k] if k in held else (0, acc.create())
                held[k] = n + 1, acc.add(value, r)
            if len(held) > task_keys:
                yield passed_on()
        yield passed_on()

    return df.mapInArrow(fold, schema)


def merge_accumulators(partials: DataFrame, keys, acc: Accumulator) -> DataFrame:
    """The rows of ``partial_accumulators`` merged to one per key."""
    target = _arrow_schema(partials.schema)

    # Arrow on both ways: pandas would turn NaN results into nulls.
    def merge(key, table):
        total = acc.create()
        for part in table["partial"].to_pylist():
            total = acc.merge(total, pickle.loads(part))
        return pa.Table.from_pylist([{**dict(zip(keys, (k.as_py() for k in key))), "rows": sum(table["rows"].to_pylist()),
                                      "partial": pickle.dumps(total)}], schema=target)

    return partials.groupBy(*keys).applyInArrow(merge, partials.schema)


def accumulated_results(merged: DataFrame, keys, acc: Accumulator, schema) -> DataFrame:
    """The results of merged accumulators: ``keys``, ``rows`` if ``schema`` has it, and what
    ``acc.result`` returns."""
    def finish(row):
        return ({**{k: row[k] for k in keys}, "rows": row["rows"], **acc.result(pickle.loads(row["partial"]))},)

    return flat_map_rows(merged, finish, schema)


def aggregate_rows(df: DataFrame, keys, acc: Accumulator, schema) -> DataFrame:
    """Aggregate each group of ``keys`` with ``acc``.

    Only the tasks' pickled partial accumulators are shuffled and merged per key, so
    a hot key costs one partial per task, not all its rows in one place.
    """
    keys = list(keys)
    return accumulated_results(merge_accumulators(partial_accumulators(df, keys, acc), keys, acc), keys, acc, schema)


def _java_max(a: float, b: float) -> float:
    """Greater of two temperatures: NaN above every number, 0.0 above -0.0."""
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return math.nan
    if a == b == 0.0:
        return a if math.copysign(1.0, a) > 0 else b
    return a if a > b else b


def keep_max_reduce(state: dict, new: dict) -> dict:
    """Fold of the rolling-reduce job: keep the id, take the new timestamp and
    the greater temperature."""
    return {"id": state["id"], "timestamp": new["timestamp"],
            "temperature": _java_max(state["temperature"], new["temperature"])}


def fold_by_key(df: DataFrame, g: Callable[[dict, dict], dict] = keep_max_reduce, *, key: str = "id",
                seq: str = "seq", fields=("id", "timestamp", "temperature"),
                num_partitions: int | None = None) -> DataFrame:
    """Per key in ``seq`` order: the first row passes through, each later row
    emits ``g(previous output, row)``.

    Rows are hash-partitioned by key and sorted by ``(key, seq)`` inside each
    partition; the fold then streams through Arrow batches holding only the
    current key's state, so memory stays constant however large a key is.
    An arbitrary fold is sequential per key by definition.
    """
    fields = list(fields)
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartition(n, F.col(key)).sortWithinPartitions(key, seq)
    out_schema = T.StructType([df.schema[seq], *[df.schema[f] for f in fields]])

    names = [seq, *fields]

    def run(batches):
        import pyarrow as pa

        cur_key, state = object(), None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r[key] != cur_key:
                    cur_key, state = r[key], {f: r[f] for f in fields}
                else:
                    state = g(state, r)
                rows.append({seq: r[seq], **{f: state[f] for f in fields}})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [(n, batch.schema.field(n).type) for n in names]))

    # Arrow batches, not pandas, so NaN temperatures stay NaN instead of null.
    return ordered.mapInArrow(run, out_schema)


class TaskHooks:
    """Per-task lifecycle for ``map_with_hooks``: ``setup(task_index)`` before
    the first row, ``teardown(task_index)`` after the last -- also for tasks
    with no rows."""

    def setup(self, task_index: int) -> None:
        pass

    def teardown(self, task_index: int) -> None:
        pass


def map_with_hooks(df: DataFrame, fn: Callable[[pd.DataFrame, int], pd.DataFrame], schema,
                   hooks: TaskHooks | None = None) -> DataFrame:
    """Map Arrow batches with ``fn(batch, task_index)`` between per-task setup
    and teardown."""
    hooks = hooks or TaskHooks()

    def run(batches):
        ctx = TaskContext.get()
        idx = ctx.partitionId() if ctx else 0
        hooks.setup(idx)
        try:
            for pdf in batches:
                yield fn(pdf, idx)
        finally:
            hooks.teardown(idx)

    return df.mapInPandas(run, schema)


def task_index() -> Column:
    """The 0-based index of the task computing the row (JVM-side)."""
    return F.spark_partition_id()
