"""Delivery through user code: open a connection per task, write each row,
close -- the shape of every external sink."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame


class RowSink:
    """Subclass and override ``open``, ``process`` and ``close``.

    ``open(partition_id, epoch_id)`` returns False to skip a partition (e.g. an
    epoch already delivered); ``close(error)`` always runs, also after a
    failure, so connections are released.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row) -> None:
        raise NotImplementedError

    def close(self, error) -> None:
        pass


def deliver(df: DataFrame, sink: RowSink, epoch_id: int = 0) -> None:
    """Run ``sink`` over every partition of a batch frame, on the executors."""

    def run(rows):
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        error = None
        opened = False
        try:
            opened = sink.open(pid, epoch_id)
            if opened:
                for r in rows:
                    sink.process(r)
        except Exception as e:
            error = e
            raise
        finally:
            sink.close(error)

    df.foreachPartition(run)


def deliver_stream(df: DataFrame, sink: RowSink, checkpoint: str, *, available_now: bool = True):
    """Start a streaming query delivering every row through ``sink``."""
    w = df.writeStream.foreach(sink).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
