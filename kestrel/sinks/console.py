"""Labelled console output, printed by the tasks that hold the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str, text_col: str = "text") -> DataFrame:
    """``label, ...`` rows ready for printing."""
    return df.select(F.lit(label).alias("label"), *df.columns)


def print_rows(df: DataFrame, label: str, text_col: str = "text") -> None:
    """Print ``label> text`` for every row from the executors' stdout, as a
    stream job's print sink does; the driver receives no rows."""

    def emit(rows):
        for r in rows:
            print(f"{label}> {r[text_col]}")

    df.select(text_col).foreachPartition(emit)


def print_stream(df: DataFrame, label: str, checkpoint: str, *, trigger_available_now: bool = True):
    """Start a console sink for a streaming frame, rows prefixed by ``label``."""
    w = labelled(df, label).writeStream.format("console").option("truncate", "false") \
        .option("checkpointLocation", checkpoint)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    return w.start()
