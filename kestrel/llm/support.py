"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kestrel.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: later
    steps start from the files, so a lost executor costs no recomputation."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_of(df: DataFrame, columns: list[str], extra: str = "") -> StructType:
    """The schema of ``columns`` of ``df`` followed by the fields of a DDL string."""
    return StructType([*(df.schema[c] for c in columns), *(StructType.fromDDL(extra).fields if extra else [])])


def with_text(df: DataFrame, keep: list[str], text_column: str) -> tuple[DataFrame, int]:
    """``df`` with the columns ``keep`` first, and the place of the text column, which is
    added behind them only if it is not one of them."""
    if text_column in keep:
        return df.select(*keep), keep.index(text_column)
    return df.select(*keep, text_column), len(keep)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null counts as empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def slices(batches, rows: int = 1000):
    """Record batches cut to at most ``rows`` rows, so that what a function
    derives from one batch of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
