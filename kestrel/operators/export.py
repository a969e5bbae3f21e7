"""Record text of a reading, the one-line form printed and published by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.numbers import double_text

# Class-style label printed before the fields of a reading.
RECORD_LABEL = "CollectionSourceBean"


def record_text(id_col: Column, ts_col: Column, temp_col: Column, label: str = RECORD_LABEL) -> Column:
    """``Label{id='<id>', timestamp=<ts>, temperature=<t>}``; the id is
    inserted as is, the timestamp as a plain integer and the temperature as
    its shortest round-trip decimal text."""
    return F.concat(F.lit(label + "{id='"), id_col, F.lit("', timestamp="), ts_col.cast("string"),
                    F.lit(", temperature="), double_text(temp_col), F.lit("}"))
