"""Parse raw sensor lines ``id,timestamp,temperature`` into typed readings.

A line is split at every comma with trailing empty fields dropped; it is valid
with at least three fields (extras ignored) when the second field is an
optional sign and ASCII digits within 64-bit range and the third, trimmed of
characters at or below U+0020, is a decimal, NaN or Infinity.  The id is the
first field exactly as written.  Blank lines either become the sentinel
reading ``("null", 0, 0.0)`` or are rejected, by choice of the caller.
Rejected lines are kept, unchanged, for a quarantine table instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import parse_double, parse_long
from kestrel.functions.text import is_blank, java_trim

# The reading a blank line stands for: the four-letter id "null", time 0, 0 degrees.
SENTINEL_ID = "null"
SENTINEL_TIMESTAMP = 0
SENTINEL_TEMPERATURE = 0.0

VALID, BLANK, INVALID = "valid", "blank", "invalid"


def tag_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed columns ``status, id, timestamp, temperature``.

    ``status`` is ``valid``, ``blank`` or ``invalid``; blank lines carry the
    sentinel fields, invalid lines nulls.  The parse is a chain of
    projections, each computing an intermediate once: Catalyst keeps
    projections apart when collapsing them would repeat a regular expression.
    The parsed columns leave as one generated row, because a later filter on
    them would otherwise move below the parse and repeat it inside its
    condition.  So every pattern runs once per line.
    """
    v = F.col(value_col)
    base = [c for c in lines.columns if c not in ("id", "timestamp", "temperature", "status")]
    step = lines.select(*base, F.rtrim(v, F.lit(",")).alias("_stripped"),
                        is_blank(v).alias("_blank"))
    step = step.select("*", F.when(v == "", F.array(F.lit("")))
                       .when(F.col("_stripped") == "", F.array().cast("array<string>"))
                       .otherwise(F.split(F.col("_stripped"), ",", -1)).alias("_f"))
    step = step.select("*", F.try_element_at("_f", F.lit(1)).alias("_id"),
                       F.try_element_at("_f", F.lit(2)).alias("_ts_text"),
                       java_trim(F.try_element_at("_f", F.lit(3))).alias("_temp_text"))
    step = step.select("*", parse_long(F.col("_ts_text")).alias("_ts"),
                       parse_double(F.col("_temp_text")).alias("_temp"))
    ok = (F.size("_f") >= 3) & F.col("_ts").isNotNull() & F.col("_temp").isNotNull()
    blank = F.col("_blank")
    step = step.select(
        *base,
        F.when(blank, F.lit(BLANK)).when(ok, F.lit(VALID)).otherwise(F.lit(INVALID)).alias("status"),
        F.when(blank, F.lit(SENTINEL_ID)).when(ok, F.col("_id")).alias("id"),
        F.when(blank, F.lit(SENTINEL_TIMESTAMP).cast("bigint")).when(ok, F.col("_ts")).alias("timestamp"),
        F.when(blank, F.lit(SENTINEL_TEMPERATURE)).when(ok, F.col("_temp")).alias("temperature"),
    )
    return step.select(*base, F.inline(F.array(F.struct("status", "id", "timestamp", "temperature"))))


def readings_of(tagged: DataFrame, *, blank_sentinel: bool = True, seq_col: str = "line_id",
                extra=()) -> DataFrame:
    """Typed readings ``seq, id, timestamp, temperature`` from tagged lines."""
    keep = [VALID, BLANK] if blank_sentinel else [VALID]
    return tagged.where(F.col("status").isin(keep)).select(
        F.col(seq_col).alias("seq") if seq_col else F.lit(None).cast("bigint").alias("seq"),
        *extra, "id", "timestamp", "temperature",
    )


def quarantine_of(tagged: DataFrame, *, blank_sentinel: bool = True,
                  columns=("line_id", "file_name", "line_no", "value")) -> DataFrame:
    """The rejected lines, unchanged, with the reason ``blank`` or ``invalid``."""
    bad = [INVALID] if blank_sentinel else [INVALID, BLANK]
    return tagged.where(F.col("status").isin(bad)).select(
        *columns, F.col("status").alias("reason")
    )
