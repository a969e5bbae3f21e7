"""Text-line operators: lengths, field splits, prefix filters, word tokens
and word counts.

Tokens follow one rule everywhere: lines that are empty or white space only
are skipped; other lines split at each single space U+0020 with trailing
empty tokens dropped, so leading and doubled spaces give the empty word.
Case, punctuation, tabs, CR and Unicode form are kept as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_blank, split_fields, split_words, utf16_length
from kestrel.operators.rolling import running_count


def line_lengths(lines: DataFrame, *, key: str = "line_id", value: str = "value") -> DataFrame:
    """``key, length``: UTF-16 code units of every line, nothing trimmed."""
    return lines.select(key, utf16_length(F.col(value)).alias("length"))


def line_fields(lines: DataFrame, *, key: str = "line_id", value: str = "value",
                delimiter: str = ",") -> DataFrame:
    """``key, pos, field``: one row per delimited field (trailing empty
    fields dropped, quotes meaningless, nothing trimmed)."""
    return lines.select(key, F.posexplode(split_fields(F.col(value), delimiter)).alias("pos", "field"))


def with_prefix(lines: DataFrame, prefix: str, *, value: str = "value") -> DataFrame:
    """Rows whose text starts with ``prefix``, compared exactly."""
    return lines.where(F.col(value).startswith(prefix))


def split_lines(docs: DataFrame, *, text: str = "text", keys=("doc_id",), with_pos: bool = True) -> DataFrame:
    """``keys, line_no, value``: documents split at LF; null text gives no lines."""
    docs = docs.where(F.col(text).isNotNull())
    if not with_pos:
        return docs.select(*keys, F.explode(F.split(F.col(text), "\n", -1)).alias("value"))
    return docs.select(*keys, F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "value"))


def tokens(lines: DataFrame, *, keys=("line_id",), value: str = "value", with_pos: bool = True) -> DataFrame:
    """``keys, pos, word``: one row per space-separated token of every
    non-blank line (``word`` alone with ``with_pos=False``)."""
    kept = lines.where(~is_blank(F.col(value)))
    if not with_pos:
        return kept.select(*keys, F.explode(split_words(F.col(value))).alias("word"))
    return kept.select(*keys, F.posexplode(split_words(F.col(value))).alias("pos", "word"))


def word_counts(tok: DataFrame, *, word: str = "word") -> DataFrame:
    """``word, count``: occurrences per distinct word.  A partial (map-side)
    aggregate runs before the shuffle, so a very common word costs one row
    per task, not one per occurrence."""
    return tok.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_totals(tok: DataFrame, *, order, word: str = "word",
                        bucket_width="auto") -> DataFrame:
    """Add ``total``: occurrences of the word so far along ``order`` (whose
    first column is a monotone sequence), this one included."""
    return running_count(tok, key=word, order=list(order), bucket_col=order[0], name="total",
                         bucket_width=bucket_width)
