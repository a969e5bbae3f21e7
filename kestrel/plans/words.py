"""Word-count queries over text lines (``word_lines``) and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as T
from kestrel.operators.scan import bucket_column
from kestrel.session import job
from kestrel.sources.tables import read_table, spread

# A blank line: empty or only tab, LF, VT, FF, CR and non-no-break Unicode spaces.
BLANK_SQL = r"regexp_full_match({v}, '[\t\n\x0B\f\r \x{{1680}}\x{{2000}}-\x{{2006}}\x{{2008}}-\x{{200A}}\x{{205F}}\x{{3000}}]*')"

# Tokens of word_lines: (line_id, 0-based pos, word).
WORD_TOKENS_SQL = """
WITH l AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS toks
  FROM word_lines WHERE NOT """ + BLANK_SQL.format(v="value") + """)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word FROM l
"""

TOKENIZE_WORDS_SQL = WORD_TOKENS_SQL

# Word counts over word_lines.
WORD_COUNT_LINES_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL})
SELECT word, count(*) AS count FROM t GROUP BY word
"""

# Running totals of each word over word_lines in (line_id, pos) order.
WORD_RUNNING_TOTALS_SQL = f"""
WITH t AS ({WORD_TOKENS_SQL})
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS total
FROM t
"""

# Word counts over the lines of every document.
WORD_COUNT_DOCUMENTS_SQL = """
WITH l AS (
  SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL),
t AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM l WHERE NOT """ + BLANK_SQL.format(v="value") + """)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

# UTF-16 code units of every word line.
MAP_LINE_LENGTH_SQL = r"""
SELECT line_id,
       CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM word_lines
"""


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines", ["line_id", "value"])


@job
def map_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every text line in UTF-16 code units."""
    return T.line_lengths(word_lines(spark, data_dir))


@job
def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of every non-blank text line."""
    return T.tokens(word_lines(spark, data_dir))


@job
def word_count_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each space-separated word occurs over all text lines."""
    return T.word_counts(T.tokens(word_lines(spark, data_dir), keys=(), with_pos=False))


@job
def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each space-separated word occurs over all document lines."""
    docs = spread(read_table(spark, data_dir, "documents", ["text"]))
    lines = T.split_lines(docs, keys=(), with_pos=False)
    return T.word_counts(T.tokens(lines, keys=(), with_pos=False))


@job
def word_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every token occurrence, the word's running total in (line_id, pos)
    order -- the batch replay of the streaming word count."""
    lines = word_lines(spark, data_dir)
    # Bucket sizes from the lines, so the tokenizer does not run twice.
    bucket = bucket_column(lines, "line_id", "auto")
    tok = T.tokens(lines)
    return T.running_word_totals(tok, order=["line_id", "pos"], bucket_width=bucket).select(
        "line_id", "pos", "word", "total")
