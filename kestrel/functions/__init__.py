"""Column expressions that reproduce the string and number rules of the jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's
built-in expressions, so it runs inside whole-stage code generation.
"""

from kestrel.functions.numbers import (
    double_text,
    parse_double,
    parse_long,
    temperature_order,
    zero_rank,
)
from kestrel.functions.text import (
    is_blank,
    java_trim,
    split_fields,
    split_words,
    utf16_length,
)

__all__ = [
    "double_text",
    "is_blank",
    "java_trim",
    "parse_double",
    "parse_long",
    "split_fields",
    "split_words",
    "temperature_order",
    "utf16_length",
    "zero_rank",
]
