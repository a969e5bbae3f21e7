"""String rules: blank lines, delimiter splits, UTF-16 lengths, trimming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a line blank: tab, LF, VT, FF, CR and the Unicode
# space separators except the no-break spaces U+00A0, U+2007 and U+202F.
BLANK_CHARS = r"\t\n\x0B\f\r \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}"
BLANK_PATTERN = r"\A[" + BLANK_CHARS + r"]*\z"

# Characters removed by a Java-style trim: every code point at or below U+0020.
TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def java_trim(c) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def split_fields(c, delimiter: str = ",") -> Column:
    """Split at every occurrence of a one-character delimiter, dropping
    trailing empty fields.

    ``"a,,b,,"`` gives ``[a, "", b]``, ``",,"`` gives ``[]`` and the empty
    string gives ``[""]``; leading and inner empty fields stay.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(delimiter), -1))
    )


def split_words(c) -> Column:
    """Split a non-blank line at each single space, dropping trailing empty
    tokens; leading and doubled spaces yield empty tokens."""
    return split_fields(c, " ")


def utf16_length(c) -> Column:
    """Number of UTF-16 code units: code points outside the Basic
    Multilingual Plane count two."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")
