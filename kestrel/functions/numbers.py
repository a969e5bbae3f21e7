"""Number rules: strict parsing, temperature ordering and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits: the accepted form of an epoch timestamp.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"

# A signed decimal with optional fraction and exponent, or NaN / Infinity.
DOUBLE_PATTERN = (
    r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c) -> Column:
    """A 64-bit integer, or null if the text is not sign-and-digits or is out
    of range."""
    c = _col(c)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("bigint"))


def parse_double(c) -> Column:
    """A double from strict decimal text (see ``DOUBLE_PATTERN``), else null."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def zero_rank(c) -> Column:
    """0 for negative zero, 1 for every other value.

    Spark compares ``-0.0`` equal to ``0.0``; pairing a temperature with this
    rank orders negative zero below positive zero.  The string test runs only
    for zeros.
    """
    c = _col(c)
    return F.when((c == 0.0) & (c.cast("string") == "-0.0"), F.lit(0)).otherwise(F.lit(1))


def temperature_order(c) -> Column:
    """A struct that orders temperatures with NaN above every number and
    ``-0.0`` below ``0.0``; its field ``t`` is the temperature itself."""
    c = _col(c)
    return F.struct(c.alias("t"), zero_rank(c).alias("z"))


def _significant_digits(s: Column) -> Column:
    mantissa = F.split(s, "E").getItem(0)
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    digits = F.regexp_replace(digits, "^0+", "")
    digits = F.regexp_replace(digits, "0+$", "")
    return F.length(digits)


def _layout(t: Column, sci: Column) -> Column:
    """Lay out ``d.ddd e±x`` text the way the record format prints doubles."""
    parts = F.split(sci, "e")
    digits = F.regexp_replace(parts.getItem(0), "[-.]", "")
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    x = parts.getItem(1).cast("int")
    sign = F.when(t < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(t)
    plain = (a >= 1e-3) & (a < 1e7)
    int_part = F.rpad(digits, x + 1, "0")
    frac = F.substring(digits, x + 2, 400)
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    pos_plain = F.concat(int_part, F.lit("."), frac)
    neg_plain = F.concat(F.lit("0."), F.repeat(F.lit("0"), -x - 1), digits)
    rest = F.substring(digits, 2, 400)
    rest = F.when(rest == "", F.lit("0")).otherwise(rest)
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), rest, F.lit("E"), x.cast("string"))
    body = F.when(plain & (x >= 0), pos_plain).when(plain, neg_plain).otherwise(scientific)
    return F.concat(sign, body)


def double_text(c) -> Column:
    """The shortest decimal text that reads back as the same double.

    At least one digit follows the point (``40.0``); magnitudes below 10^-3 or
    from 10^7 use ``mantissa E exponent`` (``1.0E7``, ``1.5E-4``); NaN and the
    infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.  Spark's own
    cast already prints this layout and is shortest for normal values with
    at most 15 significant digits.  Longer outputs and subnormals -- rare --
    are recomputed by trying 1 to 17 significant digits and keeping the first
    that round-trips; the search is written with higher-order functions so
    the expression stays small and only those rows evaluate it.
    """
    t = _col(c)
    java = t.cast("string")
    many_digits = F.when(F.length(java) > 17, _significant_digits(java) > 15).otherwise(F.lit(False))
    subnormal = (F.abs(t) < 2.2250738585072014e-308) & (t != 0.0)
    special = F.isnan(t) | (F.abs(t) == float("inf"))
    candidates = F.transform(
        F.sequence(F.lit(1), F.lit(17)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), (p - 1).cast("string"), F.lit("e")), t))
    chosen = F.element_at(F.filter(candidates, lambda s: s.try_cast("double") == t), 1)
    laid_out = F.element_at(F.transform(F.array(chosen), lambda s: _layout(t, s)), 1)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(special | ~(many_digits | subnormal), java)
            .otherwise(laid_out))
