import math
import random


from kestrel.functions import double_text, is_blank, split_fields, utf16_length
from kestrel.functions.numbers import LONG_PATTERN
from kestrel.operators.ingest import INVALID, tag_lines


def java_double_text(x: float) -> str:
    """Brute-force check: shortest round-trip digits in the record layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    sign = "-" if r.startswith("-") else ""
    r = r.lstrip("-")
    mant, _, exp = r.partition("e")
    e = int(exp) if exp else 0
    intp, _, frac = mant.partition(".")
    digits = (intp + frac).lstrip("0")
    point = len(intp) + e
    if not digits:
        return sign + "0.0"
    lead_zeros = len(intp + frac) - len((intp + frac).lstrip("0"))
    point -= lead_zeros
    digits = digits.rstrip("0") or "0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        ip = digits[:point].ljust(point, "0")
        fp = digits[point:] or "0"
        return f"{sign}{ip}.{fp}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_double_text_matches_shortest_round_trip(spark):
    rnd = random.Random(7)
    vals = [41.3, 40.0, -0.0, 0.0, 1e7, 1.5e-4, 0.001, 1e-3 * 0.999, 9999999.9, 123456789.123,
            float("nan"), float("inf"), -float("inf"), 1e23, 2.82879384806159e17, 0.1 + 0.2, -37.5, 5e-324]
    vals += [rnd.uniform(-1e9, 1e9) for _ in range(300)] + [round(rnd.uniform(-30, 130), 1) for _ in range(300)]
    vals += [rnd.uniform(-1, 1) * 10 ** rnd.randint(-12, 12) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in vals], "t double")
    got = [r["s"] for r in df.select(double_text("t").alias("s")).collect()]
    want = [java_double_text(v) for v in vals]
    bad = [(v, g, w) for v, g, w in zip(vals, got, want) if g != w]
    assert not bad, bad[:5]


def test_split_fields_drops_trailing_empties(spark):
    cases = {"a,,b,,": ["a", "", "b"], ",,": [], "": [""], ",a": ["", "a"], "a": ["a"], "a,\r": ["a", "\r"]}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["f"] for r in df.select("v", split_fields("v").alias("f")).collect()}
    assert got == cases


def test_blank_and_utf16_length(spark):
    rows = ["", " \t\r", "\u3000", " ", "a", "😀", "👍🏽", "é", "\u2007", "\u2008"]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    out = df.select("v", is_blank("v").alias("b"), utf16_length("v").alias("n")).collect()
    assert [r["b"] for r in out] == [True, True, True, False, False, False, False, False, False, True]
    assert [r["n"] for r in out] == [0, 3, 1, 1, 1, 2, 4, 2, 1, 1]


def test_filters_on_parsed_lines_do_not_parse_them_again(spark):
    # Made-up lines: one is valid, one has no time, one does not parse.
    text = "element_at(array('a,5,1.5', 'b,0,2.5', 'c,x,3.5'), int(id) + 1)"
    kept = tag_lines(spark.range(3).selectExpr("id line_id", f"{text} value")).where(f"status != '{INVALID}'").where(
        "timestamp != 0").select("line_id", "id", "timestamp", "temperature")
    assert [tuple(r) for r in kept.collect()] == [(0, "a", 5, 1.5)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count(LONG_PATTERN) == 1
