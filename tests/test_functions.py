"""Column rules: rating validity, category decoding, field splitting and float text."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from revlens.functions import category_tokens, field, field_count, float_text, located_in, split_fields, strip_cr, text_after_field, valid_rating

RATING_CASES = [
    ("4.0", 4.0), ("4", 4.0), (" 4.0", 4.0), ("5.0 ", 5.0), ("3.0\t", 3.0), ("4.5", 4.5), ("\r2.0\r", 2.0),
    ("0", 0.0), ("9", 9.0), ("-1.0", -1.0), ("+3", 3.0), ("1e1", 10.0), ("2.5E-1", 0.25),
    ("NaN", None), ("Infinity", None), ("-Infinity", None), ("five", None), ("4 stars", None),
    ("4,0", None), ("", None), (None, None), ("4f", None), ("1e999", None), ("4.0\n", None), (".5", None), ("0x10", None),
]


def test_valid_rating(spark):
    df = spark.createDataFrame([(t,) for t, _ in RATING_CASES], "s string")
    got = [r.v for r in df.select(valid_rating(F.col("s")).alias("v")).collect()]
    assert got == [v for _, v in RATING_CASES]


TOKEN_CASES = [
    ("List(Food, Beer, Wine & Spirits)", ["Food", "Beer", "Wine & Spirits"]),
    ("List(Cider, Perry & Mead)", ["Cider", "Perry & Mead"]),
    ("List(American (New))", ["American (New)"]),
    ("List()", []),
    ("List(A,  B)", ["A", " B"]),
    ("List( Tea Houses )", [" Tea Houses "]),
    ("Food, Bars", [" Bar"]),
    ("short", None),
    (None, None),
    ("List(, , A)", ["A"]),
    ("List(Ramen 拉麺, Pâtisserie)", ["Ramen 拉麺", "Pâtisserie"]),
]


def test_category_tokens(spark):
    # "Food, Bars" is not wrapped: its first five characters and last one are cut all the same.
    df = spark.createDataFrame([(c,) for c, _ in TOKEN_CASES], "c string")
    got = [r.t for r in df.select(category_tokens(F.col("c")).alias("t")).collect()]
    assert got == [e for _, e in TOKEN_CASES]


def test_field_splitting(spark):
    lines = ["a::b::c", "a::b::", "", "::::", "a::::b", "a::b::c::d::::", "a::b::c::d:::", "a::b\r", "a::b\r\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").withColumn("f", split_fields(strip_cr(F.col("line"))))
    df = df.withColumn("n", field_count(F.col("f")))
    rows = df.select("n", field(F.col("f"), F.col("n"), 1).alias("second"), text_after_field(F.col("f"), 2).alias("extra")).collect()
    assert [r.n for r in rows] == [3, 2, 0, 0, 3, 4, 5, 2, 2]
    assert rows[1].second == "b" and rows[3].second is None and rows[4].second == ""
    assert [r.extra for r in rows] == [None, None, None, None, None, "d", "d:", None, None]
    last = df.select(F.get(F.col("f"), 1).alias("b")).collect()
    assert last[7].b == "b" and last[8].b == "b\r"


def test_located_in_is_literal_and_case_sensitive(spark):
    rows = ["1 Oak StPalo Alto, CA", "4 Bay RdEast Palo Alto, CA", "5 Fir Stpalo alto, CA", "PALO ALTO", None]
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    got = [r.m for r in df.select(located_in(F.col("a"), "Palo Alto").alias("m")).collect()]
    assert got == [True, True, False, False, None]


def _java_float_text(x: float) -> str:
    """Shortest round-trip text of a single-precision value, laid out as Java prints floats."""
    f = np.float32(x)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    sci = np.format_float_scientific(f, unique=True, trim="-")
    mant, exp = sci.split("e")
    sign = "-" if mant.startswith("-") else ""
    mant = mant.lstrip("-")
    digits = mant.replace(".", "").rstrip("0") or "0"
    e = int(exp)
    if -3 <= e < 7:
        if e >= 0:
            ip = digits[: e + 1].ljust(e + 1, "0")
            fp = digits[e + 1 :] or "0"
            return f"{sign}{ip}.{fp}"
        return f"{sign}0.{'0' * (-e - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def test_float_text_known_values(spark):
    cases = [(5.0, "5.0"), (13 / 3, "4.3333335"), (1e7, "1.0E7"), (1e-4, "1.0E-4"), (0.001, "0.001"), (123.5, "123.5"),
             (-2.25, "-2.25"), (9999999.0, "9999999.0"), (0.0, "0.0"), (float("nan"), "NaN"), (float("inf"), "Infinity")]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    assert got == [t for _, t in cases]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32, min_value=-2.0**40, max_value=2.0**40), min_size=50, max_size=200))
def test_float_text_matches_shortest_round_trip(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    assert got == [_java_float_text(v) for v in values]


def test_float_text_reads_back(spark):
    averages = [a / b for a in range(1, 60) for b in range(1, 12)]
    df = spark.createDataFrame([(v,) for v in averages], "v double")
    got = [r.t for r in df.select(float_text(F.col("v")).alias("t")).collect()]
    assert [np.float32(float(t)) for t in got] == [np.float32(v) for v in averages]
