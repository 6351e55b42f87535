"""Column expressions against a direct Python statement of the cleaning rules."""

import datetime
import math
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracklake.functions import parsing as P

ASCII_SPACE = " \t\n\x0b\x0c\r"


def is_space(ch):
    return ch in ASCII_SPACE or ch == "﻿" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def strip(s):
    i, j = 0, len(s)
    while i < j and is_space(s[i]):
        i += 1
    while j > i and is_space(s[j - 1]):
        j -= 1
    return s[i:j]


NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})(-([0-9]{2})(-([0-9]{2}))?)?")


def loose_number(s):
    if s is None or strip(s) == "":
        return 0.0
    t = strip(s)
    return float(t) if NUMBER.fullmatch(t) else math.nan


def band(s):
    n = loose_number(s)
    if n < 0.5:
        return "Low"
    if n <= 0.6:
        return "Medium"
    if n <= 1:
        return "High"
    return "Unknown"


def release_date(s):
    if s is None:
        return None
    m = DATE.fullmatch(strip(s))
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(3) or 1), int(m.group(5) or 1))
    except ValueError:
        return None


def visible(s):
    return s is not None and any(not is_space(ch) for ch in s)


# Invented text fragments: digits, signs, exponents, junk and many kinds of space.
PIECES = st.sampled_from([
    "0", "1", "5", "9", "12", "60000", "59999", ".", "-", "+", "e", "E", "e-", "x", "abc", "NaN",
    "Infinity", " ", "\t", "\n", " ", "　", "﻿", "​", " ", "\x1c", "\u0085",
    "1999", "2000", "0000", "-02", "-29", "-30", "-13", "-1", "/", "١",
])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def _same_number(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(TEXTS, min_size=50, max_size=80))
def test_number_reading_matches_rules(spark, values):
    got = _eval(spark, values, P.loose_number)
    assert all(_same_number(g, loose_number(v)) for g, v in zip(got, values)), list(zip(values, got))
    kept = _eval(spark, values, P.keeps_duration)
    assert kept == [not (loose_number(v) < 60000) for v in values]
    assert _eval(spark, values, P.danceability_band) == [band(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(TEXTS, min_size=50, max_size=80))
def test_dates_and_names_match_rules(spark, values):
    assert _eval(spark, values, P.release_date) == [release_date(v) for v in values]
    assert _eval(spark, values, P.has_visible_char) == [visible(v) for v in values]


# Invented fragments for typed conversion: numbers, words, signs and blanks.
TYPED_PIECES = st.sampled_from([
    "0", "1", "7", "42", "2147483647", "2147483648", "-", "+", ".", "e", "E", "5", "NaN", "nan",
    "Infinity", "inf", "true", "False", "t", "YES", "n", "maybe", " ", "\t", "\n", "\u0085", " ", "١",
])
TYPED_TEXTS = st.one_of(st.none(), st.lists(TYPED_PIECES, max_size=5).map("".join))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(TYPED_TEXTS, min_size=50, max_size=80))
def test_typed_conversion_matches_rules(spark, values):
    from test_loader_brute_force import convert as expected

    from tracklake.functions.conversion import convert
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for sql_type in ("int", "double", "boolean", "varchar(4)"):
        value, ok = convert(F.col("s"), sql_type)
        got = df.select(value.alias("v"), ok.alias("ok")).collect()
        for v, row in zip(values, got):
            want_ok, want_value = expected(v, sql_type)
            assert row["ok"] == want_ok, (sql_type, v)
            if want_ok and v is not None and sql_type != "varchar(4)":
                assert _same_number(float(row["v"]), float(want_value)), (sql_type, v)


# Invented fragments of credited-id lists: quotes, brackets, commas, escapes and junk.
LIST_PIECES = st.sampled_from([
    "[", "]", "'a'", "'b c'", '"d"', "'", '"', ",", ", ", " ", "\t", "\n", "x", "\\", "\\n", "\\u0041",
    "5", "null", "[]", "''", "é",
])
LIST_TEXTS = st.one_of(st.none(), st.lists(LIST_PIECES, max_size=7).map("".join))
LIST_GUARD = re.compile(r"[ \t\n\r]*\[[^\[\]]*\][ \t\n\r]*\Z")


def parse_list(text):
    """The id-list rule: quotes swapped, one flat JSON array, strings (or plain numbers) inside."""
    import json
    if text is None:
        return None
    s = text.replace("'", '"')
    if not LIST_GUARD.match(s):
        return None

    def reject(_):
        raise ValueError("not JSON")

    try:
        value = json.loads(s, parse_constant=reject)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    return [v if isinstance(v, str) or v is None else json.dumps(v) for v in value]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(LIST_TEXTS, min_size=50, max_size=80))
def test_id_lists_parse_as_strict_json(spark, values):
    got = _eval(spark, values, P.parse_id_list)
    assert [(v, g) for v, g in zip(values, got)] == [(v, parse_list(v)) for v in values]


ANY_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=st.lists(st.one_of(st.none(), ANY_TEXT), min_size=50, max_size=80))
def test_json_text_matches_a_standard_encoder(spark, values):
    import json
    got = _eval(spark, values, P.json_text)
    assert got == [json.dumps(v if v is not None else "", ensure_ascii=False) for v in values]
