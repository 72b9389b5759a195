"""Line parsing: validity rules, quarantine reasons, the time cast, message lines and type inference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farpoint.functions.parse import cast_time_int, message_concat
from farpoint.operators.inference import infer_line_types
from farpoint.operators.parsing import parse_transactions, quarantine
from farpoint.schema import TX_COLUMNS

# Lines are made up for the test: a valid transaction and deliberately broken variants of it.
GOOD = ["7", "187", *[f"{0.5 * i:.3f}" for i in range(1, 29)], "12.50", "0"]


def line(fields):
    return ",".join(fields)


def with_field(i, value):
    f = list(GOOD)
    f[i] = value
    return line(f)


CASES = [
    ("good", line(GOOD), None),
    ("trailing_cr", line(GOOD) + "\r", None),
    ("two_cr", line(GOOD) + "\r\r", "bad_value"),
    ("spaces_and_quotes", with_field(31, ' "0" '), None),
    ("sci_time", with_field(1, "1.87e+02"), None),
    ("fraction_time", with_field(1, "187.5"), "bad_value"),
    ("unicode_minus", with_field(2, "−1.5"), "bad_value"),
    ("no_break_space", with_field(3, "1.5 "), "bad_value"),
    ("words", with_field(4, "n/a"), "bad_value"),
    ("empty_field", with_field(5, ""), "empty_field"),
    ("quoted_empty", with_field(5, '""'), "empty_field"),
    ("short", line(GOOD[:31]), "field_count"),
    ("long", line(GOOD + ["9"]), "field_count"),
    ("comma_decimal", with_field(6, "1,0"), "field_count"),
    ("empty_line", "", "field_count"),
    ("class_too_big", with_field(31, "3000000000"), "bad_value"),
    ("id_bigint", with_field(0, "34359738847"), None),
    ("nan_word", with_field(7, "NaN"), "bad_value"),
    ("overflow", with_field(8, "1e400"), "bad_value"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(name, body) for name, body, _ in CASES], "name string, body string")


def test_valid_lines_parse_to_typed_columns(lines):
    valid = {r["name"]: r for r in parse_transactions(lines, "body", ["name"], on_error="quarantine").collect()}
    assert set(valid) == {name for name, _, reason in CASES if reason is None}
    assert valid["sci_time"]["time"] == 187
    assert valid["spaces_and_quotes"]["class"] == 0
    assert valid["id_bigint"]["id"] == 34359738847
    assert valid["good"]["amount"] == 12.5


def test_quarantine_gives_first_reason(lines):
    got = {r["name"]: r["reason"] for r in quarantine(lines, "body", ["name"]).collect()}
    assert got == {name: reason for name, _, reason in CASES if reason is not None}


def test_valid_and_quarantined_cover_every_line_once(lines):
    valid = parse_transactions(lines, "body", ["name"], on_error="quarantine").count()
    bad = quarantine(lines, "body", ["name"]).count()
    assert valid + bad == lines.count()


def test_fail_mode_stops_on_invalid_line(lines):
    with pytest.raises(Exception, match="invalid transaction line"):
        parse_transactions(lines, "body", ["name"]).collect()


def test_parsed_columns_and_types(lines):
    df = parse_transactions(lines.where(F.col("name") == "good"), "body")
    assert df.columns == TX_COLUMNS
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["time"] == "bigint" and types["class"] == "int"
    assert types["v1"] == "double" and types["amount"] == "double"


@pytest.mark.parametrize("text,expected", [
    ("1.00000e+05", 100000), ("187.0", 187), (" 42 ", 42), ('"7"', 7), ("187.5", None), ("", None),
    ("abc", None), ("١٢", None), ("1e19", None), ("-9223372036854775808", -9223372036854775808),
])
def test_cast_time_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(cast_time_int(F.col("t")).alias("v")).first()["v"]
    assert got == expected


def test_message_concat_keeps_key_and_nulls(spark):
    df = spark.createDataFrame([("k", "a,b"), (None, "a"), ("x,y", "a"), ("k", None)], "k string, v string")
    got = [r["l"] for r in df.select(message_concat(F.col("k"), F.col("v")).alias("l")).collect()]
    assert got == ["k,a,b", ",a", "x,y,a", None]


def test_type_inference_widens(spark):
    # Made-up headerless lines: position 2 holds a 64-bit value, position 3 a decimal, position 4 a word.
    df = spark.createDataFrame([("1,2,3,x",), ("5,9999999999,1.5e3,",), ("-7,3,4,5",)], "l string")
    got = {r["name"]: r["inferred_type"] for r in infer_line_types(df, "l", ["a", "b", "c", "d", "e"]).collect()}
    assert got == {"a": "INT", "b": "BIGINT", "c": "DOUBLE", "d": "STRING", "e": "STRING"}


def test_each_number_of_a_line_is_checked_once(spark):
    from farpoint.functions.parse import DECIMAL_PATTERN
    from farpoint.operators.parsing import parse_lines

    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        parsed = parse_lines(spark.createDataFrame([("1,2",)], "line string"), "line")
        plan = parsed._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    # time, v1..v28 and amount
    assert plan.count(DECIMAL_PATTERN) == 30
