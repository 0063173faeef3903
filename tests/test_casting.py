"""Numbers written as text are read only in plain decimal notation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.functions.casting import one_json_value, parse_decimal, parse_finite_float, parse_int, user_id_int
from tunestar.functions.timeparts import file_date


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", "12\n", "5d", "0x1p3", "NaN", "", "1.5", "-3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_int("t"), user_id_int("t"), parse_decimal("t"), parse_finite_float("t")).collect()
    assert [r[0] for r in rows] == [12, None, None, None, None, None, None, -3, None]
    assert [r[1] for r in rows] == [12, None, None, None, None, None, None, None, None]
    assert [r[2] for r in rows] == [r[3] for r in rows] == [12.0, None, None, None, None, None, 1.5, -3.0, None]


def test_exactly_one_json_value(spark):
    # made-up lines for the test, some deliberately damaged
    lines = {'{"a": 1}': True, ' {"a": {"b": [1, 2]}} ': True, '{"a": 1}{"a": 2}': False, '{"a": 1} {"a": 2}': False,
             '{"a": 1},{"a": 2}': False, '{"a": 1} junk': False, '{"a": 1}}': False, '{"a": 1}, "b": 2': False,
             '{"a": 1}] , [{"a": 2}': False, "{'a': 1}": False, '{"a": 1, "a": 2}': False, '{"a": ': False, "": False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", one_json_value("line")).collect()
    assert {r[0]: r[1] for r in rows} == lines


def test_file_without_a_date(spark):
    rows = spark.createDataFrame([("a/2026-01-05-x.json",), ("a/b.json",), ("a/2026-19-05",)], "f string").select(
        F.date_format(file_date("f"), "yyyy-MM-dd")).collect()
    assert [r[0] for r in rows] == ["2026-01-05", None, None]
