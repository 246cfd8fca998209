"""Column rules on hand-written values, including the odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stepfree.functions.dates import day_format, file_period_bounds, iso_weekday, parse_day
from stepfree.functions.numbers import (
    integral_id,
    is_bad_number,
    lenient_number,
    strict_integer,
    strict_integer_or_fail,
)
from stepfree.functions.text import bronze_key, last_token, name_key, percent_text, thousands
from stepfree.operators.profiling import log_bin


def column(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_lenient_number(spark):
    values = ["12", " 12 ", "1e3", "1 234", "1,5", "12d", "", None, "<5", "n.d.", "NaN", "12.0",
              ".5", "+3", "-2e-1", "\t7\r\n", "5.", "0x10", "Infinity", "1e", "--1"]
    expected = [12.0, 12.0, 1000.0, None, None, None, None, None, None, None, None, 12.0,
                0.5, 3.0, -0.2, 7.0, 5.0, None, None, None, None]
    assert column(spark, values, lenient_number) == expected


def test_bad_number_ignores_null(spark):
    assert column(spark, [None, "x", "3"], is_bad_number) == [False, True, False]


def test_strict_integer(spark):
    values = ["71410", "71410.0", None, "1.5", "abc", " 12", "-3", "1e3", "7.000", "99999999999999999999"]
    expected = [71410, 71410, None, None, None, None, None, None, 7, None]
    assert column(spark, values, strict_integer) == expected


def test_strict_integer_or_fail_raises(spark):
    assert column(spark, ["71410", "71410.0", None], lambda c: strict_integer_or_fail(c, "zdcid")) == [
        71410, 71410, None
    ]
    with pytest.raises(PySparkException):
        column(spark, ["1.5"], lambda c: strict_integer_or_fail(c, "zdcid"))
    with pytest.raises(PySparkException):
        column(spark, ["abc"], lambda c: strict_integer_or_fail(c, "zdcid"))


def test_integral_id(spark):
    assert column(spark, [58302.0, None, float("nan")], integral_id, "double") == [58302, None, None]
    with pytest.raises(PySparkException):
        column(spark, [1.5], integral_id, "double")


def test_last_token(spark):
    values = ["a:b:43", "43", "a:", None, " 12", "stop_point:RGX:monomodalStopPlace:40014"]
    assert column(spark, values, last_token) == ["43", "43", "", None, " 12", "40014"]


def test_parse_day(spark):
    values = ["2024-02-29", "2023-02-29", "31/12/2024", "31/13/2024", "2024-1-05", "05/01/24", None, "", "2024-13-01"]
    expected = [dt.date(2024, 2, 29), None, dt.date(2024, 12, 31), None, None, None, None, None, None]
    assert column(spark, values, parse_day) == expected
    assert column(spark, values, day_format) == ["iso", "other", "dmy", "other", "other", "other", "null", "other", "other"]


def test_file_period(spark):
    files = ["y2024/lot001/2024_S1_NB_FER.txt", "y2024/lot001/2024_T4_NB_FER.txt",
             "y2023/lot001/2023_S2_NB_FER.txt", "y2024/lot001/2024_T1_NB_FER.txt", "notes.txt"]
    starts = column(spark, files, lambda c: file_period_bounds(c)[0])
    ends = column(spark, files, lambda c: file_period_bounds(c)[1])
    assert starts == [dt.date(2024, 1, 1), dt.date(2024, 10, 1), dt.date(2023, 7, 1), dt.date(2024, 1, 1), None]
    assert ends == [dt.date(2024, 6, 30), dt.date(2024, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 3, 31), None]


def test_iso_weekday(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7)]
    assert column(spark, days, iso_weekday, "date") == [1, 7]


def test_log_bins_at_edges(spark):
    values = [0.0, 1.0, 10.0, 100000.0, 100001.0, 0.99, 99999.0]
    assert column(spark, values, log_bin, "double") == [None, 1, 10, 49, None, None, 49]


def test_formats(spark):
    assert column(spark, [48366, 0, 1234567], thousands, "bigint") == ["48,366", "0", "1,234,567"]
    assert column(spark, [2.6843, None, 0.05, 100.0], percent_text, "double") == ["2.7%", None, "0.1%", "100.0%"]


def test_bronze_key(spark):
    members = ["data-rf-2024/2024_S1_NB_FER.txt", "2024_S1_NB_FER.txt"]
    assert column(spark, members, bronze_key) == ["data-rf-2024/2024_S1_NB_FER.parquet", "2024_S1_NB_FER.parquet"]


def test_name_key_folds_spelling(spark):
    composed = "Pr\u00e9-Saint-\u00c9loir Parc"
    decomposed = "Pre\u0301-Saint-E\u0301loir Parc"
    keys = column(spark, [composed, "  " + decomposed.upper() + " ", None], name_key)
    assert keys[0] == keys[1]
    assert keys[2] is None
