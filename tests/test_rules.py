"""Column rules and conversions on hand-derived cases, run as small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reportcut.functions import rules as R


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


AMOUNTS = [
    ("$1500 ", 1500),
    ("  $12K", 12000),
    ("3M", 3000000),
    ("$ 500", 500),
    ("12 K", 12000),
    ("-5", -5),
    ("$-5", -5),
    ("-$5", None),
    ("1.5K", None),
    ("1,000", None),
    ("12k", None),
    ("$", None),
    ("K", None),
    ("      ", None),
    ("", None),
    ("1_0", None),
    ("١٢", None),  # Arabic-Indic digits are not read as a number
]


def test_amount(spark):
    got = _apply(spark, R.amount, [v for v, _ in AMOUNTS])
    assert got == [want for _, want in AMOUNTS]


def test_salary_split(spark):
    values = [" $4500NV", "$4500   ", "$4500NV "]
    assert _apply(spark, R.salary_amount, values) == [4500, 4500, None]
    assert _apply(spark, R.salary_indicator, values) == ["NV", "", ""]


def test_integer_and_float(spark):
    assert _apply(spark, R.integer, [" 12 ", "+0712", "1.5", "  ", "-3"]) == [12, 712, None, None, -3]
    assert _apply(spark, R.decimal_number, ["3", "X", " ", "2.5"]) == [3.0, None, None, 2.5]


DATES = [
    ("02/29/2024", dt.date(2024, 2, 29)),
    ("02-29-2024", dt.date(2024, 2, 29)),
    ("01/ 2/2024", dt.date(2024, 1, 2)),
    ("01/02/24", dt.date(24, 1, 2)),
    ("02/2024", dt.date(4, 2, 20)),
    ("  03/15/2023  ", dt.date(2023, 3, 15)),
    ("02/29/2023", None),
    ("13/01/2024", None),
    ("00/00/1980", None),
    ("01/02/0000", None),
    ("02/30/2022", None),
    ("2023-01-05", None),
    ("          ", None),
    ("", None),
]


def test_month_day_year_date(spark):
    got = _apply(spark, R.month_day_year_date, [v for v, _ in DATES])
    assert got == [want for _, want in DATES]


@pytest.mark.parametrize(
    "rule, passing, failing",
    [
        (R.six_digit_month_ok, ["202401", "202413", "      ", ""], ["2024 1", "01/2024", "20241"]),
        (R.month_year_ok, ["01/2024", "01-2024", "01\n2024"], [" 1/2024", "01/24  ", "       ", ""]),
        (R.month_year_or_blank_ok, ["01/2024", "       ", ""], [" 1/2024", "01/24  "]),
        (R.month_day_year_ok, ["01/02/2024", "01-02-24"], ["1/02/2024", "01/02/    "]),
        (R.member_number_ok, ["123AB45678", "123AB4", "          ", "123ÉÔ45"], ["123AB", "12ABC45678", "123A145678"]),
        (R.name_ok, ["O'NEIL", "          ", "NOÉMIE"], [" SMITH", "A/B", "A*", "J0E"]),
        (R.flush_left_ok, ["A1 ", "   "], [" A1"]),
        (R.two_letter_code_ok, ["AB", " AB", "  ", "ÉÔ"], ["A ", "A1", "ABC"]),
        (R.letters_or_blank_ok, ["TORONTO ", "  ", "QUÉBEC"], ["ST JOHN", "A1"]),
        (R.score_ok, ["00712", "  712", "+0712", "-12  "], [" +712", "+ 712", "     ", "", "N/A  ", "+"]),
    ],
)
def test_rules(spark, rule, passing, failing):
    assert _apply(spark, rule, passing) == [True] * len(passing)
    assert _apply(spark, rule, failing) == [False] * len(failing)


def test_one_of_and_within(spark):
    assert _apply(spark, lambda c: R.one_of(c, ["S", "J", " "]), ["S", " ", "", "X"]) == [True, True, False, False]
    alphabet = "ABCDQTUXZ "
    assert _apply(spark, lambda c: R.within(c, alphabet), ["A", " ", "", "R"]) == [True, True, True, False]


def test_strip_handles_unicode_space(spark):
    assert _apply(spark, R.strip, ["  AB \t\n", "  "]) == ["AB", ""]


def test_month_reorder(spark):
    assert _apply(spark, R.month_year_to_yyyymm, ["03/2019", "       ", "03/20", ""]) == ["201903", "      ", "2003", ""]


def test_strip_removes_what_python_takes_for_space(spark):
    edges = [chr(c) for c in range(1, 0xD800)]
    assert _apply(spark, R.strip, [f"{e}A{e}" for e in edges]) == [f"{e}A{e}".strip() for e in edges]
